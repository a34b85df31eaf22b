"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder deletes it first, so a job that fails midway leaves no readable data.
Instead, each write is staged in a new subfolder and then committed by a version log entry listing
the table's subfolders. These contain exactly the current rows, so a read is a plain Parquet scan,
and consumers without this library can use a SQL view over them. Concurrent writers are not supported.
"""

import re
import uuid
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from unspent.functions.columns import add_columns, project
from unspent.functions.dates import trunc_to_month
from unspent.operators.membership import excluding, restricted
from unspent.operators.relational import materialize, create_small_dataframe, union_all
from unspent.operators.sizing import small_tasks
from unspent.session import setting
from unspent.sources.files import (
    HadoopPath,
    VersionLog,
    create_scratch_folder,
    scratch_space,
)

# The partition column of month-partitioned tables.
MONTH_PARTITION_COLUMN = "stored_month"

# Zstandard's fastest level produces noticeably smaller files than Spark's default, Snappy.
COMPRESSION_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": 1}

# Tiered compaction: this many writes in one tier are merged into a single write in the next.
WRITES_PER_MERGE = 16

# Sorted tables use small pages so that Parquet's page index can skip more rows on key lookups.
ROWS_PER_SORTED_PAGE = 256

# With one open writer per month, Spark skips the sort before writing; it only sorts months beyond the limit.
# Each open writer buffers its row group in memory, so row groups are kept small.
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_PARTITION_WRITERS = 120
MONTHLY_ROW_GROUP_ROWS = 200_000

# Month-partitioned tables are large and get rewritten by corrections, so higher compression is worth the cost.
MONTHLY_WRITE_OPTIONS = {
    "parquet.block.row.count.limit": MONTHLY_ROW_GROUP_ROWS,
    "parquet.page.row.count.limit": MONTHLY_ROW_GROUP_ROWS // 4,
    "parquet.compression.codec.zstd.level": 6,
}

# Folders written by this process. It must not delete any others.
_written_by_this_process: set[str] = set()


@dataclass(frozen=True)
class WriteEntry:
    """Metadata for one write: its ``folder``, active partitions (``parts``) and merged append count (``weight``)."""

    folder: str
    parts: list[str]
    weight: int = 1


@dataclass(frozen=True)
class _TableVersion:
    """A table snapshot. ``origin`` is the version number of the ``replace`` that it is based on."""

    number: int = 0
    origin: int = 0
    schema: dict[str, Any] = field(default_factory=dict)
    by_month_of: str | None = None
    writes: list[WriteEntry] = field(default_factory=list)
    properties: dict[str, Any] = field(default_factory=dict)


class Table:
    """A versioned Parquet table. Any ``properties`` passed to a write are committed atomically with the data.

    Args:
        by_month_of: Date or timestamp column used to partition by month. Persisted in the table metadata.
        sorted_by: Columns to sort data files by, to speed up point lookups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        by_month_of: str | None = None,
        sorted_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.sorted_by = sorted_by
        self._by_month_of = by_month_of
        self._notes = VersionLog(spark, self.path)

    @classmethod
    def named(
        cls, spark: SparkSession, name: str, folder: str | None = None, **layout: Any
    ) -> Self:
        """Return the table ``name`` in ``folder``, which defaults to a new scratch folder."""
        return cls(
            spark, f"{folder or create_scratch_folder(spark, name)}/{name}", **layout
        )

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.version > 0

    @property
    def version(self) -> int:
        """The current version number, equal to the number of commits."""
        return self._notes.count()

    @property
    def properties(self) -> dict[str, Any]:
        """The table properties accumulated since the last ``replace``."""
        return self._latest().properties

    def read(
        self, parts: Collection[str] | None = None, with_month: bool = False
    ) -> DataFrame:
        """Read the current snapshot, or only the partitions in ``parts``. Later writes don't affect the result.

        ``with_month`` keeps the partition column, so that filters on it benefit from partition pruning.
        """
        version = self._existing()
        df = self._scan(version, _prune_partitions(version.writes, parts))
        return df if with_month else df.drop(MONTH_PARTITION_COLUMN)

    def last_written(self) -> DataFrame:
        """Return the rows added by the latest write. After ``compact``, this is the whole table."""
        version = self._existing()
        writes = (
            version.writes if version.number == version.origin else version.writes[-1:]
        )
        return self._scan(version, writes).drop(MONTH_PARTITION_COLUMN)

    def parts(self) -> dict[str, list[str]]:
        """Map each partition name, in sorted order, to the write folders that contain its rows."""
        writes = self._latest().writes
        names = sorted({partition for write in writes for partition in write.parts})
        return {
            name: [write.folder for write in writes if name in write.parts]
            for name in names
        }

    def stage(self, df: DataFrame) -> WriteEntry:
        """Write data files without committing them. This is the first phase of every write."""
        return self._stage(df, self._by_month_of or self._latest().by_month_of)

    def still_has(self, staged: Sequence[WriteEntry]) -> bool:
        """Return whether the staged writes still exist. Cleanup may delete them before they are committed."""
        return all(
            HadoopPath(self.spark, path).exists() for path in self._paths(staged)
        )

    def switch_to(
        self, staged: Sequence[WriteEntry], schema: StructType, **properties: Any
    ) -> Self:
        """Commit the staged writes, replacing the table's contents."""
        latest = self._latest()
        next_version = latest.number + 1
        by_month_of = self._by_month_of or latest.by_month_of
        return self._publish(
            _TableVersion(
                next_version,
                next_version,
                schema.jsonValue(),
                by_month_of,
                list(staged),
                properties,
            )
        )

    def replace(self, df: DataFrame, **properties: Any) -> Self:
        """Atomically overwrite the table with ``df``."""
        return self.switch_to(
            [replace(self.stage(self._clustered(df)), weight=0)],
            df.schema,
            **properties,
        )

    def create(self, schema: StructType | str) -> Self:
        """Create an empty table if it does not already exist."""
        struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return (
            self
            if self.exists()
            else self.switch_to([WriteEntry("", [], weight=0)], struct)
        )

    def append(self, df: DataFrame, **properties: Any) -> Self:
        """Append ``df``, creating the table if necessary. Earlier appends are compacted as they accumulate."""
        version = self.create(df.schema)._ready_for(df)
        writes = version.writes
        while [write.weight for write in writes[-WRITES_PER_MERGE:]] == [
            writes[-1].weight
        ] * WRITES_PER_MERGE:
            writes = [
                *writes[:-WRITES_PER_MERGE],
                self._merged(version, writes[-WRITES_PER_MERGE:]),
            ]
        return self._publish_after(
            version, [*writes, self._stage(df, version.by_month_of)], properties
        )

    def upsert(
        self, df: DataFrame, key_columns: Sequence[str], **properties: Any
    ) -> Self:
        """Upsert ``df``, matching existing rows on ``key_columns`` with null-safe equality."""
        with scratch_space(self.spark, "upsert") as scratch_folder:
            df = materialize(df, scratch_folder)
            return self.create(df.schema).exchange(
                df, [project(df, *key_columns)], **properties
            )

    def exchange(
        self, df: DataFrame, delete_keys: Sequence[DataFrame], **properties: Any
    ) -> Self:
        """Delete existing rows that match any DataFrame in ``delete_keys`` and insert ``df``, in one commit.

        Only partitions affected by the deletes are rewritten. They are derived directly from a key
        DataFrame that has the ``by_month_of`` column; otherwise the table is scanned for matching keys.
        """
        version = self._ready_for(df)
        affected_partitions = self._parts_holding(version, delete_keys)
        retained_df = self.read(affected_partitions)
        for keys in delete_keys:
            retained_df = excluding(retained_df, keys, *keys.columns)
        return self.replace_parts(
            affected_partitions,
            *([retained_df] if affected_partitions else []),
            df,
            **properties,
        )

    def replace_parts(
        self, parts: Collection[str], *dfs: DataFrame, **properties: Any
    ) -> Self:
        """Drop the partitions in ``parts`` and append ``dfs``, in one commit."""
        version = self._ready_for(dfs[-1])
        retained_writes = [
            write
            for write in _prune_partitions(version.writes, self.parts().keys() - parts)
            if write.parts
        ]
        new_writes = [self._stage(df, version.by_month_of) for df in dfs]
        return self._publish_after(version, [*retained_writes, *new_writes], properties)

    def compact(self) -> Self:
        """Compact the table into a single write."""
        version = self._existing()
        return self._publish_after(
            version, [replace(self._merged(version, version.writes), weight=0)], {}
        )

    def companion(self, name: str, **layout: Any) -> "Table":
        """Return an auxiliary metadata table that is reset whenever this table is replaced."""
        return Table(
            self.spark, f"{self.path}/{name}-{self._existing().origin}", **layout
        )

    def folders(self) -> list[str]:
        """Return the current snapshot's data folders, for use with any Parquet reader."""
        return self._paths(self._existing().writes)

    def as_sql(self) -> str:
        """Return a plain Spark SQL query that reads the current snapshot."""
        version = self._existing()
        schema = StructType.fromJson(version.schema)
        if not (
            folders := [
                path.removeprefix(f"{self.path}/")
                for path in self._paths(version.writes)
            ]
        ):
            null_columns = (
                f"CAST(NULL AS {column.dataType.simpleString()}) AS {column.name}"
                for column in schema
            )
            return f"SELECT {', '.join(null_columns)} WHERE false"
        root = re.sub(
            r"[\\*?\[\]{}]", r"\\\g<0>", HadoopPath(self.spark, self.path).address()
        ).replace("`", "``")
        return f"SELECT {', '.join(schema.names)} FROM parquet.`{root}/{{{','.join(folders)}}}`"

    def unused_folders(self) -> list[str]:
        """Return the folders that contain superseded data or uncommitted writes."""
        in_use = {write.folder: write.parts for write in self._latest().writes}
        unused = []
        for folder in HadoopPath(self.spark, self.path).names():
            if folder in in_use:
                unused += [
                    f"{folder}/{partition}"
                    for partition in self._month_folders(folder)
                    if partition not in in_use[folder]
                ]
            elif folder.startswith("write="):
                unused.append(folder)
        return [f"{self.path}/{folder}" for folder in unused]

    def expire(self) -> None:
        """Delete unused folders written by this process. Folders from earlier runs are left to a retention job."""
        unused = set(self.unused_folders())
        for path in _written_by_this_process & unused:
            HadoopPath(self.spark, path).remove()
        _written_by_this_process.difference_update(unused)

    def _condensed(self, df: DataFrame) -> DataFrame:
        """Return the rows to retain during compaction. The default implementation keeps all rows."""
        return df

    def _merged(
        self, version: _TableVersion, writes: Sequence[WriteEntry]
    ) -> WriteEntry:
        df = self._clustered(
            self._condensed(self._scan(version, writes).drop(MONTH_PARTITION_COLUMN))
        )
        return replace(
            self._stage(df, version.by_month_of),
            weight=sum(write.weight for write in writes),
        )

    def _clustered(self, df: DataFrame) -> DataFrame:
        return df.repartitionByRange(*self.sorted_by) if self.sorted_by else df

    def _stage(self, df: DataFrame, by_month_of: str | None) -> WriteEntry:
        folder = f"write={uuid.uuid4().hex}"
        options = COMPRESSION_OPTIONS | (
            MONTHLY_WRITE_OPTIONS | _get_no_dictionary_options(df)
            if by_month_of
            else {}
        )
        options |= (
            {"parquet.page.row.count.limit": ROWS_PER_SORTED_PAGE}
            if self.sorted_by
            else {}
        )
        df = df.sortWithinPartitions(*self.sorted_by) if self.sorted_by else df
        _written_by_this_process.add(f"{self.path}/{folder}")
        if not by_month_of:
            df.write.options(**options).parquet(f"{self.path}/{folder}")
            return WriteEntry(folder, [""])
        df_with_month = add_columns(
            df, **{MONTH_PARTITION_COLUMN: trunc_to_month(by_month_of)}
        )
        with setting(
            df.sparkSession, OPEN_FILES_SETTING, str(MAX_OPEN_PARTITION_WRITERS)
        ), small_tasks(df):
            df_with_month.write.partitionBy(MONTH_PARTITION_COLUMN).options(
                **options
            ).parquet(f"{self.path}/{folder}")
        write_entry = WriteEntry(folder, self._month_folders(folder))
        _written_by_this_process.update(self._paths([write_entry]))
        return write_entry

    def _month_folders(self, folder: str) -> list[str]:
        return [
            name
            for name in HadoopPath(self.spark, f"{self.path}/{folder}").names()
            if name.startswith(MONTH_PARTITION_COLUMN)
        ]

    def _parts_holding(
        self, version: _TableVersion, delete_keys: Sequence[DataFrame]
    ) -> set[str]:
        if not version.by_month_of:
            return set(self.parts())

        def get_affected_months(keys: DataFrame) -> DataFrame:
            if version.by_month_of in keys.columns:
                return project(
                    keys,
                    **{MONTH_PARTITION_COLUMN: trunc_to_month(version.by_month_of)},
                )
            return project(
                restricted(self.read(with_month=True), keys, *keys.columns),
                MONTH_PARTITION_COLUMN,
            )

        return {
            _format_partition_name(month)
            for (month,) in union_all(map(get_affected_months, delete_keys))
            .distinct()
            .collect()
        }

    def _latest(self) -> _TableVersion:
        entry = self._notes.latest()
        return (
            _TableVersion(
                **{
                    **entry,
                    "writes": [WriteEntry(**write) for write in entry["writes"]],
                }
            )
            if entry
            else _TableVersion()
        )

    def _existing(self) -> _TableVersion:
        version = self._latest()
        if not version.number:
            raise FileNotFoundError(f"no finished table at {self.path}")
        return version

    def _paths(self, writes: Sequence[WriteEntry]) -> list[str]:
        return [
            f"{self.path}/{write.folder}/{partition}".rstrip("/")
            for write in writes
            for partition in write.parts
        ]

    def _scan(self, version: _TableVersion, writes: Sequence[WriteEntry]) -> DataFrame:
        schema = StructType.fromJson(version.schema).toNullable().add("write", "string")
        schema_ddl = schema.toDDL() + (
            f", {MONTH_PARTITION_COLUMN} date" if version.by_month_of else ""
        )
        if paths := self._paths(writes):
            return (
                self.spark.read.schema(schema_ddl)
                .option("basePath", self.path)
                .parquet(*paths)
                .drop("write")
            )
        return create_small_dataframe(self.spark, [], schema_ddl).drop("write")

    def _ready_for(self, df: DataFrame) -> _TableVersion:
        version = self._existing()
        table_schema = StructType.fromJson(version.schema)
        if {
            column.name: column.dataType.simpleString() for column in table_schema
        } != dict(df.dtypes):
            raise ValueError(
                f"{self.path} holds {table_schema.simpleString()}, not {df.schema.simpleString()}"
            )
        return version

    def _publish_after(
        self,
        version: _TableVersion,
        writes: list[WriteEntry],
        properties: dict[str, Any],
    ) -> Self:
        merged_properties = version.properties | properties
        return self._publish(
            replace(
                version,
                number=version.number + 1,
                writes=writes,
                properties=merged_properties,
            )
        )

    def _publish(self, version: _TableVersion) -> Self:
        self._notes.add(version.number, asdict(version))
        return self


def _get_no_dictionary_options(df: DataFrame) -> dict[str, bool]:
    """Return write options that disable dictionary encoding for ID and timestamp columns.

    Their values repeat only in consecutive runs, which compress better without a dictionary.
    """
    columns = [
        name
        for name, dtype in df.dtypes
        if name.endswith("_id") or dtype.startswith("timestamp")
    ]
    return {f"parquet.enable.dictionary#{name}": False for name in columns}


def _format_partition_name(month: date | None) -> str:
    return f"{MONTH_PARTITION_COLUMN}={month or '__HIVE_DEFAULT_PARTITION__'}"


def _prune_partitions(
    writes: Sequence[WriteEntry], parts: Collection[str] | None
) -> list[WriteEntry]:
    return [
        replace(
            write,
            parts=[
                partition
                for partition in write.parts
                if parts is None or partition in parts
            ],
        )
        for write in writes
    ]
