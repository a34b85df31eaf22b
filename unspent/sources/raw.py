"""Access to the raw input tables of a pipeline run."""

from collections.abc import Iterable, Iterator, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from unspent.sources.files import HadoopPath
from unspent.sources.schemas import COLUMNS, RAW_TABLES, get_schema_ddl
from unspent.sources.table import Table

Tables = Mapping[str, DataFrame]

# Table name -> file path -> fingerprint. The fingerprint changes when the file is rewritten.
Manifest = Mapping[str, Mapping[str, str]]


class RawTables(Mapping[str, DataFrame]):
    """The input tables in a folder, keyed by name and loaded lazily with their declared schemas.

    A table is either a Parquet file or folder named ``<name>.parquet``, or a ``Table`` named
    ``<name>``, as written by the CSV loader. Any function that accepts ``Tables`` also accepts
    a plain dictionary of DataFrames.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._opened: dict[str, DataFrame] = {}
        self._listed: dict[str, dict[str, str]] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            schema = get_schema_ddl(name)
            path = self.path_of(name)
            if path.endswith(".parquet"):
                self._opened[name] = self.spark.read.schema(schema).parquet(path)
            else:
                self._opened[name] = Table(self.spark, path).read()
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return (
            name in COLUMNS and HadoopPath(self.spark, self.path_of(str(name))).exists()
        )

    def __iter__(self) -> Iterator[str]:
        return (name for name in COLUMNS if name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def path_of(self, name: str) -> str:
        """Return the table's storage path."""
        table = Table(self.spark, f"{self.folder}/{name}")
        return table.path if table.exists() else f"{table.path}.parquet"

    def reopened(self) -> "RawTables":
        """Return a new instance that sees the current files. Loaded tables keep their original file listing."""
        return RawTables(self.spark, self.folder)

    def manifest(self, names: Iterable[str] = RAW_TABLES) -> Manifest:
        """Return the file manifest of the given tables, so that a job can record what it has processed."""
        return {name: self._files(name) for name in names}

    def arrived_since(
        self, processed: Manifest, names: Iterable[str] = RAW_TABLES
    ) -> Tables:
        """Read the files added or modified since the ``processed`` manifest, omitting tables that have none."""
        new_files = {
            name: [
                path
                for path, _ in self._files(name).items()
                - processed.get(name, {}).items()
            ]
            for name in names
        }
        return {
            name: self.spark.read.schema(get_schema_ddl(name)).parquet(*paths)
            for name, paths in new_files.items()
            if paths
        }

    def has_lost(self, processed: Manifest) -> bool:
        """Return whether a processed file was deleted or modified, in which case any row may have been removed."""
        return any(
            files.items() - self._files(name).items()
            for name, files in processed.items()
        )

    def _files(self, name: str) -> dict[str, str]:
        if name not in self._listed:
            paths = map(unquote, self[name].inputFiles())
            self._listed[name] = {
                path: HadoopPath(self.spark, path).stamp() for path in paths
            }
        return self._listed[name]
