"""Streaming file sources for the input tables."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from unspent.operators.sizing import estimate_size_bytes
from unspent.sources.files import VersionLog
from unspent.sources.raw import RawTables
from unspent.sources.schemas import get_id_column, get_schema_ddl

REPLAY_BATCHES = 3
BYTES_PER_FILE = 8 * 2**20


def read_parquet_stream(
    spark: SparkSession, table: str, folder: str, files_per_batch: int = 1
) -> DataFrame:
    """Stream Parquet files from a folder using the table's declared schema."""
    return (
        spark.readStream.schema(get_schema_ddl(table))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def replay_as_stream(
    raw: RawTables, table: str, folder: str, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a table in about ``n_batches`` micro-batches. Restarting with the same ``folder`` picks up new data.

    A Parquet folder with enough files is streamed in place. Any other source is copied to ``folder``
    and range-partitioned by ID, since IDs follow arrival order. A checkpoint is tied to its source,
    so this choice is persisted and never changes. In copy mode, each start copies new or modified
    files. Rows may therefore be delivered more than once, which all jobs tolerate.
    """
    raw = raw.reopened()
    landing_path = f"{folder}/{table}_arrivals"
    version_log = VersionLog(raw.spark, landing_path)
    source_path = raw.path_of(table)
    n_files = len(raw[table].inputFiles())
    if not version_log.count():
        version_log.add(
            1,
            {
                "is_copied": n_files < n_batches
                or not source_path.endswith(".parquet"),
                "taken": {},
            },
        )
    state = version_log.latest()
    if not state["is_copied"]:
        return read_parquet_stream(
            raw.spark, table, source_path, max(math.ceil(n_files / n_batches), 1)
        )

    files_per_batch = (
        estimate_size_bytes(raw[table]) // (n_batches * BYTES_PER_FILE) + 1
    )
    if state["taken"] != raw.manifest([table]):
        new_df = raw.arrived_since(state["taken"], [table]).get(
            table, raw[table].limit(0)
        )
        # Break ties by input partition ID so that even duplicates of one record can span several files.
        partitioned_df = new_df.repartitionByRange(
            n_batches * files_per_batch, get_id_column(table), spark_partition_id()
        )
        partitioned_df.write.parquet(f"{landing_path}/rows", mode="append")
        version_log.add(
            version_log.count() + 1, {"is_copied": True, "taken": raw.manifest([table])}
        )
    return read_parquet_stream(
        raw.spark, table, f"{landing_path}/rows", files_per_batch
    )
