"""Shared infrastructure for streaming jobs: checkpoints, state and exactly-once writes.

Spark retries a micro-batch if the query stopped before committing it. Each table therefore records
its last batch ID atomically with the data, so a job can skip writes that are already committed.

No job sets a watermark: records arrive weeks late, and billing must not drop any of them.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from unspent.functions.columns import add_columns, project, aggregate_by
from unspent.sources.files import scratch_scope
from unspent.sources.table import Table
from unspent.streaming.lookups import BatchKeys, UpsertTable

# State has an entry for every ID ever seen, so keep it on disk in RocksDB and checkpoint only the changelog.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_STREAM_START_LOCK = Lock()

# Number of batches between cleanups of the files superseded by the job's own compactions.
BATCHES_PER_EXPIRY = 100


class StreamJob(ABC):
    """Base class for streaming jobs that maintain tables in ``folder`` and resume from its checkpoint on restart."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder)
        self._tables: list[Table] = []

    def table(self, name: str, *sorted_by: str) -> Table:
        """Register a table that this job appends to."""
        self._tables.append(
            Table.named(self.spark, name, self.folder, sorted_by=sorted_by)
        )
        return self._tables[-1]

    def live_table(self, name: str, *key_columns: str) -> UpsertTable:
        """Register a table that this job upserts into."""
        table = UpsertTable.named(self.spark, name, self.folder, key=key_columns)
        self._tables.append(table)
        return table

    def indexed(self, name: str, static_df: DataFrame, *sorted_by: str) -> DataFrame:
        """Return a snapshot of ``static_df``, written on first use and sorted for ``BatchKeys`` lookups."""
        snapshot = Table.named(self.spark, name, self.folder, sorted_by=sorted_by)
        return (snapshot if snapshot.exists() else snapshot.replace(static_df)).read()

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Initialize any missing tables and return the stream to process in micro-batches."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch to each table that has not committed it. Materialized intermediates are removed afterwards."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has written so far."""

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the streaming query with a trigger such as ``processingTime="1 minute"``."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
        )
        with _STREAM_START_LOCK, _apply_default_settings(
            self.spark, STATE_STORE_SETTINGS
        ):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/checkpoint"
            )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not all(is_batch_pending(table, batch_id) for table in self._tables):
            # A retry may skip writes, but state only advances when the batch is computed, so force evaluation.
            batch_df.write.format("noop").mode("append").save()
        with scratch_scope(self.spark, "batch"):
            self.absorb(batch_df, batch_id)
        if (batch_id + 1) % BATCHES_PER_EXPIRY == 0:
            for table in self._tables:
                table.expire()


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it.

    ``dropDuplicates`` would shuffle every duplicate to the one task that holds the row's state, whereas
    partial aggregation combines them before the shuffle. The timestamp only identifies the batch: Spark
    fixes it per batch, even across retries, so a row is new if it has been seen with only one timestamp.
    """
    labeled_df = add_columns(stream_df, batch_label="current_timestamp()")
    flagged_df = aggregate_by(
        labeled_df, stream_df.columns, is_new="min(batch_label) = max(batch_label)"
    )
    return flagged_df.filter("is_new").drop("is_new")


def deduplicate_against_log(
    batch_df: DataFrame, log_df: DataFrame, id_column: str
) -> DataFrame:
    """Deduplicate a batch like ``deduplicate_stream``, using the earlier batches in ``log_df`` instead of state.

    Aggregating the batch with the logged rows for its IDs is far cheaper than per-row state reads and writes.
    """
    previous_df = project(
        BatchKeys(batch_df, id_column).covering(log_df),
        *batch_df.columns,
        is_new="false",
    )
    flagged_df = aggregate_by(
        add_columns(batch_df, is_new="true").union(previous_df),
        batch_df.columns,
        is_new="bool_and(is_new)",
    )
    return flagged_df.filter("is_new").drop("is_new")


def is_batch_pending(table: Table, batch_id: int) -> bool:
    """Return whether ``batch_id`` has yet to be committed to the table."""
    last_batch_id = table.properties.get("batch_id", -1)
    if last_batch_id > batch_id:
        raise RuntimeError(
            f"{table.path} is at batch {last_batch_id} but the stream at {batch_id}: was its checkpoint lost?"
        )
    return last_batch_id < batch_id


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, so that a query can copy them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
