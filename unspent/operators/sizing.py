"""DataFrame size estimates and skew detection, used by operators to choose an execution strategy."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from unspent.session import setting, get_original_setting

# Target size when adaptive query execution (AQE) coalesces shuffle partitions.
TASK_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# Initial number of shuffle partitions. AQE coalesces them, but never splits them for a window.
PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Kept small because a task that computes a model sorts its partition several times and may fan out its rows.
SHUFFLED_BYTES_PER_TASK = 24 * 2**20

# Approximate ratio of shuffle size to Parquet size for the same rows.
SHUFFLE_EXPANSION_FACTOR = 2

# The size one task can safely hold. Has the same default as Spark's broadcast threshold and is measured the same way.
SMALL_BYTES_SETTING = "spark.unspent.smallBytes"
DEFAULT_SMALL_BYTES = 10 * 2**20

# A key with fewer rows than this is not worth splitting, regardless of partition size.
HOT_ROWS_SETTING = "spark.unspent.minHotRows"
DEFAULT_MIN_HOT_ROWS = 250_000

# A key within one core's share of the rows causes no straggler, so it isn't split up to this multiple of the minimum.
SKEW_TOLERANCE_FACTOR = 4

# Assumed row width. Inputs no larger than the minimum hot-key row count at this width are not worth sampling.
ROW_BYTES = 32

SLICES_PER_PARTITION = 16
SAMPLES_PER_SLICE = 4
MIN_SAMPLE_SIZE = 20_000


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate. It triggers no Spark job, but is inflated by any join."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_input_bytes(rows: DataFrame) -> int:
    """Return the total size of the DataFrame's sources, skipping those of unknown size. Joins don't inflate it."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
    return sum(
        size for size in sizes if size < rows.sparkSession._jconf.defaultSizeInBytes()
    )


def get_small_bytes_threshold(spark: SparkSession) -> int:
    """Return the number of bytes a task can safely hold in memory."""
    return int(spark.conf.get(SMALL_BYTES_SETTING, str(DEFAULT_SMALL_BYTES)))


def fits_in_task(rows: DataFrame, n_pieces: int = 1) -> bool:
    """Return whether ``rows``, or one of its ``n_pieces`` equal partitions, fits in a task's memory."""
    return estimate_size_bytes(rows) <= n_pieces * get_small_bytes_threshold(
        rows.sparkSession
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the session's auto broadcast join threshold."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces small ones."""
    return int(
        get_original_setting(spark, PARTITIONS_SETTING)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def get_max_task_bytes(spark: SparkSession) -> int:
    """Return the maximum shuffle bytes per task, capped by the session's advisory partition size."""
    advisory_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            spark.conf.get(TASK_BYTES_SETTING)
        )
    )
    return min(advisory_bytes, SHUFFLED_BYTES_PER_TASK)


def estimate_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, increased if the input would exceed the per-task size limit."""
    spark = rows.sparkSession
    return max(
        get_shuffle_partitions(spark),
        ceil(
            SHUFFLE_EXPANSION_FACTOR * get_input_bytes(rows) / get_max_task_bytes(spark)
        ),
    )


@contextmanager
def small_tasks(rows: DataFrame) -> Iterator[None]:
    """Temporarily tune shuffle settings for computing ``rows``, so larger inputs get more tasks, not larger ones."""
    spark = rows.sparkSession
    n_partitions = estimate_shuffle_partitions(rows)
    with (
        setting(spark, TASK_BYTES_SETTING, str(get_max_task_bytes(spark))),
        setting(
            spark,
            PARTITIONS_SETTING,
            lambda current: str(max(n_partitions, int(current or 0))),
        ),
    ):
        yield


def get_min_hot_rows(spark: SparkSession) -> int:
    """Return the minimum row count for a key to be treated as hot."""
    return int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS)))


@dataclass(frozen=True)
class SkewProbe:
    """A sample for detecting *hot* keys: those with more rows than one shuffle partition should hold.

    Hot keys should be split into slices of ``slice_rows`` rows. Slice size scales with the input, so the
    slice count and the sample size depend only on the number of shuffle partitions.

    Attributes:
        sample: The sampled rows. They affect only partitioning, never results.
        hot_from: The minimum number of sampled rows for a key to be hot.
        per_slice: The number of sampled rows that represent one slice.
        slice_rows: The target number of input rows per slice.
    """

    sample: DataFrame
    hot_from: int
    per_slice: int
    slice_rows: int

    @classmethod
    def of(cls, rows: DataFrame, n_partitions: int | None = None) -> "SkewProbe | None":
        """Count and sample ``rows``, or return None if the input is too small to have a hot key.

        ``n_partitions`` defaults to the session's shuffle partition count.
        """
        spark = rows.sparkSession
        min_hot_rows = get_min_hot_rows(spark)
        if (
            estimate_size_bytes(rows) <= min_hot_rows * ROW_BYTES
            or (n_rows := rows.count()) < min_hot_rows
        ):
            return None
        tolerated_rows = min(
            n_rows // spark.sparkContext.defaultParallelism,
            SKEW_TOLERANCE_FACTOR * min_hot_rows,
        )
        hot_threshold = max(
            min_hot_rows,
            tolerated_rows,
            n_rows // (n_partitions or get_shuffle_partitions(spark)),
        )
        slice_rows = max(hot_threshold // SLICES_PER_PARTITION, 1)
        fraction = min(
            max(SAMPLES_PER_SLICE / slice_rows, MIN_SAMPLE_SIZE / n_rows), 1.0
        )
        return cls(
            rows.sample(fraction, seed=0),
            round(hot_threshold * fraction),
            round(slice_rows * fraction),
            slice_rows,
        )
