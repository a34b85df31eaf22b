"""Helpers for running NumPy code on blocks of texts in Spark's Python workers."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from unspent.llm.ragged import Ragged
from unspent.llm.text import utf8_bytes
from unspent.sources.files import HadoopPath, create_scratch_folder

# Small enough that the arrays derived from one block fit in the CPU cache.
BLOCK_BYTES = 2**17

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = threading.Lock()


def ship_library() -> None:
    """Ship this library so workers can import it without installing it. No-op if it was submitted as a zip."""
    spark = SparkSession.active()
    package_root = Path(__file__).parents[1]
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not package_root.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package_root.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_root.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{create_scratch_folder(spark, 'code')}/unspent-workers.zip"
        HadoopPath(spark, path).create(zip_buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_contexts.add(spark.sparkContext)


def apply_arrow_udf(
    func: Callable[..., pa.Array], return_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF that receives one Arrow array per input column."""
    ship_library()

    def apply(*arrays: pa.Array) -> pa.Array:
        return func(*arrays)

    return arrow_udf(apply, return_type)(*columns)


def apply_text_udf(
    func: Callable[[Ragged], pa.Array],
    return_type: str,
    text: Column | str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to blocks of texts as an Arrow UDF. Invalid UTF-8 is replaced with U+FFFD."""
    ship_library()

    def apply_to_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            func(block)
            for texts in batches
            for block in utf8_bytes(texts).blocks(block_bytes)
        )

    return arrow_udf(apply_to_blocks, return_type)(make_valid_utf8(text))


def map_text_partitions(
    docs: DataFrame,
    func: Callable[[Iterator[Ragged]], Iterator[pa.RecordBatch]],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of text blocks and return the resulting rows."""
    ship_library()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return func(
            block
            for batch in batches
            for block in utf8_bytes(batch[0]).blocks(block_bytes)
        )

    return docs.select(make_valid_utf8("text").alias("text")).mapInArrow(
        process_partition, schema
    )


def bucket_counts(
    docs: DataFrame, bucket_fn: Callable[[Ragged], np.ndarray], n_buckets: int
) -> np.ndarray:
    """Count how often ``bucket_fn`` returns each bucket index across all texts, pre-aggregating per partition."""

    def count_partition(blocks: Iterator[Ragged]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for block in blocks:
            np.add.at(counts, bucket_fn(block), 1)
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "n": counts[nonempty_buckets]}
        )

    totals = (
        map_text_partitions(docs, count_partition, "bucket long, n long")
        .groupBy("bucket")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(n_buckets, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts
