"""Helpers for identifying documents, joining results back to them, and sampling training data."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from unspent.llm.ragged import Ragged
from unspent.llm.text import utf8_bytes
from unspent.operators.membership import join_lookup
from unspent.operators.relational import create_small_dataframe

# Sentinel that makes documents with a null id sort last.
MAX_DOC_ID = 2**63 - 1


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce("text", lit(""))


def text_digest() -> Column:
    """Return a 16-byte hash of the text, used as a compact key in shuffles."""
    return unhex(substring(sha2(text_or_empty(), 256), 1, 32))


def doc_id_or_max() -> Column:
    """Return the document sort key: ``doc_id``, or ``MAX_DOC_ID`` if it is null."""
    return coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID))


def pack_rows(docs: DataFrame, **keys: Column) -> DataFrame:
    """Pack each row into a ``row`` struct next to ``keys``, avoiding name collisions with an operator's columns."""
    return docs.select(
        struct("*").alias("row"), *(key.alias(name) for name, key in keys.items())
    )


def join_results(docs: DataFrame, results: DataFrame, **keys: Column) -> DataFrame:
    """Left join the non-key columns of ``results`` onto ``docs``. ``results`` must be unique on ``keys``."""
    result_cols = [name for name in results.columns if name not in keys]
    return join_lookup(
        pack_rows(docs.drop(*result_cols), **keys), results, *keys, how="left"
    ).select("row.*", *result_cols)


@dataclass(frozen=True)
class SampleLimit:
    """Row and total byte limits for a training sample collected to the driver. Texts are never truncated."""

    max_rows: int = 5000
    max_bytes: int = 2**24

    def draw(self, examples: DataFrame) -> tuple[Ragged, list]:
        """Sample distinct ``(text, label)`` rows and return their texts and labels in pseudorandom order.

        Rows are ordered by content hash, so neither ids nor partitioning affect the sample.
        """
        keyed = examples.select(text_or_empty().alias("text"), "label").withColumn(
            "key", xxhash64("text", "label")
        )
        sizes = (
            keyed.select("key", octet_length("text"))
            .distinct()
            .orderBy("key")
            .limit(self.max_rows)
        )
        sampled_keys, remaining_bytes = [], self.max_bytes
        for key, size in sizes.collect():
            if size <= remaining_bytes:
                sampled_keys.append((key,))
                remaining_bytes -= size
        keys = broadcast(
            create_small_dataframe(examples.sparkSession, sampled_keys, "key long")
        )
        sample = (
            keyed.join(keys, "key", "left_semi").distinct().toArrow().sort_by("key")
        )
        return utf8_bytes(sample["text"].combine_chunks()), sample["label"].to_pylist()
