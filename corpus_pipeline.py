"""Pipeline that cleans raw documents and tokenizes them for training.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns, and empty input produces empty output.

Run with ``spark-submit corpus_pipeline.py INPUT OUTPUT``, where ``OUTPUT`` is a new Parquet directory.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from unspent.llm.corpus import text_or_empty
from unspent.llm.decontamination import Decontaminator
from unspent.llm.near_dedup import NearDuplicates
from unspent.llm.queries import MIN_QUALITY_SCORE, train_quality_model, read_table
from unspent.llm.secret_scan import REDACTED, SecretScanner
from unspent.llm.sentence_pieces import PieceTokenizer
from unspent.operators.relational import materialize
from unspent.session import get_spark


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents below the quality threshold. Null text is scored as empty; without labels, all rows are kept."""
    return docs.filter(train_quality_model(spark, sf_dir).score() >= MIN_QUALITY_SCORE)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-ID row per near-duplicate cluster. Identical rows are duplicates, as are all blank texts."""
    return NearDuplicates().keep_one(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or edited. Null and empty texts are kept."""
    return Decontaminator().keep_clean(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a marker and update ``n_chars``. Documents with no secrets or null text are unchanged."""
    redacted = SecretScanner().redact(docs)
    if "n_chars" not in docs.columns:
        return redacted
    has_marker = col("text").contains(REDACTED)
    return redacted.withColumn(
        "n_chars", when(has_marker, length("text")).otherwise(col("n_chars"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids`` (empty for null or empty text) and whether they decode back to the text."""
    tokenizer = PieceTokenizer.load()
    tokens = tokenizer.round_trip(table=tokenizer.chunk_table(docs))
    return docs.select(
        "doc_id",
        size(tokens.ids).cast("long").alias("n_tokens"),
        tokens.ids.alias("ids"),
        (tokens.decoded == text_or_empty()).alias("round_trips"),
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("sentence_pieces", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    source, target = sys.argv[1:]
    run(get_spark(), source).write.parquet(target)
