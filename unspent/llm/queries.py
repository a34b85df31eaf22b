"""Entry points that run each corpus operator, with its production settings, on the tables in a directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from unspent.functions.columns import add_columns, project
from unspent.llm.decontamination import Decontaminator
from unspent.llm.language_id import LanguageIdentifier
from unspent.llm.near_dedup import NearDuplicates
from unspent.llm.quality_classifier import QualityClassifier, QualityModel
from unspent.llm.quality_rules import QualityRules
from unspent.llm.secret_scan import ENTROPY_KIND, PATTERNS, SecretScanner
from unspent.llm.sentence_pieces import PieceTokenizer
from unspent.llm.substring_dedup import RepeatFinder
from unspent.llm.token_counts import LengthHistogram
from unspent.llm.url_filter import ALLOW, BLOCK, Rule, UrlModel, label_by_words

# Favor recall: dropping a good document is worse than keeping a borderline one.
MIN_QUALITY_SCORE = 0.3

URL_RULES = (
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` assigns a document to ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on ``labels``, holding out the first of five folds."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(0, 5))
    return QualityClassifier().fit(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and whether it was held out from training."""
    score = train_quality_model(spark, data_dir).score().alias("score")
    scored = read_table(spark, data_dir, "documents").select(
        "doc_id", in_fold(0, 5).alias("held_out"), score
    )
    return add_columns(scored, predicted=f"int(score >= {MIN_QUALITY_SCORE}D)")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 100-byte substrings that occur earlier in the corpus and summarize the result per document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return project(
        RepeatFinder().find(docs).remove_from(docs),
        "doc_id",
        n_bytes="bigint(coalesce(octet_length(text), 0))",
        n_removed="aggregate(removed, 0L, (n, span) -> n + span.end - span.start)",
        n_spans="bigint(size(removed))",
        kept_sha256="sha2(kept, 256)",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics and whether it passes the quality rules."""
    evaluated = QualityRules().judge(read_table(spark, data_dir, "documents"))
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated.select(
        "doc_id",
        *metrics,
        "base_failed",
        "kept",
        "n_repeats",
        "longest_repeat",
        "repeat_chars",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out the third of four folds from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    prediction = LanguageIdentifier().fit(docs.filter(~held_out)).predict()
    predicted = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    )
    return project(
        predicted, "doc_id", "held_out", lang_pred="found.language", score="found.score"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per known pattern and the spans of all detected secrets."""

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    kinds = (pattern.kind for pattern in PATTERNS)
    pattern_spans = f"filter(secrets, span -> span.kind != '{ENTROPY_KIND}')"
    return project(
        SecretScanner().scan(read_table(spark, data_dir, "documents")),
        "doc_id",
        **{
            f"n_{kind}": f"bigint(size(filter(secrets, span -> span.kind = '{kind}')))"
            for kind in kinds
        },
        base_sha256=f"sha2({format_spans(pattern_spans)}, 256)",
        spans=format_spans("secrets"),
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer = PieceTokenizer.load()
    tokens = tokenizer.round_trip(table=tokenizer.chunk_table(docs))
    return project(
        docs.select("doc_id", tokens.ids.alias("ids"), tokens.decoded.alias("decoded")),
        "doc_id",
        n_tokens="bigint(size(ids))",
        ids_sha256="sha2(array_join(CAST(ids AS array<string>), ','), 256)",
        decoded_sha256="sha2(decoded, 256)",
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each URL by rule, falling back to a tree model trained on hosts labelled by unsafe keywords."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    classified = UrlModel.fit(label_by_words(pages)).judge(pages, URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of document token counts, with totals, quantiles and truncated totals at each length."""
    return LengthHistogram.of(
        read_table(spark, data_dir, "documents"), PieceTokenizer.load().encode()
    ).table


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is kept as the cluster's representative."""
    classified = NearDuplicates().classify(read_table(spark, data_dir, "documents"))
    return project(
        classified, "doc_id", "class_id", "class_size", kept="doc_id <=> class_id"
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and report the most similar item."""
    flagged = Decontaminator().flag(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged.select("doc_id", "contaminated", "n_items", "item_id", "similarity")
