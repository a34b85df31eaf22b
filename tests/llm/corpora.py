"""Small synthetic corpora for tests."""

import random
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from unspent.operators.relational import create_small_dataframe

# Names that collide with the operators' output or internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "doc",
    "digest",
    "version",
    "key",
    "first",
    "label",
    "ids",
    "kept",
    "removed",
    "secrets",
    "class_id",
)


def random_text(n_words: int, seed: int, alphabet: str = string.ascii_lowercase) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def replace_words(text: str, positions: Iterable[int], tag: object) -> str:
    """Replace the words at the given positions with tagged placeholders."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"x{tag}y{position}"
    return " ".join(words)


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id long, text string")


LONG_TEXT = random_text(60_000, -1)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "\0",
    "😀 ñ ▁ 日本語",
    "a" * 50_000,
    "ha " * 20_000,
    LONG_TEXT,
]

# The edge case texts, plus a duplicate row, an ID with two different texts, and rows with null IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(20, random_text(60, 20))] * 2,
    (21, random_text(60, 21)),
    (21, random_text(60, 22)),
    (None, random_text(60, 21)),
    (None, random_text(60, 23)),
    (None, None),
]


def make_edge_case_corpus(spark: SparkSession) -> DataFrame:
    return make_corpus(spark, EDGE_CASE_ROWS).withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS}
    )
