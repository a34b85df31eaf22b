"""Tests for SentencePiece encoding and token length statistics."""

import os
import random
from fractions import Fraction
from hashlib import sha256
from math import ceil
from pathlib import Path

import pytest
from pyspark.sql.functions import array_repeat, lit
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, make_edge_case_corpus
from unspent.llm import queries
from unspent.llm.sentence_pieces import DEFAULT_MODEL, EMPTY_CHUNK_TABLE, PieceTokenizer
from unspent.llm.token_counts import LengthHistogram
from unspent.operators.relational import create_small_dataframe

pytestmark = pytest.mark.side_by_side

FRAGMENTS = [
    " ",
    " ",
    " " * 17,
    "▁",
    "\n",
    "\r",
    "\t",
    "\0",
    *"the ing ción 42 ; 😀 <s> <0x41> 語".split(),
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


def assert_matches_reference(docs, table, reference_tokenizer):
    tokenizer = PieceTokenizer.load()
    encoded = docs.withColumn("ids", tokenizer.encode(table=table))
    rows = encoded.select(
        "text", "ids", tokenizer.decode(), tokenizer.round_trip(table=table)
    ).collect()
    for text, ids, decoded, round_trip in rows:
        assert round_trip == (ids, decoded)
        assert ids == reference_tokenizer.encode(text or "")
        assert (
            decoded == reference_tokenizer.decode(ids) == (text or "").replace("▁", " ")
        )
    return len(rows)


@pytest.mark.parametrize("max_rows", [0, 30, 10_000])
def test_token_ids_match_reference_for_any_chunk_table_size(spark, library, max_rows):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(1000)]
    docs = make_corpus(spark, enumerate(texts)).repartition(4)
    table = PieceTokenizer.load().chunk_table(docs, max_rows)
    assert (
        min(max_rows, 1)
        <= len(table)
        == len(set(table["chunk"].to_pylist()))
        <= max_rows
    )
    assert assert_matches_reference(docs, table, library) == 1000


def test_tokenizer_handles_edge_case_rows(spark, library):
    assert assert_matches_reference(
        make_edge_case_corpus(spark), EMPTY_CHUNK_TABLE, library
    ) == len(EDGE_CASE_ROWS)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_tokenizer_handles_empty_corpus_and_null_text(spark, library, rows):
    docs = make_corpus(spark, rows)
    assert assert_matches_reference(
        docs, PieceTokenizer.load().chunk_table(docs), library
    ) == len(rows)


def test_token_queries_match_reference_on_sample_data(spark, sample_dir, library):
    def hash_text(text):
        return sha256(text.encode()).hexdigest()

    ids_by_doc = {
        row.doc_id: library.encode(row.text)
        for row in queries.read_table(spark, sample_dir, "documents").collect()
    }
    expected = {
        (
            i,
            len(ids),
            hash_text(",".join(map(str, ids))),
            hash_text(library.decode(ids)),
        )
        for i, ids in ids_by_doc.items()
    }
    assert set(queries.sentence_pieces(spark, sample_dir).collect()) == expected
    assert queries.token_counts(spark, sample_dir).first().total_tokens == sum(
        map(len, ids_by_doc.values())
    )


def test_histogram_statistics_match_per_document_lengths(spark):
    rng = random.Random(0)
    raw_lengths = (
        [rng.randrange(2000) for _ in range(60)] + [512] * 37 + [None, 0, 70_000]
    )
    lengths = sorted(length or 0 for length in raw_lengths)
    histogram = LengthHistogram.of(
        create_small_dataframe(spark, zip(raw_lengths), "n int"),
        array_repeat(lit(1), "n"),
    )

    def sum_truncated_lengths(limit):
        return sum(min(length, limit) for length in lengths)

    rows = histogram.table.collect()
    assert (
        sorted(row.n_tokens for row in rows for _ in range(row.n_documents)) == lengths
    )
    for row in rows:
        assert row.truncated_tokens == sum_truncated_lengths(row.n_tokens)
        assert (
            row.cumulative_share
            == sum(length <= row.n_tokens for length in lengths) / 100
        )
    assert histogram.totals().collect() == [(100, sum(lengths), 70_000)]
    limits = [0, 1, 511, 512, 513, 4096, 10**6]
    probabilities = [0.0, 0.07, 0.5, 0.99, 0.995, 1.0]
    assert histogram.truncated_totals(limits).collect() == [
        (limit, sum_truncated_lengths(limit)) for limit in limits
    ]
    ranks = [
        max(ceil(Fraction(str(probability)) * 100), 1) for probability in probabilities
    ]
    assert [row.n_tokens for row in histogram.quantiles(probabilities).collect()] == [
        lengths[rank - 1] for rank in ranks
    ]


def test_histogram_handles_edge_case_rows_and_empty_corpus(spark, library):
    ids = PieceTokenizer.load().encode()
    lengths = [len(library.encode(text or "")) for _, text in EDGE_CASE_ROWS]
    assert LengthHistogram.of(make_edge_case_corpus(spark), ids).totals().first() == (
        len(lengths),
        sum(lengths),
        max(lengths),
    )
    empty_histogram = LengthHistogram.of(make_corpus(spark, []), ids)
    results = (
        empty_histogram.totals(),
        empty_histogram.quantiles([0.5]),
        empty_histogram.truncated_totals([8]),
    )
    assert [df.first() for df in results] == [(0, 0, None), (0.5, None), (8, 0)]
