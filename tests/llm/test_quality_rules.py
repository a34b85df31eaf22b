import random

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_edge_case_corpus,
    random_text,
)
from unspent.llm import queries
from unspent.llm.quality_rules import QualityRules

pytestmark = pytest.mark.side_by_side


def assert_metrics_match(row, text):
    expected = brute_force.compute_rule_metrics(text)
    assert {name: row[name] for name in expected} == expected
    assert row.base_failed == (
        row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
    )
    assert not (row.base_failed and row.kept)


def test_repeats_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        "".join(
            rng.choice(["a", "é# "]) + rng.choice([" ", "\n", "\t ", "\x0b", "\r\n"])
            for _ in range(n_words)
        )
        for n_words in range(70)
    ]
    for row in QualityRules().judge(make_corpus(spark, enumerate(texts))).collect():
        assert_metrics_match(row, row.text)
        repeats = brute_force.find_maximal_repeats(brute_force.words_of(row.text), 8)
        covered = {
            start + i
            for repeat, starts in repeats.items()
            for start in starts
            for i in range(len(repeat))
        }
        assert (row.n_repeats, row.longest_repeat) == (
            len(repeats),
            max(map(len, repeats), default=0),
        )
        assert row.repeat_spans == brute_force.flags_to_spans(
            [i in covered for i in range(row.n_words)]
        )


def test_each_threshold_is_enforced_independently(spark):
    long_words = " ".join(word * 9 for word in random_text(10, 2).split())
    texts = [
        random_text(20, 1),
        random_text(19, 1),
        f"{long_words} {random_text(100, 3)} {long_words}",
        f"{random_text(200, 4)} {random_text(2000, 5)} {random_text(200, 4)}",
        f"{random_text(201, 4)} {random_text(2000, 5)} {random_text(201, 4)}",
    ]
    results = (
        QualityRules()
        .judge(make_corpus(spark, enumerate(texts)))
        .orderBy("doc_id")
        .select("base_failed", "kept")
    )
    assert results.collect() == [
        (False, True),
        (True, False),
        (False, False),
        (False, True),
        (False, False),
    ]


def test_handles_edge_case_rows(spark):
    rows = QualityRules().judge(make_edge_case_corpus(spark)).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        assert_metrics_match(row, row.text)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_corpus_or_null_text(spark, rows):
    assert QualityRules().judge(make_corpus(spark, rows)).select(
        "n_words", "kept"
    ).collect() == [(0, False)] * len(rows)


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    for row in queries.quality_rules(spark, sample_dir).join(docs, "doc_id").collect():
        assert_metrics_match(row, row.text)
