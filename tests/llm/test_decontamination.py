import math

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_corpus,
    replace_words,
    make_edge_case_corpus,
    random_text,
)
from unspent.llm import queries
from unspent.llm.decontamination import Decontaminator
from unspent.operators.relational import create_small_dataframe

pytestmark = pytest.mark.side_by_side

BENCHMARK_ITEM = random_text(40, 1)


def make_benchmark(spark, rows):
    return create_small_dataframe(spark, rows, "item_id long, text string")


def test_detects_edited_copies_with_full_alignment_score(slicing_spark):
    words = BENCHMARK_ITEM.split()
    copies = {
        0: BENCHMARK_ITEM,
        1: replace_words(BENCHMARK_ITEM, range(2, 40, 4), "new"),
        2: " ".join(word for i, word in enumerate(words) if i % 7),
        3: " ".join(
            f"{word} indeed" if i % 5 == 0 else word for i, word in enumerate(words)
        ),
        4: " ".join(words[20:] + words[:20]),
        5: " ".join(words[10:23]),
    }
    clean = {6: " ".join(words[10:18]), 7: " ".join(reversed(words)), 8: ""}
    texts = {
        i: f"{random_text(300, 10 + i)} {text} {random_text(300, 30 + i)}"
        for i, text in (copies | clean).items()
    }
    items = make_benchmark(
        slicing_spark, [(7, BENCHMARK_ITEM), (8, random_text(15, 2))]
    )
    matches = {
        row.doc_id: row
        for row in Decontaminator()
        .matches(make_corpus(slicing_spark, texts.items()), items)
        .collect()
    }
    expected_scores = {
        i: brute_force.alignment_score(words, texts[i].split()) for i in copies
    }
    assert {i: row.score for i, row in matches.items()} == expected_scores
    assert (
        matches[0].item_id,
        matches[0].start,
        matches[0].end,
        matches[0].similarity,
    ) == (7, 300, 340, 1.0)


def test_bridging_seeds_detect_copies_without_shared_trigrams(spark):
    words = BENCHMARK_ITEM.split()
    replaced = replace_words(BENCHMARK_ITEM, range(2, 40, 3), "new")
    deleted = " ".join(word for i, word in enumerate(words) if i % 3 != 2)
    inserted = " ".join(
        f"{word} indeed" if i % 2 else word for i, word in enumerate(words)
    )
    texts = [
        f"{random_text(200, 10 + i)} {text} {random_text(200, 30 + i)}"
        for i, text in enumerate([replaced, deleted, inserted])
    ]
    docs = make_corpus(
        spark, enumerate([*texts, None, "two words", random_text(90, 5)])
    )
    items = make_benchmark(spark, [(7, BENCHMARK_ITEM)])
    scores = dict(
        Decontaminator()
        .matches(docs.coalesce(1), items)
        .select("doc_id", "score")
        .collect()
    )
    assert scores == {
        i: brute_force.alignment_score(words, text.split())
        for i, text in enumerate(texts)
    }
    assert Decontaminator(bridging_bits=math.inf).matches(docs, items).isEmpty()


def test_matching_ignores_case_and_punctuation(spark):
    text = "«" + "”, —".join(BENCHMARK_ITEM.upper().split()) + " ÉTÉ»"
    row = (
        Decontaminator()
        .flag(
            make_corpus(spark, [(1, text)]),
            make_benchmark(spark, [(7, f"{BENCHMARK_ITEM} été")]),
        )
        .first()
    )
    assert (row.contaminated, row.item_id, row.similarity) == (True, 7, 1.0)


def test_detects_item_present_in_most_documents(slicing_spark):
    texts = [
        f"{replace_words(BENCHMARK_ITEM, [9, 20, 31], 'all')} {random_text(2, i)}"
        for i in range(600)
    ] + [random_text(50, -7)]
    clean_docs = Decontaminator().keep_clean(
        make_corpus(slicing_spark, enumerate(texts)),
        make_benchmark(slicing_spark, [(7, BENCHMARK_ITEM)]),
    )
    assert [row.doc_id for row in clean_docs.collect()] == [600]


def test_shared_template_alone_is_not_contamination(spark):
    template = random_text(15, 3)
    items = [(i, f"{template} {random_text(20, 100 + i)}") for i in range(50)]
    docs = make_corpus(
        spark, [(1, f"{template} {random_text(20, 4)}"), (2, items[9][1])]
    )
    assert Decontaminator().matches(docs, make_benchmark(spark, items)).select(
        "doc_id", "item_id"
    ).collect() == [(2, 9)]


@pytest.mark.parametrize("n_items", [32, 33, 100])
def test_detects_shared_passage_regardless_of_item_count(slicing_spark, n_items):
    # The passage, its questions and the edited copies are synthetic test data.
    passage = random_text(50, 6)
    items = [(i, f"{passage} {random_text(8, 100 + i)}") for i in range(n_items)]
    copies = [
        passage,
        replace_words(passage, range(2, 50, 4), "new"),
        " ".join(passage.split()[10:23]),
    ]
    texts = [
        f"{random_text(30, 10 + i)} {text} {random_text(30, 30 + i)}"
        for i, text in enumerate(copies)
    ]
    docs = make_corpus(
        slicing_spark,
        enumerate([*texts, " ".join(passage.split()[10:22]), random_text(90, 5)]),
    )
    matches = (
        Decontaminator()
        .matches(docs, make_benchmark(slicing_spark, items))
        .select("doc_id", "item_id", "score")
    )
    assert sorted(matches.collect()) == [
        (doc_id, item_id, brute_force.alignment_score(item.split(), text.split()))
        for doc_id, text in enumerate(texts)
        for item_id, item in items
    ]


def test_template_counts_toward_match_with_item_specific_text(spark):
    # The template, the items and the edited copies are synthetic test data.
    template = random_text(15, 3)
    items = {
        i: f"{template} {random_text(20 if i < 25 else 80, 100 + i)}" for i in range(50)
    }
    copies = {
        9: replace_words(items[9], [15, *range(16, 35, 2)], "new"),
        30: replace_words(items[30], [15, *range(16, 95, 2)], "new"),
        40: " ".join(items[40].split()[:23]),
    }
    matches = Decontaminator().matches(
        make_corpus(spark, [*copies.items(), (99, template)]),
        make_benchmark(spark, items.items()),
    )
    assert sorted(matches.select("doc_id", "item_id", "score").collect()) == [
        (i, i, brute_force.alignment_score(items[i].split(), text.split()))
        for i, text in copies.items()
    ]


def test_handles_edge_case_rows(spark):
    items = [
        (1, LONG_TEXT[-200:]),
        (1, LONG_TEXT[-200:]),
        (2, None),
        (3, ""),
        (4, "ha"),
        (None, random_text(30, 23)),
    ]
    rows = (
        Decontaminator()
        .flag(make_edge_case_corpus(spark), make_benchmark(spark, items))
        .collect()
    )
    assert len(rows) == len(EDGE_CASE_ROWS) and {row.digest for row in rows} == {"mine"}
    assert {
        (row.doc_id, row.item_id, row.n_items) for row in rows if row.contaminated
    } == {(7, 1, 1), (None, None, 1)}


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, BENCHMARK_ITEM)]), ([(1, BENCHMARK_ITEM)], [])]
)
def test_handles_empty_corpus_or_benchmark(spark, docs, items):
    assert (
        Decontaminator()
        .keep_clean(make_corpus(spark, docs), make_benchmark(spark, items))
        .collect()
        == docs
    )


def test_matches_substring_search_on_sample_data(spark, sample_dir):
    def normalize(text):
        return " ".join(
            "".join(c if c.isalnum() else " " for c in text.lower()).split()
        )

    items = [
        normalize(row.text)
        for row in queries.read_table(spark, sample_dir, "benchmark").collect()
    ]
    texts = {
        row.doc_id: normalize(row.text)
        for row in queries.read_table(spark, sample_dir, "documents").collect()
    }
    flagged = {
        row.doc_id
        for row in queries.decontamination(spark, sample_dir)
        .filter("contaminated")
        .collect()
    }
    assert (
        flagged
        == {
            doc_id
            for doc_id, text in texts.items()
            if any(item in text for item in items)
        }
        != set()
    )
