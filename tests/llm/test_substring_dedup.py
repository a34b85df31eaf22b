import random
from collections import defaultdict
from hashlib import sha256

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_edge_case_corpus,
    random_text,
)
from unspent.llm import queries
from unspent.llm.substring_dedup import RepeatFinder

pytestmark = pytest.mark.side_by_side


def run_substring_dedup(docs, finder=RepeatFinder()):
    return finder.find(docs).remove_from(docs).collect()


def index_by_doc_id(rows):
    return {
        row.doc_id: (list(map(tuple, row.removed)), bytes(row.kept)) for row in rows
    }


def make_overlapping_texts():
    rng = random.Random(0)
    passage = random_text(80, 0, "abñ😀")
    parts = [passage[rng.randrange(60) : rng.randrange(100, 400)] for _ in range(59)]
    texts = [
        f"{random_text(8, i)} {part} {random_text(8, -i)}"
        for i, part in enumerate(parts, 1)
    ]
    texts += ["x" + "q" * n + "y" for n in (99, 100, 101)] + [
        f"{random_text(1, n)} " * n for n in range(12, 40)
    ]
    texts += [
        random_text(40, 99) * 3,
        *[random_text(50, 98)] * 20,
        "<" + random_text(60, 97)[:99] + ">",
        "[" + random_text(60, 97)[:99] + "]",
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts, -5))


@pytest.mark.parametrize(
    ("min_length", "max_segments"), [(100, 2048), (100, 2), (20, 5)]
)
def test_removes_all_but_first_occurrence(slicing_spark, min_length, max_segments):
    texts = make_overlapping_texts()
    rows = run_substring_dedup(
        make_corpus(slicing_spark, texts.items()),
        RepeatFinder(min_length, max_segments),
    )
    assert index_by_doc_id(rows) == brute_force.remove_repeats(texts, min_length)


def test_lists_all_occurrences_of_each_repeat(spark):
    passage = random_text(60, 0)
    texts = {
        i: f"{random_text(9, i)}|{passage[3 * i : 300 - i]}|{random_text(9, -i)}"
        for i in range(1, 8)
    }
    texts[9] = texts[1] + texts[1]
    groups = defaultdict(list)
    for row in (
        RepeatFinder().find(make_corpus(spark, texts.items())).occurrences().collect()
    ):
        groups[row.first_doc_id, row.first_start, row.length, row.n_occurrences].append(
            (row.doc_id, row.start)
        )
    assert max(map(len, groups.values())) == 9
    for (doc_id, start, length, n_occurrences), occurrences in groups.items():
        repeat = texts[doc_id][start : start + length]
        expected = [
            (i, pos)
            for i, text in texts.items()
            for pos in range(len(text))
            if text.startswith(repeat, pos)
        ]
        assert sorted(occurrences) == expected
        assert (
            expected[0] == (doc_id, start)
            and len(expected) == n_occurrences
            and length >= 100
        )


def test_handles_edge_case_rows(spark):
    rows = run_substring_dedup(make_edge_case_corpus(spark))
    expected = brute_force.remove_repeats(dict(enumerate(EDGE_CASE_TEXTS)), 100)
    assert index_by_doc_id(row for row in rows if row.doc_id in expected) == expected
    other_modified_rows = [
        (row.doc_id, row.text)
        for row in rows
        if row.removed and row.doc_id not in expected
    ]
    assert other_modified_rows == [(None, random_text(60, 21))]
    assert {(row.doc, row.version, row.row) for row in rows} == {("mine",) * 3}


def test_texts_with_shared_keys_but_no_shared_window_are_unchanged(spark):
    texts = [f"{delimiter}{random_text(30, 1)[:99]}{delimiter}" for delimiter in "<>"]
    assert [
        row.removed for row in run_substring_dedup(make_corpus(spark, enumerate(texts)))
    ] == [[], []]


def test_handles_empty_corpus(spark):
    assert run_substring_dedup(make_corpus(spark, [])) == []


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    texts = dict(
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            len(texts[doc_id].encode()),
            sum(b - a for a, b in spans),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in brute_force.remove_repeats(
            texts, 100
        ).items()
    ]
    assert sorted(queries.substring_dedup(spark, sample_dir).collect()) == expected
