"""The numpy routines that run inside tasks."""

from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from unspent.llm.alignment import Aligner
from unspent.llm.bag_minhash import compute_signatures
from unspent.llm.ragged import Ragged, lengths_to_offsets
from unspent.llm.segments import Segmenter
from unspent.llm.softmax import fit_temperature, softmax
from unspent.llm.suffix_array import maximal_repeats, sort_by_doubling
from unspent.llm.text import to_code_points, utf8_bytes, hash_words

deterministic = settings(derandomize=True, deadline=None, database=None)
TEXTS = st.lists(st.none() | st.text("ab \n\0é😀", max_size=40), min_size=1, max_size=6)
SYMBOLS = st.lists(st.integers(0, 2), max_size=30)


@deterministic
@given(TEXTS, st.integers(1, 60))
def test_blocks_keep_every_character(texts, size):
    rows = [
        row
        for block in utf8_bytes(pa.array(["skipped", *texts])[1:]).blocks(size)
        for row in to_code_points(block)
    ]
    assert ["".join(map(chr, row)) for row in rows] == [text or "" for text in texts]


@deterministic
@given(TEXTS, st.integers(1, 4))
def test_word_ngrams_hash_alike_exactly_when_they_are_equal(texts, n):
    hashes = hash_words(utf8_bytes(pa.array(texts, pa.string()))).ngrams(n)
    worded = map(brute_force.words_of, texts)
    ngrams = [
        [tuple(words[i : i + n]) for i in range(len(words) - n + 1)] for words in worded
    ]
    assert hashes.lengths.tolist() == list(map(len, ngrams))
    flat = [ngram for row in ngrams for ngram in row]
    assert (
        len(set(zip(flat, hashes.values, strict=True)))
        == len(set(flat))
        == len(set(hashes.values))
    )


@deterministic
@given(st.lists(SYMBOLS, min_size=1, max_size=4), st.integers(1, 3))
def test_an_ngram_with_a_gap_hashes_like_its_other_values_in_a_row(rows, gap):
    def ragged(lists):
        return Ragged(
            np.array(sum(lists, []), np.uint64),
            lengths_to_offsets(list(map(len, lists))),
        )

    closed_up = [
        row[i : i + gap] + row[i + gap + 1 : i + 4]
        for row in rows
        for i in range(len(row) - 3)
    ]
    hashes = ragged(rows).ngrams(4, without=gap)
    assert hashes.lengths.tolist() == [max(len(row) - 3, 0) for row in rows]
    assert hashes.values.tolist() == ragged(closed_up).ngrams(3).values.tolist()


@deterministic
@given(SYMBOLS, st.integers(1, 4))
def test_the_interval_scan_finds_all_maximal_repeats_with_all_occurrences(
    symbols, min_length
):
    ended = [*symbols, -1]
    order, lcp = sort_by_doubling(np.array(ended))
    assert order.tolist() == sorted(range(len(ended)), key=lambda start: ended[start:])
    assert lcp[1:].tolist() == [
        len(commonprefix([ended[a:], ended[b:]])) for a, b in pairwise(order)
    ]

    intervals = zip(
        *maximal_repeats(lcp, np.array(ended)[order - 1], min_length), strict=True
    )
    found = {
        tuple(ended[order[first] :][:length]): sorted(order[first:end])
        for first, end, length in intervals
    }
    assert found == brute_force.find_maximal_repeats(symbols, min_length)


@deterministic
@given(
    st.lists(st.text("ab", max_size=300), min_size=1, max_size=4),
    st.sampled_from([8, 12, 30, 100]),
)
def test_each_window_is_in_one_segment_and_equal_windows_share_their_key(texts, window):
    segmenter = Segmenter(window)
    array = pa.array([*texts, "a" * 400])
    key_of = {}
    numbers = pa.array(
        [list(range(len(keys))) for keys in segmenter.keys(array)], pa.list_(pa.int32())
    )
    for text, segments in zip(
        array.to_pylist(), segmenter.extract(array, numbers).to_pylist(), strict=True
    ):
        starts = []
        for segment in segments:
            for offset in range(len(segment["bytes"]) - window + 1):
                starts.append(segment["start"] + offset)
                assert (
                    key_of.setdefault(
                        segment["bytes"][offset:][:window], segment["key"]
                    )
                    == segment["key"]
                )
        assert starts == list(range(len(text) - window + 1))


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ({1: 1}, {1: 1}),
        ({1: 1}, {2: 1}),
        ({1: 3}, {1: 7}),
        ({1: 100_000, 2: 5}, {1: 70_000, 3: 20_000}),
        (dict.fromkeys(range(500), 1), dict.fromkeys(range(100, 600), 1)),
        ({i: i for i in range(1, 50)}, {i: 50 - i for i in range(1, 50)}),
    ],
)
def test_signatures_agree_as_often_as_the_weighted_jaccard_similarity_says(one, other):
    size = 10_000
    bags = Ragged(np.array([*one, *other]), lengths_to_offsets([len(one), len(other)]))
    first, second = compute_signatures(
        bags, np.array([*one.values(), *other.values()]), size
    )
    expected = float(brute_force.weighted_jaccard(Counter(one), Counter(other)))
    assert (first == second).mean() == pytest.approx(
        expected, abs=4 * (expected * (1 - expected) / size) ** 0.5
    )


@deterministic
@given(SYMBOLS, SYMBOLS)
def test_alignment_equals_the_full_table(item, passage):
    score, start, end = Aligner().align(np.array(item, int), np.array(passage, int))
    assert (
        score
        == brute_force.alignment_score(item, passage)
        == brute_force.alignment_score(item, passage[start:end])
    )


def test_the_temperature_undoes_overconfidence():
    random = np.random.default_rng(0)
    logits = random.normal(0, 2, (4000, 3))
    classes = np.array([random.choice(3, p=chances) for chances in softmax(logits)])
    assert fit_temperature(3 * logits, classes) == pytest.approx(3, rel=0.1)
