import random

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    make_corpus,
    replace_words,
    make_edge_case_corpus,
    random_text,
)
from unspent.llm.components import connected_components
from unspent.llm.near_dedup import NearDuplicates
from unspent.operators.relational import create_small_dataframe

pytestmark = pytest.mark.side_by_side


def families():
    """Generate copies with up to five edits each, so that many pairs are near the similarity threshold."""
    rng = random.Random(1)
    originals = [random_text(150, seed) for seed in range(4)]
    return [
        replace_words(text, rng.sample(range(150), rng.randrange(6)), i % 20)
        for i, text in enumerate(originals * 40)
    ]


def drifting():
    """Generate sliding-window texts similar only to their neighbours, so no leader matches its entire LSH bucket."""
    words = random_text(700, 5).split()
    return [
        " ".join(words[start : start + 100])
        for start in [*range(0, 300, 9), *range(320, 600, 10)]
    ]


def boilerplate():
    return [
        f"{random_text(120, 6)} {random_text(n_unique, 100 + i)}"
        for i, n_unique in enumerate([*range(8, 60, 2)] * 4)
    ]


def repetitive():
    """Generate texts with the same set of shingles but different shingle counts."""
    return [f"{random_text(10, 7)} " * n for n in (2, 3, 10, 11, 12, 20, 24, 50)] + [
        "one two",
        "one  two",
        "two one",
    ]


@pytest.mark.parametrize("make", [families, drifting, boilerplate, repetitive])
def test_clusters_match_brute_force(slicing_spark, make):
    texts = make()
    random.Random(0).shuffle(texts)
    rows = (
        NearDuplicates()
        .classify(make_corpus(slicing_spark, enumerate(texts)))
        .collect()
    )
    expected = brute_force.cluster_near_duplicates(dict(enumerate(texts)))
    assert 1 < len(set(expected.values())) < len(set(texts))
    assert {row.doc_id: row.class_id for row in rows} == expected
    assert all(
        row.class_size == list(expected.values()).count(row.class_id) for row in rows
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        random_text(104, 1),
        random_text(84, 1),
        random_text(104, 2),
        random_text(83, 2),
    ]
    deduplicated = NearDuplicates().keep_one(make_corpus(spark, enumerate(texts)))
    assert sorted(row.doc_id for row in deduplicated.collect()) == [0, 2, 3]


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_corpus(spark)
    deduplicated = NearDuplicates().keep_one(docs)
    assert deduplicated.columns == docs.columns
    assert [row.doc_id for row in deduplicated.orderBy("doc_id").collect()] == [
        None,
        0,
        3,
        4,
        5,
        6,
        7,
        20,
        21,
        21,
    ]


def test_handles_empty_corpus(spark):
    assert NearDuplicates().classify(make_corpus(spark, [])).collect() == []


def test_connected_components_handles_chain_star_and_self_loop(spark, tmp_path):
    nodes = random.Random(0).sample(range(1000), 100)
    edges = [
        *zip(nodes[:59], nodes[1:60], strict=True),
        *((nodes[60], node) for node in nodes[60:]),
    ]
    roots = dict(
        connected_components(
            create_small_dataframe(spark, edges, "a long, b long"), str(tmp_path)
        ).collect()
    )
    assert {
        node: roots.get(node, node) for node in nodes
    } == brute_force.find_component_roots(nodes, edges)
