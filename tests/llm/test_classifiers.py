"""Tests for the quality classifier and the language identifier."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, upper, when

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_edge_case_corpus,
    random_text,
)
from unspent.llm import queries
from unspent.llm.corpus import SampleLimit
from unspent.llm.language_id import LanguageIdentifier
from unspent.llm.quality_classifier import QualityClassifier
from unspent.operators.relational import create_small_dataframe

pytestmark = pytest.mark.side_by_side

FAST_CLASSIFIER = QualityClassifier(n_steps=1500)
ALPHABETS = {"aa": "aeioubcdfg", "bb": "aeioubcdhj", "el": "αβγδεζηθικ"}


def make_labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, quality int")


def corrupt_text(text, seed):
    """Apply one of three synthetic corruptions: symbol noise, uppercasing or word repetition."""
    words = text.split()
    variants = (
        [word + "###" for word in words],
        [word.upper() for word in words],
        sorted(words[:4] * 15),
    )
    return " ".join(random.Random(seed).choice(variants))


def test_quality_classifier_learns_labels_and_scores_full_text(spark):
    texts = [
        random_text(60, i) if i % 3 else corrupt_text(random_text(60, i), i)
        for i in range(400)
    ]
    texts.append(f"{random_text(500, 0)} {random_text(20_000, 1).upper()}")
    docs = make_corpus(spark, enumerate(texts))
    model = FAST_CLASSIFIER.fit(
        docs, make_labels(spark, [(i, int(i % 3 > 0)) for i in range(300)])
    )
    predictions = dict(
        docs.filter("doc_id >= 300").select("doc_id", model.score() >= 0.5).collect()
    )
    assert predictions == {i: i % 3 > 0 for i in range(300, 400)} | {400: False}


def test_quality_classifier_handles_edge_case_rows(spark):
    docs = make_edge_case_corpus(spark)
    edge_case_labels = [
        (0, 0),
        (1, 0),
        (6, 0),
        (20, 1),
        (20, 1),
        (21, 1),
        (21, None),
        (None, 1),
        (3, 7),
        (99, 1),
    ]
    scores = docs.select(
        "text", FAST_CLASSIFIER.fit(docs, make_labels(spark, edge_case_labels)).score()
    ).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    score_by_text = dict(scores)
    assert score_by_text[None] == score_by_text[""] == pytest.approx((3 + 1) / (5 + 2))
    assert (
        score_by_text["ha " * 20_000] < 0.1 and score_by_text[random_text(60, 20)] > 0.9
    )


@pytest.mark.parametrize("rows", [[], [(1, "some text")]])
def test_predictions_are_neutral_without_training_data(spark, rows):
    docs = make_corpus(spark, rows).withColumn("lang", lit(None).cast("string"))
    predictions = docs.select(
        FAST_CLASSIFIER.fit(docs, make_labels(spark, [])).score(),
        LanguageIdentifier().fit(docs).predict(),
    )
    assert predictions.collect() == [(0.5, ("und", 0.0))] * len(rows)


def test_quality_classifier_held_out_accuracy_on_sample_data(spark, sample_dir):
    scored = queries.quality_scores(spark, sample_dir).join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    acceptance_rates = dict(
        scored.filter("held_out").groupBy("quality").avg("predicted").collect()
    )
    assert acceptance_rates[1] >= 0.98 and acceptance_rates[0] <= 0.15


def test_quality_classifier_accepts_out_of_vocabulary_text(spark, sample_dir):
    oov_docs = make_corpus(
        spark, [(seed, random_text(300, seed)) for seed in range(20)]
    )
    assert oov_docs.filter(
        queries.train_quality_model(spark, sample_dir).score() < 0.5
    ).isEmpty()


def test_language_id_distinguishes_similar_languages_with_sparse_weights(spark):
    rows = [
        (i, random_text(25, i, alphabet), lang)
        for i, (lang, alphabet) in enumerate([*ALPHABETS.items()] * 120)
    ]
    docs = create_small_dataframe(spark, rows, "doc_id long, text string, lang string")
    model = LanguageIdentifier().fit(docs.filter("doc_id < 300"))
    predictions = (
        docs.filter("doc_id >= 300")
        .select("lang", model.predict(upper("text")))
        .collect()
    )
    assert all(
        lang == pred.language and 0.5 < pred.score <= 1 for lang, pred in predictions
    )
    assert len(model.buckets) < 0.7 * np.count_nonzero(
        model.features.idf < model.features.idf.max()
    )


def test_language_id_handles_edge_case_rows(spark):
    docs = make_edge_case_corpus(spark).withColumn(
        "lang", when(col("doc_id") != 7, "aa")
    )
    predictions = dict(
        docs.select("text", LanguageIdentifier().fit(docs).predict()).collect()
    )
    assert {text for text, pred in predictions.items() if pred == ("und", 0)} == {
        None,
        "",
        " \t\n",
        "\0",
    }
    assert set(predictions.values()) == {("und", 0), ("aa", 1)}


def test_language_id_held_out_accuracy_on_sample_data(spark, sample_dir):
    scored = queries.language_id(spark, sample_dir).join(
        queries.read_table(spark, sample_dir, "documents"), "doc_id"
    )
    accuracy, confidence = (
        scored.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))", "avg(score)")
        .first()
    )
    assert accuracy >= 0.98 and confidence == pytest.approx(accuracy, abs=0.05)


def test_sampling_respects_limits_and_ignores_order_and_duplicates(spark):
    texts = [random_text(10, i) for i in range(100)] + [random_text(2000, 0)]

    def draw_sample(limit, rows):
        sample, _ = limit.draw(
            make_corpus(spark, enumerate(rows)).withColumn("label", lit(1))
        )
        return [text.tobytes().decode() for text in sample]

    assert len(draw_sample(SampleLimit(max_rows=7), texts)) == 7
    small_sample = draw_sample(SampleLimit(max_bytes=1000), texts)
    assert 900 < sum(map(len, small_sample)) <= 1000 and set(small_sample) <= set(texts)
    assert small_sample == draw_sample(SampleLimit(max_bytes=1000), texts[::-1] * 3)
