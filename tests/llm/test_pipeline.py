import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpora import make_corpus, replace_words, make_edge_case_corpus
from unspent.llm.queries import read_table
from unspent.llm.sentence_pieces import PieceTokenizer
from unspent.operators.relational import materialize

pytestmark = pytest.mark.side_by_side


def collect_stage_outputs(spark, docs, sf_dir):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(stage(spark, results[-1] if results else docs, sf_dir))
        )
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return results


def test_each_stage_drops_or_transforms_expected_documents(spark, sample_dir):
    labelled = read_table(spark, sample_dir, "documents").join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    high_quality = labelled.filter(
        "quality = 1 AND n_chars > 3000 AND text NOT RLIKE '[0-9]|[a-f]{16}'"
    ).orderBy("doc_id")
    # Reverse the word order so the texts still score as high quality but share no passage with the sample data.
    first, second, third = (
        " ".join(row.text.split()[::-1]) for row in high_quality.take(3)
    )
    item = read_table(spark, sample_dir, "benchmark").first().text
    # The password and the low-quality text are synthetic test data.
    low_quality, with_secret = (
        first.replace(" ", "### "),
        f"password=k3Jx9Qm2Zt7w {third}",
    )
    texts = [
        first,
        low_quality,
        first,
        replace_words(first, [50], 0),
        f"{second} {item}",
        with_secret,
    ]
    docs = make_corpus(spark, enumerate(texts)).withColumn(
        "n_chars", length("text").cast("long")
    )

    results = collect_stage_outputs(spark, docs, sample_dir)
    doc_ids_by_stage = [
        sorted(row.doc_id for row in result.collect()) for result in results
    ]
    assert doc_ids_by_stage == [[0, 2, 3, 4, 5], [0, 4, 5], [0, 5], [0, 5], [0, 5]]
    assert results[3].filter("n_chars != length(text)").isEmpty()
    decoded = (
        results[4]
        .orderBy("doc_id")
        .select(PieceTokenizer.load().decode(), "round_trips")
    )
    assert decoded.collect() == [(first, True), (f"[REDACTED] {third}", True)]


def test_all_stages_handle_edge_case_rows(spark, sample_dir):
    *_, redacted, tokenized = collect_stage_outputs(
        spark, make_edge_case_corpus(spark), sample_dir
    )
    assert (
        tokenized.count()
        == redacted.count()
        == redacted.select("text").distinct().count()
        > 0
    )


def test_empty_corpus_produces_empty_output(spark, sample_dir):
    assert collect_stage_outputs(spark, make_corpus(spark, []), sample_dir)[
        -1
    ].isEmpty()


def test_retains_and_tokenizes_most_sample_documents(spark, sample_dir):
    rows = corpus_pipeline.run(spark, sample_dir).drop("ids").collect()
    assert 0.6 < len(rows) / read_table(spark, sample_dir, "documents").count() < 0.9
    assert all(row.round_trips and row.n_tokens for row in rows)
