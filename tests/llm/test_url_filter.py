import random
import string

import pytest
from pyspark.sql.functions import expr, lit

from tests.llm import brute_force
from tests.llm.corpora import random_text
from unspent.llm import queries
from unspent.llm.boosted_trees import Booster
from unspent.llm.url_filter import (
    LEXICAL_FEATURES,
    UrlModel,
    apply_rules,
    label_by_words,
)
from unspent.operators.relational import create_small_dataframe

pytestmark = pytest.mark.side_by_side

RULE_CASES = {
    "https://Example.ORG/es/x?y#z": (
        "example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    "https://a.b.example.org/en/15": (
        "a.b.example.org",
        "/en/15",
        "example.org/en/1",
        "block",
    ),
    "https://example.org/en/25": ("example.org", "/en/25", "org/", "allow"),
    "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://com/de/": ("com", "/de/", "com/de/", "block"),
    "http://É.com/DE/": ("É.com", "/DE/", None, None),
    "http://a.org?next=http://b.com/de/": ("a.org", "", None, None),
    "http://a.org:80/": ("a.org:80", "/", None, None),
    "http://cyborg/\n": ("cyborg", "/\n", None, None),
    "example.org/es/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def make_pages(spark, urls):
    return create_small_dataframe(spark, zip(urls), "url string")


def make_synthetic_url(seed):
    """Return a URL and its label: "block" for a random host, many query parameters or an invalid suffix, else "allow"."""
    rng, (name, path_segment) = random.Random(seed), random_text(2, seed).split()
    block_reason = rng.choice(["host", "parameters", "suffix", None, None, None])
    host = (
        "".join(rng.choices(string.hexdigits[:16], k=24))
        if block_reason == "host"
        else name
    )
    suffix = "invalid" if block_reason == "suffix" else rng.choice(["example", "test"])
    query = "&".join(
        f"p{i}=x"
        for i in range(
            rng.randint(5, 9) if block_reason == "parameters" else rng.randrange(3)
        )
    )
    return f"https://{host}.{suffix}/{path_segment}/{rng.randrange(999)}?{query}", (
        "block" if block_reason else "allow"
    )


def test_longest_matching_rule_takes_precedence(spark):
    assert {
        url: tuple(rest)
        for url, *rest in apply_rules(
            make_pages(spark, RULE_CASES), queries.URL_RULES
        ).collect()
    } == RULE_CASES


def test_url_entropy_matches_reference(spark):
    for url, entropy in (
        make_pages(spark, RULE_CASES)
        .dropna()
        .selectExpr("url", LEXICAL_FEATURES["entropy"])
        .collect()
    ):
        assert entropy == pytest.approx(brute_force.entropy(url))


def test_model_classifies_held_out_urls(spark):
    rows = [make_synthetic_url(seed) for seed in range(900)]
    model = UrlModel.fit(
        create_small_dataframe(spark, rows[:600], "url string, verdict string"),
        Booster(n_trees=4),
        max_rows=500,
    )
    predictions = model.judge(make_pages(spark, dict(rows[600:]))).select(
        "url", "verdict"
    )
    assert "Python" not in predictions._jdf.queryExecution().executedPlan().toString()
    assert len(set(predictions.collect()) & set(rows[600:])) >= 0.97 * 300


def test_decision_stump_takes_one_newton_step(spark):
    train_df = create_small_dataframe(
        spark, [(1.0, False), (2.0, True), (2.0, None)] * 8, "x double, y boolean"
    )
    trees = Booster(n_trees=1, depth=1, learning_rate=1).fit(train_df, ["x"], "y").trees
    assert trees[0].value == 0 and 1 <= trees[1].threshold < 2
    assert [leaf.value for leaf in trees[1].children] == pytest.approx([-4 / 3, 4 / 3])


def test_url_filter_handles_edge_case_rows(spark):
    urls = [*RULE_CASES, *RULE_CASES, "http://long.example/" + random_text(30_000, 0)]
    pages = make_pages(spark, urls).withColumns(
        dict.fromkeys(["host", "verdict", "entropy", "row", "query"], lit("mine"))
    )
    rows = (
        UrlModel.fit(apply_rules(pages, queries.URL_RULES))
        .judge(pages, queries.URL_RULES)
        .collect()
    )
    assert len(rows) == len(urls) and {
        (row.entropy, row.row, row.query) for row in rows
    } == {("mine",) * 3}
    for row in rows:
        assert row.verdict == (
            RULE_CASES[row.url][3]
            if row.rule
            else "block" if row.block_score > 0.5 else "allow"
        )


@pytest.mark.parametrize("urls", [[], ["http://a.example/"]])
def test_model_trained_without_labels_allows_all_urls(spark, urls):
    predictions = UrlModel.fit(apply_rules(make_pages(spark, urls), [])).judge(
        make_pages(spark, urls)
    )
    assert predictions.select("verdict", "block_score").collect() == [
        ("allow", 0.5)
    ] * len(urls)


def test_model_blocks_unsafe_hosts_with_few_false_positives_on_sample_data(
    spark, sample_dir
):
    labels = label_by_words(queries.read_table(spark, sample_dir, "pages")).selectExpr(
        "page_id", "verdict AS label"
    )
    predictions = (
        queries.url_filter(spark, sample_dir)
        .filter("rule IS NULL")
        .join(labels, "page_id")
    )
    block_rates = dict(
        predictions.groupBy("label").agg(expr("avg(int(verdict = 'block'))")).collect()
    )
    assert block_rates["block"] >= 0.5 and block_rates["allow"] <= 0.02
