"""URL allow/block filtering using only Spark's built-in functions.

Explicit rules take precedence. Other URLs are classified by boosted trees, using lexical features
and the block rates of labelled URLs with the same suffixes.

The *host* is what follows the first ``://`` up to ``/``, ``?`` or ``#``, with ASCII letters lowercased.
The *path* is what follows the host up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
"""

import string
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    lit,
    regexp_extract,
    split,
    translate,
    when,
    xxhash64,
)

from unspent.functions.columns import add_columns, aggregate_by
from unspent.llm.boosted_trees import BoostedTrees, Booster
from unspent.llm.corpus import pack_rows
from unspent.operators.relational import materialize

ALLOW, BLOCK = "allow", "block"

# Keywords common in the hostnames of pornography, gambling, drug sales, piracy and spam sites.
UNSAFE_WORDS = tuple(
    "adult bets betting casino escort gambling pills poker porn spam viagra warez xxx".split()
)

_URL_PARTS_REGEX = r"://([^/?#]*)([^?#]*)\??([^#]*)"

# Number of hash buckets for suffixes, which bounds the size of the statistics tables.
SUFFIX_BUCKETS = 2**16
SUFFIXES = {
    "top_level": "substring_index(host, '.', -1)",
    "extension": "if(contains(substring_index(path, '/', -1), '.'), lower(substring_index(path, '.', -1)), '')",
}

LEXICAL_FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "host_depth": "regexp_count(host, '[^.]+')",
    "path_depth": "regexp_count(path, '[^/]+')",
    "host_hyphens": "regexp_count(host, '-')",
    "digit_ratio": "regexp_count(url, '[0-9]') / greatest(length(url), 1)",
    "host_digit_ratio": "regexp_count(host, '[0-9]') / greatest(length(host), 1)",
    "n_parameters": "regexp_count(query, '[^&]+')",
    "entropy": """
        aggregate(
            transform(array_remove(array_distinct(split(url, '')), ''), c -> 1 - length(replace(url, c)) / length(url)),
            0D,
            (bits, share) -> bits - share * log2(share)
        )""",
}
FEATURES = (
    *LEXICAL_FEATURES,
    *(f"{suffix}_{metric}" for suffix in SUFFIXES for metric in ("urls", "block_rate")),
)


@dataclass(frozen=True)
class Rule:
    """A ``verdict`` for a host and all its subdomains, applied to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


def _parse_url_columns() -> dict[str, Column]:
    url = coalesce("url", lit(""))
    host, path, query = (
        regexp_extract(url, _URL_PARTS_REGEX, group) for group in (1, 2, 3)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return {"url": url, "host": host, "path": path, "query": query}


def apply_rules(pages: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, the longest matching ``rule`` and its ``verdict``.

    Ties go to the rule listed first. ``rule`` and ``verdict`` are null if no rule matches.
    """
    url_parts = _parse_url_columns()
    host = col("host")
    path = col("path")
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            lit([str(rule), rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(str(rule)))
    ]
    best_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    parsed = pages.withColumns({"host": url_parts["host"], "path": url_parts["path"]})
    return parsed.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def label_by_words(
    pages: DataFrame, keywords: Iterable[str] = UNSAFE_WORDS
) -> DataFrame:
    """Add ``verdict`` as a weak training label for unlabelled URLs: block if a word in the host is in ``keywords``."""
    is_unsafe = arrays_overlap(
        split(_parse_url_columns()["host"], "[^a-z]+"), lit(list(keywords))
    )
    return pages.withColumn("verdict", when(is_unsafe, BLOCK).otherwise(ALLOW))


@dataclass(frozen=True)
class UrlModel:
    """URL classifier consisting of boosted trees and ``statistics`` of the labelled URLs for each suffix type."""

    trees: BoostedTrees
    statistics: dict[str, DataFrame]

    @classmethod
    def fit(
        cls,
        labelled_urls: DataFrame,
        booster: Booster = Booster(),
        max_rows: int = 20_000,
    ) -> "UrlModel":
        """Train on the distinct ``(url, verdict)`` rows whose verdict is ``allow`` or ``block``.

        The suffix statistics use all of these rows; the trees are fitted on a sample of up to ``max_rows``.
        """
        examples = (
            labelled_urls.filter(col("verdict").isin(ALLOW, BLOCK))
            .select("url", "verdict")
            .distinct()
        )
        examples = materialize(
            examples.withColumn("is_blocked", col("verdict") == BLOCK)
        ).withColumns(_parse_url_columns())
        statistics = {}
        smoothed_rate = "(count_if(is_blocked) + 1) / (count(*) + 2)"
        for suffix in SUFFIXES:
            agg_exprs = {
                f"{suffix}_urls": "count(*)",
                f"{suffix}_block_rate": smoothed_rate,
            }
            statistics[suffix] = materialize(
                aggregate_by(_with_suffixes(examples), [suffix], **agg_exprs)
            )
        sample = examples.orderBy(xxhash64("url", "verdict")).limit(max_rows)
        return cls(
            booster.fit(_with_features(sample, statistics), FEATURES, "is_blocked"),
            statistics,
        )

    def score(self, pages: DataFrame) -> DataFrame:
        """Add ``block_score``, the probability that ``url`` should be blocked (0.5 if the training set was empty)."""
        features = _with_features(
            pack_rows(pages.drop("block_score"), **_parse_url_columns()),
            self.statistics,
        )
        return features.select("row.*", self.trees.probability().alias("block_score"))

    def judge(
        self, pages: DataFrame, rules: Iterable[Rule] = (), threshold: float = 0.5
    ) -> DataFrame:
        """Apply the rules and score all URLs. Where no rule matches, block URLs that score above ``threshold``."""
        model_verdict = when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
        return self.score(apply_rules(pages, rules)).withColumn(
            "verdict", coalesce("verdict", model_verdict)
        )


def _with_suffixes(urls: DataFrame) -> DataFrame:
    return add_columns(
        urls,
        **{
            name: f"pmod(xxhash64({expr}), {SUFFIX_BUCKETS})"
            for name, expr in SUFFIXES.items()
        },
    )


def _with_features(urls: DataFrame, statistics: dict[str, DataFrame]) -> DataFrame:
    """Add the ``FEATURES`` columns. Suffixes unseen in training default to a block rate of 0.5."""
    features = _with_suffixes(add_columns(urls, **LEXICAL_FEATURES))
    for suffix, suffix_stats in statistics.items():
        defaults = {f"{suffix}_urls": 0, f"{suffix}_block_rate": 0.5}
        features = features.join(broadcast(suffix_stats), suffix, "left").fillna(
            defaults
        )
    return features
