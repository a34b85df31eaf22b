"""Exact quantiles of groups that are too large for one task."""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame

from unspent.functions.columns import aggregate_by
from unspent.operators.ordered import Timeline


def compute_exact_quantiles(
    counts_df: DataFrame, key: str, value_col: str, quantiles: Mapping[str, Fraction]
) -> DataFrame:
    """Return each key's ``n_values`` and, for each named quantile q, the value at rank ceil(q * n).

    Spark's built-in exact percentile holds a whole group in memory. This finds each rank with a running
    total instead, slicing hot keys as needed. ``counts_df`` has one row per non-null key and value, with
    its frequency in ``n_equal``, and is read several times.
    """
    timeline = Timeline.measure(counts_df, key, [value_col])
    ranked_df = timeline.running(timeline.spread(counts_df), last_rank="n_equal")
    with_size_df = timeline.join(
        ranked_df, aggregate_by(counts_df, [key], group_size="sum(n_equal)")
    )
    quantile_exprs = {
        name: f"min(IF(last_rank * {quantile.denominator} >= group_size * {quantile.numerator}, {value_col}, NULL))"
        for name, quantile in quantiles.items()
    }
    return aggregate_by(
        with_size_df, [key], n_values="max(group_size)", **quantile_exprs
    )
