"""Data quality checks. Each check returns its failures, so an empty result means it passed."""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from unspent.functions.columns import project, unpivot_expr, aggregate_by


class DataTestFailure(Exception):
    """Raised when a required data quality check fails."""


def find_violations(df: DataFrame, rule: str, where: str = "true") -> DataFrame:
    """Return rows matching ``where`` for which ``rule`` is false. A null result is not a violation."""
    return df.filter(f"({where}) AND NOT ({rule})")


def find_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null value in ``columns``, with the null column's name in ``column_name``."""
    null_flags = unpivot_expr(
        "column_name", "_is_missing", {name: f"{name} IS NULL" for name in columns}
    )
    incomplete_df = find_violations(
        df, " AND ".join(f"{name} IS NOT NULL" for name in columns)
    )
    return (
        project(incomplete_df, "*", null_flags)
        .filter("_is_missing")
        .drop("_is_missing")
    )


def find_duplicates(
    df: DataFrame, columns: Sequence[str], max_occurrences: int = 1, **extra_aggs: str
) -> DataFrame:
    """Return the values of ``columns`` that occur more than ``max_occurrences`` times, with ``n_occurrences``."""
    return aggregate_by(df, columns, n_occurrences="count(*)", **extra_aggs).filter(
        f"n_occurrences > {max_occurrences:d}"
    )


def find_duplicate_days(
    df: DataFrame, series_cols: Sequence[str], date_col: str
) -> DataFrame:
    """Like ``find_duplicates`` for daily series, but avoids shuffling one row per day.

    Each series' dates are first aggregated into 64-day bitmaps. Duplicates can exist only if a bitmap
    has fewer set bits than rows, so the full duplicate check runs only in that case.
    """
    epoch_day = f"unix_date({date_col})"
    bitmaps_df = aggregate_by(
        df,
        [*series_cols, f"shiftright({epoch_day}, 6)"],
        n_rows="count(*)",
        n_days=f"coalesce(bit_count(bit_or(shiftleft(1L, {epoch_day} & 63))), 0)",
    )
    is_unique = bitmaps_df.filter("n_rows > n_days").count() == 0
    return find_duplicates(df.limit(0) if is_unique else df, [*series_cols, date_col])


def find_orphan_keys(df: DataFrame, column: str, parent_df: DataFrame) -> DataFrame:
    """Return non-null values of ``column`` missing from ``parent_df``, with their row counts in ``n_rows``."""
    key_counts_df = aggregate_by(
        df.filter(f"{column} IS NOT NULL"), [column], n_rows="count(*)"
    )
    return key_counts_df.join(project(parent_df, column), column, "left_anti")


def find_unaccepted_values(
    df: DataFrame, accepted_values: Mapping[str, Collection[str]]
) -> DataFrame:
    """Return ``column_name``, ``value`` and ``n_rows`` for each value that is null or not accepted for its column."""
    unpivoted_df = project(
        df,
        unpivot_expr("column_name", "value", {name: name for name in accepted_values}),
    )
    counts_df = aggregate_by(unpivoted_df, ["column_name", "value"], n_rows="count(*)")
    conditions = (
        (col("column_name") == name) & col("value").isin(list(values))
        for name, values in accepted_values.items()
    )
    return counts_df.filter(col("value").isNull() | ~reduce(or_, conditions))


def assert_no_failures(failures_df: DataFrame, message: str) -> None:
    """Raise ``DataTestFailure`` with a few example rows if ``failures_df`` is not empty."""
    n_failures = failures_df.count()
    if n_failures:
        examples = [row.asDict() for row in failures_df.take(3)]
        raise DataTestFailure(f"{message}: {n_failures} found, such as {examples}")


def assert_unique_not_null(df: DataFrame, column: str) -> None:
    """Raise ``DataTestFailure`` unless ``column`` is unique and never null."""
    counts_df = aggregate_by(df, [column], n_occurrences="count(*)")
    assert_no_failures(
        counts_df.filter(f"n_occurrences > 1 OR {column} IS NULL"),
        f"{column} is null or repeated",
    )
