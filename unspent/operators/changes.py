"""Apply a CDC feed. Each record takes its latest update, with ties broken by the highest update id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from unspent.functions.columns import add_columns, project
from unspent.operators.membership import excluding


def top_n_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: str,
    n: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows per key by the SQL ``order_by``, with the row number in ``rank_col`` if given.

    Spark applies the group limit before the shuffle, so a hot key shuffles only ``n`` rows per task.
    """
    col_name = rank_col or "_position"
    ranked_df = add_columns(
        df,
        **{
            col_name: f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order_by})"
        },
    )
    return ranked_df.filter(f"`{col_name}` <= {n:d}").drop("_position")


def get_latest_updates(updates_df: DataFrame, key: str) -> DataFrame:
    """Return the latest update for each key. ``is_deleted`` defaults to false if the feed lacks that column."""
    if "is_deleted" not in updates_df.columns:
        updates_df = add_columns(updates_df, is_deleted="false")
    return top_n_per_key(updates_df, [key], "changed_ts DESC, update_id DESC")


def get_upserts(updates_df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return the latest version of each updated record, excluding deleted records."""
    return project(
        get_latest_updates(updates_df, key).filter("NOT is_deleted"), *columns
    )


def apply_updates(df: DataFrame, updates_df: DataFrame, key: str) -> DataFrame:
    """Apply inserts, full-row updates and deletes to ``df``."""
    return excluding(df, updates_df, key).unionByName(
        get_upserts(updates_df, key, df.columns)
    )
