"""Backfill a table with point-in-time results for past as-of dates."""

from collections.abc import Collection, Sequence
from datetime import date, timedelta

from pyspark.sql.functions import col

from unspent.params import Params
from unspent.reports.finance import compute_breakage_as_of
from unspent.sources.raw import Tables
from unspent.sources.table import Table

MONTH_END_TABLE = "month_end_breakage"

# Number of dates computed per pass over the data. They are committed as one batch, so a crash loses the whole batch.
DATES_PER_PASS = 24


def list_month_ends(start_date: date, end_date: date) -> list[date]:
    """Return the month-end dates from ``start_date`` to ``end_date``, inclusive."""
    days = (
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    )
    return [day for day in days if (day + timedelta(1)).day == 1]


def backfill(
    table: Table,
    raw_tables: Tables,
    dates: Sequence[date],
    params: Params,
    recompute_dates: Collection[date] = (),
    dates_per_pass: int = DATES_PER_PASS,
) -> list[date]:
    """Upsert totals for ``dates`` missing from the table and for ``recompute_dates``. Return the dates processed."""
    table_params = {
        name: value for name, value in params.as_text().items() if name != "as_of"
    }
    existing_dates = set()
    if table.exists():
        if table.properties["params"] != table_params:
            raise ValueError(
                f"{table.path} was filled with other parameters: {table.properties['params']}"
            )
        existing_dates = {
            row.as_of_date
            for row in table.read()
            .filter(col("as_of_date").isin(list(dates)))
            .collect()
        }
    pending_dates = sorted(set(dates) - existing_dates | set(recompute_dates))
    for start in range(0, len(pending_dates), dates_per_pass):
        totals_df = compute_breakage_as_of(
            raw_tables, pending_dates[start : start + dates_per_pass], params
        )
        table.upsert(totals_df, ["as_of_date"], params=table_params)
    return pending_dates
