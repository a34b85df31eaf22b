"""Datasets for the dashboard.

The functions take mart rows, persisted or not: all daily rows (``mart``), each cycle's latest row
(``latest``), or the ``snapshot`` built from the latter. ``Dashboard`` applies them to a stored mart with filters.
Unpartitioned windows run over one row per month, so their size is bounded by the calendar.
"""

from datetime import date

from pyspark.sql import DataFrame

from unspent.functions.columns import (
    add_columns,
    project,
    unpivot_expr,
    aggregate_by,
    total,
)
from unspent.functions.dates import date_literal, iso_week_start, trunc_to_month
from unspent.functions.hours import plan_label
from unspent.models.usage import CYCLE_KEY, TRAILING_WINDOWS
from unspent.operators.ordered import add_row_number
from unspent.operators.relational import materialize
from unspent.reports.selection import NO_FILTERS, Selection
from unspent.sources.table import Table

CYCLE_END_MONTH = f"{trunc_to_month('cycle_end_date')} AS cycle_end_month"
COHORT_WEEK = f"{iso_week_start('cycle_start_date')} AS cohort_week"

# Each cycle's contribution to the KPIs: actuals if it is closed, estimates if it is open.
KPI_CONTRIBUTIONS = {
    "n_cycles": "1",
    "n_closed": "IF(is_cycle_closed, 1, 0)",
    "n_open": "IF(is_cycle_closed, 0, 1)",
    "actual_breakage_usd": "IF(is_cycle_closed, actual_breakage_usd, NULL)",
    "estimated_breakage_usd": "IF(is_cycle_closed, NULL, predicted_breakage_usd)",
    "total_breakage_usd": "IF(is_cycle_closed, actual_breakage_usd, predicted_breakage_usd)",
    "total_commission_usd": "IF(is_cycle_closed, actual_commission_usd, predicted_commission_usd)",
    "total_revenue_usd": "IF(is_cycle_closed, actual_total_revenue_usd, predicted_total_revenue_usd)",
}
KPIS = {name: total(expr) for name, expr in KPI_CONTRIBUTIONS.items()}

# Maps each trailing benchmark to the column that is averaged across cycles to compute it.
BENCHMARKS = {
    f"last_{n}_usd": f"avg_actual_breakage_usd_{suffix}"
    for n, suffix in TRAILING_WINDOWS.items()
}

# Partial aggregates over a group of closed cycles. All are additive, so they can be rolled up into segments.
SEGMENT_SUMS = {
    "n_cycles": "count(*)",
    "n_priced": "count(actual_breakage_usd)",
    "breakage": "sum(actual_breakage_usd)",
    "plan_value": "sum(hours_purchased * price_per_hour_usd)",
}

_TEXT_DIMENSIONS = {
    name: name for name in ("country_code", "persona", "acquisition_channel")
}


def as_of_date(mart: DataFrame) -> DataFrame:
    """Return a single row with the mart's latest date, which is null if the mart is empty."""
    return aggregate_by(mart, [], as_of_date="max(date_day)")


def _current_month_sql(as_of: date | None) -> str:
    """Return SQL for the month of ``as_of``, falling back to the maximum ``reached`` date in the monthly rows."""
    return trunc_to_month(date_literal(as_of) if as_of else "max(reached) OVER ()")


def get_filter_options(latest: DataFrame) -> DataFrame:
    """Return the distinct values for each filter, with their sort position."""
    options = project(
        latest,
        unpivot_expr(
            "dimension",
            "value",
            {**_TEXT_DIMENSIONS, "hours_purchased": plan_label("hours_purchased")},
        ),
    )
    order_by = [
        "IF(dimension = 'hours_purchased', try_cast(value AS DOUBLE), NULL)",
        "value",
    ]
    return add_row_number(
        options.filter("value IS NOT NULL").distinct(),
        "dimension",
        order_by,
        "position",
    )


def available_months(latest: DataFrame) -> DataFrame:
    """Return the months in which cycles end, including future months."""
    return project(
        aggregate_by(latest, [CYCLE_END_MONTH], reached="max(date_day)"),
        month_start="cycle_end_month",
        month_end="last_day(cycle_end_month)",
        month_label="date_format(cycle_end_month, 'MMMM yyyy')",
        is_current_month=f"cycle_end_month = {_current_month_sql(None)}",
    ).orderBy("month_start")


def get_cohort_weeks(latest: DataFrame) -> DataFrame:
    """Return the weeks in which cycles start, with the cycle count for each."""
    weekly = aggregate_by(latest, [COHORT_WEEK], n_cycles="count(*)")
    return project(
        weekly, "cohort_week", "CAST(cohort_week AS STRING) AS week_label", "n_cycles"
    ).orderBy("cohort_week")


def build_snapshot(latest: DataFrame) -> DataFrame:
    """Project each cycle's latest row to the columns used by the dashboard."""
    return project(
        latest,
        *CYCLE_KEY,
        CYCLE_END_MONTH,
        "date_day",
        "is_cycle_closed",
        "hours_purchased",
        "price_per_hour_usd",
        *_TEXT_DIMENSIONS,
        "payment_rk = 1 AS is_new_student",
        "predicted_breakage_usd",
        "predicted_commission_usd",
        "predicted_total_revenue_usd",
        "actual_breakage_usd",
        "actual_commission_usd",
        "actual_total_revenue_usd",
        *BENCHMARKS.values(),
    )


def overview_kpis(snapshot: DataFrame) -> DataFrame:
    """Aggregate the KPIs by cycle end month."""
    return aggregate_by(snapshot, ["cycle_end_month"], **KPIS)


def overview_benchmarks(snapshot: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute mean trailing breakage by month, plus the mean open-cycle estimate for the current month only."""
    benchmark_aggs = {name: f"avg({column})" for name, column in BENCHMARKS.items()}
    monthly = aggregate_by(
        snapshot,
        ["cycle_end_month"],
        reached="max(date_day)",
        estimate=f"avg({KPI_CONTRIBUTIONS['estimated_breakage_usd']})",
        **benchmark_aggs,
    )
    estimate_expr = f"IF(cycle_end_month = {_current_month_sql(as_of)}, estimate, NULL) AS open_estimate_usd"
    return project(monthly, "cycle_end_month", estimate_expr, *benchmark_aggs)


def compute_monthly_trend(snapshot: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute monthly breakage in USD through the current month. Later months have too few cycles to compare."""
    monthly = aggregate_by(
        snapshot,
        ["cycle_end_month AS breakage_month"],
        reached="max(date_day)",
        total_breakage_usd=f"sum({KPI_CONTRIBUTIONS['total_breakage_usd']})",
    )
    months_to_date = add_columns(
        monthly, current_month=_current_month_sql(as_of)
    ).filter("breakage_month <= current_month")
    trend = project(
        months_to_date,
        "breakage_month",
        "total_breakage_usd",
        is_current_month="breakage_month = current_month",
    )
    return trend.orderBy("breakage_month")


def compute_cohort_evolution(mart: DataFrame) -> DataFrame:
    """Compute mean predicted and actual breakage by weekly cohort and day of cycle.

    The mart has one row per cycle and day, so the row count equals the distinct cycle count.
    """
    curves = aggregate_by(
        mart,
        [COHORT_WEEK, "days_elapsed_in_cycle"],
        avg_predicted_breakage_usd="avg(predicted_breakage_usd)",
        avg_actual_breakage_usd="avg(actual_breakage_usd)",
        n_cycles="count(*)",
    )
    with_cohort_size = add_columns(
        curves, cohort_size="max(n_cycles) OVER (PARTITION BY cohort_week)"
    )
    return with_cohort_size.orderBy("cohort_week", "days_elapsed_in_cycle")


def segment_breakdown(snapshot: DataFrame) -> DataFrame:
    """Rank the segments of five dimensions within each month by the mean breakage of closed cycles."""
    group_keys = [
        "cycle_end_month",
        *_TEXT_DIMENSIONS,
        "hours_purchased",
        "is_new_student",
    ]
    return rank_segments(
        aggregate_by(snapshot.filter("is_cycle_closed"), group_keys, **SEGMENT_SUMS),
        "cycle_end_month",
    )


def rank_segments(partial_aggs: DataFrame, partition_col: str) -> DataFrame:
    """Roll up closed cycles' ``SEGMENT_SUMS`` into segments, ranked per ``partition_col`` and dimension."""
    segment_exprs = {
        **_TEXT_DIMENSIONS,
        "hours_purchased": f"{plan_label('hours_purchased')} || ' hrs'",
        "is_new_student": "IF(is_new_student, 'New', 'Renewing')",
    }
    unpivoted = project(
        partial_aggs, "*", unpivot_expr("dimension", "segment", segment_exprs)
    ).filter("segment IS NOT NULL")
    segment_metrics = aggregate_by(
        unpivoted,
        [partition_col, "dimension", "segment"],
        n_cycles="sum(n_cycles)",
        avg_breakage_usd="try_divide(sum(breakage), sum(n_priced))",
        breakage_pct="try_divide(sum(breakage), CAST(sum(plan_value) AS DOUBLE))",
        chart=f"concat({partition_col}, dimension)",
    )
    order_by = ["0 - round(avg_breakage_usd, 6) NULLS LAST", "segment"]
    return add_row_number(segment_metrics, "chart", order_by, "position").drop("chart")


class Dashboard:
    """Provides the dashboard datasets, using a stored mart as the only source.

    Filters are pushed down to the Parquet scan. The current month always refers to the unfiltered mart.
    Set ``materialize_latest`` when reading several datasets, to avoid rescanning the mart for each cycle's latest row.
    """

    SELECTABLE = (
        "latest_snapshot",
        "overview_kpis",
        "overview_benchmarks",
        "monthly_breakage_trend",
        "cohort_evolution",
        "segment_breakdown",
    )
    DATA_SETS = ("filter_options", "available_months", "cohort_weeks", *SELECTABLE)

    def __init__(
        self,
        mart: DataFrame,
        materialize_latest: bool = False,
        as_of: date | None = None,
    ) -> None:
        self.mart = mart
        self.as_of: date | None = as_of or as_of_date(mart).first().as_of_date
        # A cycle's latest row is on the earlier of its last day and the as-of date, so a filter finds it without a shuffle.
        latest = mart.filter(
            f"date_day = least(cycle_end_date - 1, {date_literal(self.as_of or date.max)})"
        )
        self.latest = materialize(latest) if materialize_latest else latest

    @classmethod
    def of(cls, mart: Table, materialize_latest: bool = False) -> "Dashboard":
        """Create a dashboard from a table. Month filters prune partitions; the last partition gives the as-of date."""
        as_of = as_of_date(mart.read(list(mart.parts())[-1:])).first().as_of_date
        return cls(mart.read(with_month=True), materialize_latest, as_of)

    def filter_options(self) -> DataFrame:
        """Return the available values for each filter."""
        return get_filter_options(self.latest)

    def available_months(self) -> DataFrame:
        """Return the selectable months."""
        return available_months(self.latest)

    def cohort_weeks(self) -> DataFrame:
        """Return the selectable cohort weeks."""
        return get_cohort_weeks(self.latest)

    def latest_snapshot(self, filters: Selection = NO_FILTERS) -> DataFrame:
        """Return the latest snapshot of the selected cycles."""
        return build_snapshot(filters.in_month(self.latest))

    def overview_kpis(self, filters: Selection = NO_FILTERS) -> DataFrame:
        """Return the KPIs for the selected cycles."""
        return overview_kpis(self.latest_snapshot(filters))

    def overview_benchmarks(self, filters: Selection = NO_FILTERS) -> DataFrame:
        """Return the benchmarks for the selected cycles."""
        return overview_benchmarks(self.latest_snapshot(filters), self.as_of)

    def monthly_breakage_trend(self, filters: Selection = NO_FILTERS) -> DataFrame:
        """Return the breakage trend for the selected segments, ignoring the month filter."""
        return compute_monthly_trend(
            build_snapshot(filters.in_segments(self.latest)), self.as_of
        )

    def cohort_evolution(self, filters: Selection = NO_FILTERS) -> DataFrame:
        """Return the breakage curve for the selected cohort and segments."""
        return compute_cohort_evolution(filters.in_cohort(self.mart))

    def segment_breakdown(self, filters: Selection = NO_FILTERS) -> DataFrame:
        """Return the ranked segments for the selected cycles."""
        return segment_breakdown(self.latest_snapshot(filters))
