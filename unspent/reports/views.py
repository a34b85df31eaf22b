"""Dashboard metrics computed for many filter combinations at once.

Cycles are pre-aggregated into *cells*, one per period and combination of the four filter columns.
Filters and rollups then operate on the cells, which avoids duplicating cycle rows for each of them.
"""

from datetime import date
from itertools import combinations

from pyspark.sql import DataFrame

from unspent.functions.columns import (
    add_columns,
    to_named_columns,
    project,
    aggregate_by,
    total,
)
from unspent.functions.dates import date_literal, iso_week_start, trunc_to_month
from unspent.operators.relational import union_all
from unspent.reports.dashboard import (
    BENCHMARKS,
    COHORT_WEEK,
    KPI_CONTRIBUTIONS,
    KPIS,
    SEGMENT_SUMS,
    rank_segments,
)
from unspent.reports.selection import FILTER_COLUMNS

_SEGMENT_COLUMNS = tuple(FILTER_COLUMNS.values())
_KPI_ROLLUPS = {name: total(name) for name in KPIS}
_CELL_MATCHES_VIEW = " AND ".join(
    f"(coalesce(array_size({filter_name}), 0) = 0 OR array_contains({filter_name}, {column}))"
    for filter_name, column in FILTER_COLUMNS.items()
)


def _aggregate_monthly_cells(
    snapshot: DataFrame, *extra_keys: str, **aggregations: str
) -> DataFrame:
    return aggregate_by(
        snapshot, ["cycle_end_month", *_SEGMENT_COLUMNS, *extra_keys], **aggregations
    )


def _join_views_to_cells(
    cells: DataFrame, views: DataFrame, month_expr: str = trunc_to_month("month_start")
) -> DataFrame:
    """Join each view to the cells matching its filters and ``month_expr``, which defaults to the view's month."""
    view_months = project(views, "view_id", *FILTER_COLUMNS, cycle_end_month=month_expr)
    return cells.join(view_months, "cycle_end_month").filter(_CELL_MATCHES_VIEW)


def compute_view_kpis(snapshot: DataFrame, views: DataFrame) -> DataFrame:
    """Compute KPIs for each saved view. Views with no matching cycles get zeros."""
    all_view_cells = union_all(
        [
            _join_views_to_cells(_aggregate_monthly_cells(snapshot, **KPIS), views),
            project(views, "view_id"),
        ]
    )
    return aggregate_by(all_view_cells, ["view_id"], **_KPI_ROLLUPS)


def compute_view_segments(snapshot: DataFrame, views: DataFrame) -> DataFrame:
    """Rank the segments of each saved view's closed cycles. Views with no closed cycles are omitted."""
    cells = _aggregate_monthly_cells(
        snapshot.filter("is_cycle_closed"), "is_new_student", **SEGMENT_SUMS
    )
    return rank_segments(_join_views_to_cells(cells, views), "view_id")


def compute_view_benchmarks(
    snapshot: DataFrame, views: DataFrame, as_of: date
) -> DataFrame:
    """Compute mean trailing breakage per saved view, plus the mean open-cycle estimate for the ``as_of`` month."""
    is_current_month = f"cycle_end_month = {trunc_to_month(date_literal(as_of))}"
    amounts = {
        "open_estimate_usd": f"IF({is_current_month}, {KPI_CONTRIBUTIONS['estimated_breakage_usd']}, NULL)",
        **BENCHMARKS,
    }
    aggregations = {
        f"{agg_func}_{name}": f"{agg_func}({amount})"
        for name, amount in amounts.items()
        for agg_func in ("sum", "count")
    }
    all_view_cells = union_all(
        [
            _join_views_to_cells(
                _aggregate_monthly_cells(snapshot, **aggregations), views
            ),
            project(views, "view_id"),
        ]
    )
    means = {
        name: f"try_divide(sum(sum_{name}), sum(count_{name}))" for name in amounts
    }
    return aggregate_by(all_view_cells, ["view_id"], **means)


def compute_view_cohorts(daily_metrics: DataFrame, views: DataFrame) -> DataFrame:
    """Compute the cohort curve for each saved view."""
    cells = aggregate_by(
        daily_metrics,
        [COHORT_WEEK, "days_elapsed_in_cycle", *_SEGMENT_COLUMNS],
        predicted="sum(predicted_breakage_usd)",
        n_predicted="count(predicted_breakage_usd)",
        actual="sum(actual_breakage_usd)",
        n_actual="count(actual_breakage_usd)",
        n_rows="count(*)",
    )
    view_weeks = project(
        views, "view_id", *FILTER_COLUMNS, cohort_week=iso_week_start("cohort_week")
    )
    curves = aggregate_by(
        cells.join(view_weeks, "cohort_week").filter(_CELL_MATCHES_VIEW),
        ["view_id", "days_elapsed_in_cycle"],
        avg_predicted_breakage_usd="try_divide(sum(predicted), sum(n_predicted))",
        avg_actual_breakage_usd="try_divide(sum(actual), sum(n_actual))",
        n_cycles="sum(n_rows)",
    )
    return add_columns(curves, cohort_size="max(n_cycles) OVER (PARTITION BY view_id)")


def filter_to_view_cohorts(cycles: DataFrame, views: DataFrame) -> DataFrame:
    """Keep cycles that start in any view's cohort week, to avoid exploding the rest into daily rows."""
    view_weeks = project(views, cohort_week=iso_week_start("cohort_week"))
    return (
        project(cycles, "*", COHORT_WEEK)
        .join(view_weeks, "cohort_week", "left_semi")
        .drop("cohort_week")
    )


def build_segment_cube(snapshot: DataFrame) -> DataFrame:
    """Build a cube of monthly KPIs over every subset of the filter columns.

    ``rolled_up`` is the grouping ID: one bit per column, set when that column is aggregated over.
    The first column is the most significant bit.
    """
    grouping_sets = [
        ["cycle_end_month", *dimensions]
        for size in range(len(_SEGMENT_COLUMNS) + 1)
        for dimensions in combinations(_SEGMENT_COLUMNS, size)
    ]
    grouped = _aggregate_monthly_cells(snapshot, **KPIS).groupingSets(
        grouping_sets, "cycle_end_month", *_SEGMENT_COLUMNS
    )
    cube = grouped.agg(
        *to_named_columns(rolled_up="CAST(grouping_id() AS INT)", **_KPI_ROLLUPS)
    )
    return project(cube, "cycle_end_month", "rolled_up", *_SEGMENT_COLUMNS, *KPIS)


def compute_view_trends(
    snapshot: DataFrame, views: DataFrame, start_date: date, as_of: date
) -> DataFrame:
    """Compute each saved view's cycle count and USD breakage for the months of ``start_date`` through ``as_of``.

    As in the unfiltered trend, a month's total is null if all matching cycles have a null amount.
    """
    first_month = trunc_to_month(date_literal(min(start_date, as_of)))
    current_month = trunc_to_month(date_literal(as_of))
    cells = _aggregate_monthly_cells(
        snapshot,
        n_cycles="count(*)",
        amount=f"sum({KPI_CONTRIBUTIONS['total_breakage_usd']})",
    )
    trends = aggregate_by(
        _join_views_to_cells(
            cells,
            views,
            f"explode(sequence({first_month}, {current_month}, INTERVAL 1 MONTH))",
        ),
        ["view_id", "cycle_end_month AS breakage_month"],
        n_cycles="sum(n_cycles)",
        total_breakage_usd="sum(amount)",
    )
    return add_columns(trends, is_current_month=f"breakage_month = {current_month}")
