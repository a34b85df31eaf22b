"""Report entry points. Each takes a Spark session and the raw data directory.

Reports are computed directly from the raw tables, building only the models they need. To query a
persisted mart instead, use ``dashboard.Dashboard``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from unspent.models.graph import Models
from unspent.models.mart import EVERY_DAY, compute_daily_metrics
from unspent.models.students import build_attribute_history
from unspent.operators.membership import restricted
from unspent.operators.relational import materialize
from unspent.params import DEFAULT_PARAMS, Params
from unspent.reports import (
    activity,
    dashboard,
    finance,
    forecasts,
    subscriptions,
    views,
)
from unspent.reports.selection import Selection
from unspent.sources.raw import RawTables
from unspent.sources.table import Table

MAIN_MARKETS_IN_APRIL = Selection(
    month=date(2026, 4, 1),
    countries=("US", "ES", "BR", "DE"),
    channels=("Paid", "Direct & Brand"),
    plan_sizes=(4.0, 8.0, 12.0),
)


def _resolve_as_of_date(models: Models) -> date:
    return dashboard.as_of_date(models.roster).first().as_of_date or models.params.as_of


def as_of_date(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Return the latest date in the mart, which the dashboard displays as its as-of date."""
    return dashboard.as_of_date(Models.read(spark, data_dir, params).roster)


def filter_options(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Return the mart's distinct values for the four dashboard filters, in display order."""
    return dashboard.get_filter_options(Models.read(spark, data_dir, params).roster)


def available_months(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Return the options for the dashboard's month selector, with the default month flagged."""
    return dashboard.available_months(Models.read(spark, data_dir, params).roster)


def cohort_weeks(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Return the Monday-to-Sunday weeks in which cycles started, for the dashboard's cohort selector."""
    return dashboard.get_cohort_weeks(Models.read(spark, data_dir, params).roster)


def latest_snapshot(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Return one row per cycle with its latest state. Most monthly metrics are sums over these rows."""
    return dashboard.build_snapshot(Models.read(spark, data_dir, params).latest_days)


def filtered_snapshot(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULT_PARAMS,
    selection: Selection = MAIN_MARKETS_IN_APRIL,
) -> DataFrame:
    """Return the cycle snapshot filtered by month, country, persona, channel and plan size."""
    raw = RawTables(spark, data_dir)
    students = materialize(selection.of_students(raw["raw_students"]))
    filtered_tables = {
        name: restricted(raw[name], students, "student_id")
        for name in ("raw_payments", "raw_lessons")
    }
    return dashboard.build_snapshot(
        selection.in_month(
            Models({"raw_students": students, **filtered_tables}, params).latest_days
        )
    )


def overview_kpis(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Aggregate cycles, breakage, commission and revenue by month, using estimates for open cycles."""
    return dashboard.overview_kpis(latest_snapshot(spark, data_dir, params))


def overview_benchmarks(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Compare the current month's estimate per open cycle with the same students' historical breakage."""
    return dashboard.overview_benchmarks(latest_snapshot(spark, data_dir, params))


def monthly_breakage_trend(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Compute monthly breakage in USD. The current month includes estimates for its open cycles."""
    return dashboard.compute_monthly_trend(latest_snapshot(spark, data_dir, params))


def cohort_evolution(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Track how mean predicted breakage converges to actual breakage for each weekly cohort of cycles."""
    return dashboard.compute_cohort_evolution(Models.read(spark, data_dir, params).days)


def segment_breakdown(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Rank student and plan segments by breakage in USD for each month."""
    return dashboard.segment_breakdown(latest_snapshot(spark, data_dir, params))


def saved_view_kpis(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Compute the KPIs of every saved dashboard view in one pass over the cycles."""
    models = Models.read(spark, data_dir, params)
    return views.compute_view_kpis(
        dashboard.build_snapshot(models.latest_days), models.raw["dashboard_views"]
    )


def saved_view_cohorts(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Compute the cohort curve of every saved dashboard view in one pass over the cycles."""
    models = Models.read(spark, data_dir, params)
    saved_views = models.raw["dashboard_views"]
    cohort_cycles = views.filter_to_view_cohorts(models.student_cycles, saved_views)
    return views.compute_view_cohorts(
        compute_daily_metrics(cohort_cycles, EVERY_DAY, params), saved_views
    )


def saved_view_trends(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Compute the monthly trend of every saved dashboard view. The current month comes from the unfiltered mart."""
    models = Models.read(spark, data_dir, params)
    snapshot = dashboard.build_snapshot(models.latest_days)
    return views.compute_view_trends(
        snapshot,
        models.raw["dashboard_views"],
        params.calendar_start,
        _resolve_as_of_date(models),
    )


def saved_view_segments(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Rank the segments by actual breakage within the month and filters of every saved dashboard view."""
    models = Models.read(spark, data_dir, params)
    return views.compute_view_segments(
        dashboard.build_snapshot(models.latest_days), models.raw["dashboard_views"]
    )


def saved_view_benchmarks(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Compare the current estimate with trailing breakage for every saved view. Filters do not truncate history."""
    models = Models.read(spark, data_dir, params)
    snapshot = dashboard.build_snapshot(models.latest_days)
    return views.compute_view_benchmarks(
        snapshot, models.raw["dashboard_views"], _resolve_as_of_date(models)
    )


def breakage_change_bridge(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Decompose the month-over-month change in USD breakage into volume, plan size, price and usage effects."""
    models = Models.read(spark, data_dir, params)
    return finance.compute_breakage_bridge(
        dashboard.build_snapshot(models.latest_days), _resolve_as_of_date(models)
    )


def breakage_segment_cube(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULT_PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Precompute and store monthly KPIs for every filter combination, so each can be served by a lookup."""
    cube = views.build_segment_cube(latest_snapshot(spark, data_dir, params))
    return (
        Table.named(spark, "breakage_segment_cube", output)
        .replace(cube, params=params.as_text())
        .read()
    )


def forecast_accuracy_by_day(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Measure forecast accuracy by cycle day, for students with and without history."""
    return forecasts.compute_accuracy_by_day(Models.read(spark, data_dir, params).days)


def pace_switch_backtest(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Backtest each candidate day for switching from historical to current pace, to tune ``pace_switch_day``."""
    return forecasts.backtest_switch_day(
        Models.read(spark, data_dir, params).days, params
    )


def top_breakage_risks(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULT_PARAMS,
    per_country: int = 20,
) -> DataFrame:
    """Return each country's open cycles with the highest predicted breakage, as candidates for a reminder."""
    return forecasts.find_top_risks(
        Models.read(spark, data_dir, params).latest_days, params, per_country
    )


def forecast_error_bands(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Compute a prediction interval for each open cycle from historical errors on the same cycle day."""
    return forecasts.compute_error_bands(
        Models.read(spark, data_dir, params).student_cycles, params
    )


def deferred_revenue_rollforward(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Compute the monthly roll-forward of deferred revenue from prepaid hours, reconciled to the cent."""
    return finance.compute_revenue_rollforward(
        Models.read(spark, data_dir, params).settled
    )


def daily_outstanding_hours(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Compute the daily balance of outstanding hours and how many are expected to expire unused."""
    return finance.compute_outstanding_hours(Models.read(spark, data_dir, params))


def commission_year_over_year(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Compute year-over-year growth in weekly commission per country, aligned by weekday."""
    return finance.compute_commission_year_over_year(
        Models.read(spark, data_dir, params).student_cycles, params
    )


def student_lifetime_value(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Compute each student's revenue to date, expected revenue from open cycles and breakage contribution."""
    return finance.compute_lifetime_value(Models.read(spark, data_dir, params))


def student_status_daily(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Count students by subscription status for each day to date."""
    models = Models.read(spark, data_dir, params)
    return subscriptions.compute_status_by_day(
        models.staged_students, models.windows, params
    )


def retention_cohorts(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Build the retention triangle by first payment month and months since first payment."""
    return subscriptions.compute_retention(
        Models.read(spark, data_dir, params).staged_payments, params
    )


def subscription_spells(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """List each student's continuous subscription periods (spells), to show churn and reactivation."""
    return subscriptions.compute_spells(Models.read(spark, data_dir, params))


def subscription_survival(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Estimate first-subscription survival by channel, treating active subscriptions as right-censored."""
    return subscriptions.estimate_survival(Models.read(spark, data_dir, params))


def renewal_by_breakage(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Compute renewal rates and plan changes by breakage band."""
    return subscriptions.compute_renewal_by_breakage(
        Models.read(spark, data_dir, params).renewals
    )


def plan_expected_value(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Estimate the long-term value of each plan size, accounting for renewals and plan changes."""
    return subscriptions.compute_plan_values(Models.read(spark, data_dir, params))


def breakage_by_segment_at_payment(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Aggregate breakage by segment at payment time, so later attribute changes do not restate history."""
    models = Models.read(spark, data_dir, params)
    attribute_history = build_attribute_history(
        models.staged_students, models.raw["student_updates"]
    )
    return subscriptions.compute_breakage_by_segment_at_payment(
        models, attribute_history
    )


def approx_active_students(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULT_PARAMS,
    window_days: int = 28,
) -> DataFrame:
    """Estimate the daily count of distinct students with a booking in the trailing ``window_days`` days."""
    return activity.estimate_active_students(
        Models.read(spark, data_dir, params).lessons, params, window_days
    )


def approx_breakage_quantiles(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Compute approximate breakage quantiles to distinguish typical cycles from outliers."""
    return activity.compute_breakage_quantiles(latest_snapshot(spark, data_dir, params))


def heavy_booking_accounts(
    spark: SparkSession, data_dir: str, percent: int = 1
) -> DataFrame:
    """Find accounts with enough booking volume to skew monthly averages."""
    return activity.find_high_volume_accounts(
        Models.read(spark, data_dir).staged_lessons, percent
    )


def calendar_activity(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Return daily sales and bookings with all calendar attributes, for rollup to any period."""
    return activity.compute_calendar_activity(Models.read(spark, data_dir, params))
