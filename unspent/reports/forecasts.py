"""Breakage forecast reports: accuracy, prediction intervals and at-risk cycles."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from unspent.functions.columns import add_columns, project, aggregate_by
from unspent.functions.dates import date_literal
from unspent.functions.forecast import zero_if_tiny
from unspent.functions.hours import to_hours, to_hundredths
from unspent.models.mart import (
    CURRENT_PACE,
    HISTORIC_PACE,
    compute_daily_metrics,
    projected_usage_at_pace,
)
from unspent.models.usage import CYCLE_KEY, used_through
from unspent.operators.changes import top_n_per_key
from unspent.operators.quantiles import compute_exact_quantiles
from unspent.operators.relational import materialize
from unspent.params import Params

ERROR_BAND_QUANTILES = {"low": Fraction(1, 10), "high": Fraction(9, 10)}

# Predicate for cycles with a final outcome to evaluate the forecast against.
_IS_SCORABLE = "is_cycle_closed AND hours_purchased > 0"


def compute_accuracy_by_day(daily_metrics: DataFrame) -> DataFrame:
    """Compute forecast error in hours by cycle day, for students with and without history."""
    errors = add_columns(
        daily_metrics.filter(_IS_SCORABLE),
        error=zero_if_tiny("predicted_breakage - unused"),
    )
    return aggregate_by(
        errors,
        ["days_elapsed_in_cycle", "n_historic_completed_cycles > 0 AS has_history"],
        n_cycles="count(*)",
        mean_error="avg(error)",
        mean_abs_error="avg(abs(error))",
        rms_error="sqrt(avg(error * error))",
    )


def backtest_switch_day(daily_metrics: DataFrame, params: Params) -> DataFrame:
    """Compute the mean absolute error for each candidate ``pace_switch_day``.

    Each row has only two possible errors, one per pace. Both are pre-aggregated by cycle day, so
    candidates are evaluated against those few sums rather than every row.
    """
    errors = add_columns(
        daily_metrics.filter(_IS_SCORABLE),
        past_error=f"abs(purchased - {projected_usage_at_pace(HISTORIC_PACE)} - unused)",
        own_error=f"abs(purchased - {projected_usage_at_pace(CURRENT_PACE)} - unused)",
    )
    errors_by_day = aggregate_by(
        errors,
        ["days_elapsed_in_cycle"],
        n_scored="count(*)",
        past="struct(sum(past_error) AS hours, sum(past_error / purchased) AS share)",
        own="struct(sum(own_error) AS hours, sum(own_error / purchased) AS share)",
    )
    selected_error = "IF(days_elapsed_in_cycle < switch_day, past, own)"
    return aggregate_by(
        add_columns(
            errors_by_day, switch_day=f"explode(sequence(1, {params.cycle_days + 1}))"
        ),
        ["switch_day"],
        n_rows="sum(n_scored)",
        mean_abs_error=f"sum({selected_error}.hours) / sum(n_scored)",
        mean_abs_share_error=f"sum({selected_error}.share) / sum(n_scored)",
    )


def find_top_risks(
    latest_metrics: DataFrame, params: Params, per_country: int
) -> DataFrame:
    """Return the open cycles with the highest predicted breakage in USD for each country."""
    open_cycles = latest_metrics.filter(
        f"NOT is_cycle_closed AND date_day = {date_literal(params.as_of)}"
    )
    at_risk = open_cycles.filter("predicted_breakage_usd > 0")
    order_by = "round(predicted_breakage_usd, 6) DESC, student_id, payment_rk"
    return project(
        top_n_per_key(at_risk, ["country_code"], order_by, per_country, "place"),
        *CYCLE_KEY,
        "country_code",
        "CAST(place AS BIGINT) AS position",
        "total_cycle_days - days_elapsed_in_cycle AS days_left",
        "predicted_breakage",
        "predicted_breakage_usd",
    )


def compute_error_bands(student_cycles: DataFrame, params: Params) -> DataFrame:
    """Compute an 80% prediction interval per open cycle from closed cycles' residuals on the same cycle day."""
    # A single pass produces both the residual frequencies of closed cycles and the latest row of each open cycle.
    days_expr = "explode(sequence(IF(is_cycle_closed, first_day, last_day), last_day))"
    daily_metrics = project(
        compute_daily_metrics(
            student_cycles.filter("hours_purchased > 0"), days_expr, params
        ),
        "days_elapsed_in_cycle",
        residual="(unused - predicted_breakage) / purchased",
        estimate="IF(is_cycle_closed, NULL, struct(student_id, payment_rk, purchased, predicted_breakage))",
    )
    frequencies = materialize(
        aggregate_by(daily_metrics, daily_metrics.columns, n_equal="count(*)")
    )
    bands = compute_exact_quantiles(
        frequencies.filter("residual IS NOT NULL"),
        "days_elapsed_in_cycle",
        "residual",
        ERROR_BAND_QUANTILES,
    )
    open_cycles = project(
        frequencies.filter("residual IS NULL"), "days_elapsed_in_cycle", "estimate.*"
    )

    def build_bound_expr(quantile_col: str) -> str:
        clamped_hours = f"least(greatest(predicted_breakage + purchased * {quantile_col}, 0D), purchased)"
        return f"IF({quantile_col} IS NULL, NULL, {zero_if_tiny(clamped_hours)})"

    # The bands have one row per cycle day, so they are small enough to broadcast.
    return project(
        open_cycles.join(broadcast(bands), "days_elapsed_in_cycle", "left"),
        *CYCLE_KEY,
        "days_elapsed_in_cycle",
        "predicted_breakage",
        low_hours=build_bound_expr("low"),
        high_hours=build_bound_expr("high"),
        n_residuals="coalesce(n_values, 0)",
    )


def compute_breakage_alerts(settled_cycles: DataFrame, params: Params) -> DataFrame:
    """Flag cycles whose current pace projects at least 50% breakage on or after ``pace_switch_day``.

    ``alert_date`` is the first day the threshold is met, or null. ``still_at_risk`` is true if it is
    also met on the cycle's latest day.
    """
    is_at_risk = f"2 * total_cycle_days * {used_through('day')} <= bought * day"
    eligible_cycles = add_columns(
        settled_cycles.filter(
            f"hours_purchased > 0 AND last_day >= {params.pace_switch_day}"
        ),
        bought=to_hundredths("hours_purchased"),
        trusted_days=f"sequence(greatest(first_day, {params.pace_switch_day}), last_day)",
    )
    # Reference ``bought`` twice so Spark evaluates it once per cycle instead of inlining it into the per-day lambda.
    return project(
        add_columns(
            eligible_cycles,
            risky_days=f"IF(bought > 0, filter(trusted_days, day -> {is_at_risk}), NULL)",
        ),
        *CYCLE_KEY,
        alert_date="date_add(cycle_start_date, array_min(risky_days) - 1)",
        hours_used=to_hours("get(used_by_day, array_min(risky_days) - 1)"),
        still_at_risk="array_contains(risky_days, last_day)",
    )
