"""Daily mart: usage, predictions and revenue per cycle and day.

All daily metrics are derived from the cycle's own row, so this module requires no shuffles.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from unspent.functions.columns import add_columns, project
from unspent.functions.forecast import (
    commission,
    projected_usage,
    revenue_columns,
    zero_if_tiny,
)
from unspent.functions.hours import to_hours
from unspent.models.usage import CYCLE_KEY, TRAILING_COLUMNS, used_through
from unspent.params import Params
from unspent.sources.schemas import STUDENT_ATTRIBUTES

# SQL expressions that select the cycle days for ``expand_to_days``. A numeric literal selects that day.
EVERY_DAY = "explode(sequence(first_day, last_day))"
LATEST_DAY = "last_day"

DAY_KEY = (*CYCLE_KEY, "date_day")
PERIOD_COLUMNS = (
    "week_start_date",
    "week_end_date",
    "month_start_date",
    "month_end_date",
)
SPINE_COLUMNS = (
    *DAY_KEY,
    *PERIOD_COLUMNS,
    "days_elapsed_in_cycle",
    "total_cycle_days",
    "cycle_start_date",
    "cycle_end_date",
    "is_cycle_closed",
    "hours_purchased",
    "price_per_hour_usd",
)
REVENUE_COLUMNS = (
    "commission_usd_that_day",
    "cumulative_commission_usd",
    "predicted_breakage_usd",
    "predicted_commission_usd",
    "predicted_total_revenue_usd",
    "actual_breakage_usd",
    "actual_commission_usd",
    "actual_total_revenue_usd",
)
MART_COLUMNS = (
    *SPINE_COLUMNS,
    "hours_used_that_day",
    "cumulative_hours_used",
    "current_cycle_avg_hours_per_day",
    "historic_avg_hours_per_day",
    "n_historic_completed_cycles",
    "prediction_source",
    "predicted_hours_used_by_cycle_end",
    "predicted_breakage",
    "actual_breakage",
    *STUDENT_ATTRIBUTES,
    *REVENUE_COLUMNS,
    *TRAILING_COLUMNS,
)

CURRENT_PACE = "current_cycle_avg_hours_per_day"
HISTORIC_PACE = f"coalesce(historic_avg_hours_per_day, {CURRENT_PACE})"


def projected_usage_at_pace(pace: str) -> str:
    """Return a SQL expression for the projected hours used by cycle end at the given ``pace``."""
    return projected_usage(pace, "total_cycle_days", "used_so_far / 100", "purchased")


def expand_to_days(cycles: DataFrame, day_expr: str) -> DataFrame:
    """Return one row per reportable cycle and day selected by ``day_expr``."""
    cycle_days = add_columns(cycles, days_elapsed_in_cycle=day_expr)
    return add_columns(
        cycle_days, date_day="date_add(cycle_start_date, days_elapsed_in_cycle - 1)"
    )


def with_periods(days: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add each day's week and month boundaries. ``Params`` limits the calendar size, so it is safe to broadcast."""
    return days.join(
        broadcast(project(calendar, "date_day", *PERIOD_COLUMNS)), "date_day"
    )


def with_daily_usage(days: DataFrame) -> DataFrame:
    """Add daily and cumulative hours used."""
    return add_columns(
        days,
        used_so_far=used_through("days_elapsed_in_cycle"),
        used_that_day=f"used_so_far - {used_through('days_elapsed_in_cycle - 1')}",
        hours_used_that_day=to_hours("used_that_day"),
        cumulative_hours_used=to_hours("used_so_far"),
    )


def compute_daily_metrics(
    cycles: DataFrame, day_expr: str, params: Params
) -> DataFrame:
    """Compute usage, predictions and revenue for the selected days of settled cycles with historic pace.

    The current pace is unreliable early in a cycle, so the student's historic pace is used instead if available.
    """
    rate = params.commission_rate
    is_early = f"days_elapsed_in_cycle < {params.pace_switch_day}"
    return add_columns(
        with_daily_usage(expand_to_days(cycles, day_expr)),
        current_cycle_avg_hours_per_day="used_so_far / 100 / days_elapsed_in_cycle",
        prediction_source=f"IF({is_early}, 'historic_cycle_average', 'current_cycle_pace')",
        effective_avg_hours_per_day=f"IF({is_early}, {HISTORIC_PACE}, {CURRENT_PACE})",
        predicted_hours_used_by_cycle_end=projected_usage_at_pace(
            "effective_avg_hours_per_day"
        ),
        predicted_breakage=zero_if_tiny(
            "purchased - predicted_hours_used_by_cycle_end"
        ),
        commission_usd_that_day=commission("used_that_day / 100", "price", rate),
        cumulative_commission_usd=commission("used_so_far / 100", "price", rate),
        **revenue_columns(
            "predicted", "predicted_breakage", "purchased", "price", rate
        ),
    )


def build_mart(
    student_cycles: DataFrame,
    calendar: DataFrame,
    params: Params,
    day_expr: str = EVERY_DAY,
) -> DataFrame:
    """Build the mart, sorted for a partitioned write.

    The mart is partitioned by cycle end month. Sorting cycles before expanding them to days
    is cheap and lets each task write one month at a time.
    """
    daily_metrics = compute_daily_metrics(
        student_cycles.sortWithinPartitions("cycle_end_date"), day_expr, params
    )
    return project(with_periods(daily_metrics, calendar), *MART_COLUMNS)
