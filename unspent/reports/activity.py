"""Reports on booking volume, student activity and the distribution of breakage."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from unspent.functions.columns import add_columns, project, aggregate_by
from unspent.functions.dates import date_literal, date_of, trunc_to_month
from unspent.functions.hours import HOURS
from unspent.models.graph import Models
from unspent.models.ledger import HAS_STUDENT_AND_TIME
from unspent.params import Params

# Theta sketches have 2^14 nominal entries: counts are exact up to that size, with a 0.8% standard error above it.
SKETCH_BITS = 14

# The relative rank error of quantile estimates is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50_usd": 0.5, "p90_usd": 0.9, "p99_usd": 0.99}


def estimate_active_students(
    lessons: DataFrame, params: Params, window_days: int
) -> DataFrame:
    """Estimate, for each day, the number of distinct students who booked in the trailing ``window_days`` days.

    Lessons are aggregated into one theta sketch per date, so only the sketches are replicated across
    windows. Their union depends only on the set of students, not on row order or duplicates.
    """
    start = date_literal(params.calendar_start)
    end = date_literal(params.last_date)
    bookings = project(
        lessons.filter(HAS_STUDENT_AND_TIME),
        "student_id",
        booked_on=date_of("booked_at"),
    )
    sketches = aggregate_by(
        bookings.filter(
            f"booked_on > date_sub({start}, {window_days}) AND booked_on <= {end}"
        ),
        ["booked_on"],
        students=f"theta_sketch_agg(student_id, {SKETCH_BITS})",
    )
    exploded = add_columns(sketches, age=f"explode(sequence(0, {window_days - 1}))")
    return aggregate_by(
        add_columns(exploded, date_day="date_add(booked_on, age)").filter(
            f"date_day BETWEEN {start} AND {end}"
        ),
        ["date_day"],
        active_students=f"theta_sketch_estimate(theta_union_agg(students, {SKETCH_BITS}))",
    )


def compute_breakage_quantiles(snapshot: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of closed cycles' breakage in USD, by month and persona."""
    quantiles_sql = ", ".join(map(str, QUANTILES.values()))
    group_stats = aggregate_by(
        snapshot.filter("is_cycle_closed AND actual_breakage_usd IS NOT NULL"),
        ["cycle_end_month", "persona"],
        n_cycles="count(*)",
        estimates=f"percentile_approx(actual_breakage_usd, array({quantiles_sql}), {QUANTILE_ACCURACY})",
    )
    return add_columns(
        group_stats, **{name: f"estimates[{i}]" for i, name in enumerate(QUANTILES)}
    ).drop("estimates")


def find_high_volume_accounts(staged_lessons: DataFrame, min_percent: int) -> DataFrame:
    """Return the students who account for at least ``min_percent`` percent of a month's lessons.

    Partial aggregation already reduces a skewed key to one row per task, so exact counts are used.
    """
    student_counts = aggregate_by(
        staged_lessons.filter(HAS_STUDENT_AND_TIME),
        [f"{trunc_to_month('booked_at')} AS month_start", "student_id"],
        estimated_lessons="count(*)",
    )
    # Safe to broadcast: one row per month, bounded by the timestamp range.
    month_totals = broadcast(
        aggregate_by(
            student_counts, ["month_start"], month_lessons="sum(estimated_lessons)"
        )
    )
    return student_counts.join(month_totals, "month_start").filter(
        f"estimated_lessons * 100 >= month_lessons * {min_percent}"
    )


def compute_calendar_activity(models: Models) -> DataFrame:
    """Return the calendar through the as-of date, with the hours sold and booked on each day."""
    daily_sales = aggregate_by(
        models.staged_payments,
        [f"{date_of('paid_at')} AS date_day"],
        payments="count(*)",
        sold="sum(hours_purchased)",
    )
    daily_bookings = aggregate_by(
        models.staged_lessons,
        [f"{date_of('booked_at')} AS date_day"],
        lessons="count(*)",
        booked="sum(hours_booked)",
    )
    date_spine = models.calendar.filter(
        f"date_day <= {date_literal(models.params.as_of)}"
    )
    return project(
        date_spine.join(daily_sales, "date_day", "left").join(
            daily_bookings, "date_day", "left"
        ),
        *date_spine.columns,
        n_payments="coalesce(payments, 0)",
        hours_sold=f"CAST(coalesce(sold, 0) AS {HOURS})",
        n_lessons="coalesce(lessons, 0)",
        hours_booked=f"CAST(coalesce(booked, 0) AS {HOURS})",
    )
