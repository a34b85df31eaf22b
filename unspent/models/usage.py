"""Cycle-level usage, breakage and metrics from the student's earlier cycles.

The grain is one row per cycle. The ``used_by_day`` array holds cumulative usage for each day, in
hundredths of an hour. Rows are exploded to daily grain only in ``mart``, after the last shuffle,
and reports that need one day per cycle skip the explode entirely.
"""

from pyspark.sql import DataFrame

from unspent.functions.columns import add_columns, project, aggregate_by
from unspent.functions.dates import date_literal, date_of, midnight
from unspent.functions.forecast import revenue_columns
from unspent.functions.hours import to_dollars, to_hours, to_hundredths
from unspent.operators.ordered import RankedWindows
from unspent.operators.relational import union_all
from unspent.params import Params

CYCLE_KEY = ("student_id", "payment_rk")

# Maps each trailing window size, in cycles, to its column name suffix.
TRAILING_WINDOWS = {1: "last_1_cycle", 3: "last_3_cycles", 6: "last_6_cycles"}
TRAILING_COLUMNS = tuple(
    f"avg_actual_breakage{unit}_{suffix}"
    for suffix in TRAILING_WINDOWS.values()
    for unit in ("", "_usd")
)

# The 1-based day of the cycle on which a charge was booked.
DAY_OF_CHARGE = f"(datediff({date_of('booked_at')}, {date_of('valid_from')}) + 1)"

_PAYMENT_COLUMNS = (
    "payment_id",
    "valid_from",
    "valid_to",
    "hours_purchased",
    "price_per_hour_usd",
)


def counts_as_usage(params: Params) -> str:
    """Return a SQL predicate that checks whether a charge falls on a reportable day of its cycle.

    A cycle that starts after midnight spans ``cycle_days + 1`` calendar dates. The last date is
    excluded, as are dates outside the calendar or after the as-of date.
    """
    first_date = date_literal(params.calendar_start)
    last_date = date_literal(params.last_date)
    return f"({DAY_OF_CHARGE} <= {params.cycle_days} AND {date_of('booked_at')} BETWEEN {first_date} AND {last_date})"


def used_through(day: str) -> str:
    """Return SQL for cumulative usage through ``day``, in hundredths of an hour. Days outside the cycle add nothing."""
    return f"coalesce(get(used_by_day, least({day}, total_cycle_days) - 1), 0)"


def used_between(first_date: str, last_date: str) -> str:
    """Return SQL for a cycle's usage in an inclusive date range, in hundredths of an hour."""
    day_before_start = f"datediff({first_date}, cycle_start_date)"
    end_day = f"datediff({last_date}, cycle_start_date) + 1"
    return f"({used_through(end_day)} - {used_through(day_before_start)})"


def get_usage_charges(charges: DataFrame, params: Params) -> DataFrame:
    """Return the cycle key, ``day_no`` and ``charged`` (hundredths of an hour) for charges that count as usage."""
    return project(
        charges.filter(counts_as_usage(params)),
        *CYCLE_KEY,
        "charged",
        day_no=DAY_OF_CHARGE,
    )


def with_usage(cycles: DataFrame, charges: DataFrame, params: Params) -> DataFrame:
    """Return the usable cycles with ``used_by_day``, computed from the output of ``get_usage_charges``.

    Charges are pre-aggregated by day, which reduces even the largest cycle to a few rows per task.
    They are combined with the cycles by union and aggregation rather than a join, to preserve partitioning by student.
    """
    daily_charges = aggregate_by(
        charges, [*CYCLE_KEY, "day_no"], charged="sum(charged)"
    )
    cycle_charges = aggregate_by(
        union_all([project(cycles, *CYCLE_KEY, *_PAYMENT_COLUMNS), daily_charges]),
        CYCLE_KEY,
        **{name: f"max({name})" for name in _PAYMENT_COLUMNS},
        busy_days="collect_list(IF(day_no IS NULL, NULL, (day_no, charged)))",
    )
    last_total = "coalesce(try_element_at(totals, -1), 0L)"
    used_by_day = f"""
        aggregate(
            sort_array(busy_days),
            CAST(array() AS ARRAY<BIGINT>),
            (totals, busy) ->
                concat(totals, array_repeat({last_total}, busy.day_no - 1 - size(totals)), array({last_total} + busy.charged)),
            totals -> concat(totals, array_repeat({last_total}, {params.cycle_days} - size(totals)))
        )"""
    return project(
        cycle_charges, *CYCLE_KEY, *_PAYMENT_COLUMNS, used_by_day=used_by_day
    )


def with_empty_usage(cycles: DataFrame, params: Params) -> DataFrame:
    """Return the cycles with zero usage, in the same schema as ``with_usage``."""
    return project(
        cycles,
        *CYCLE_KEY,
        *_PAYMENT_COLUMNS,
        used_by_day=f"array_repeat(0L, {params.cycle_days})",
    )


def get_reportable_cycles(cycles: DataFrame, params: Params) -> DataFrame:
    """Return usable cycles with at least one reportable day, adding the inclusive range ``first_day`` to ``last_day``."""
    cycles_with_dates = add_columns(
        cycles,
        cycle_start_date=date_of("valid_from"),
        cycle_end_date=date_of("valid_to"),
        is_cycle_closed=f"valid_to <= {midnight(params.as_of)}",
        total_cycle_days=str(params.cycle_days),
        first_day=f"greatest(datediff({date_literal(params.calendar_start)}, cycle_start_date) + 1, 1)",
        last_day=f"least(datediff({date_literal(params.last_date)}, cycle_start_date) + 1, total_cycle_days)",
    )
    return cycles_with_dates.filter("first_day <= last_day")


def settle_cycles(cycles: DataFrame, params: Params) -> DataFrame:
    """Return reportable cycles with their hours used and, for closed cycles, breakage and revenue.

    Usage is the maximum cumulative total, so a later refund of hours doesn't reduce it.
    ``used`` and ``left_over`` are in hundredths of an hour. ``purchased``, ``unused`` and ``price``
    are the hours and USD values, as doubles, from which all floating-point metrics are derived.
    """
    cycle_totals = add_columns(
        get_reportable_cycles(cycles, params),
        used="array_max(IF(first_day = 1, used_by_day, slice(used_by_day, first_day, total_cycle_days)))",
        left_over=f"IF(is_cycle_closed, greatest({to_hundredths('hours_purchased')} - used, 0), NULL)",
        purchased="CAST(hours_purchased AS DOUBLE)",
        price="CAST(price_per_hour_usd AS DOUBLE)",
    )
    return add_columns(
        cycle_totals,
        hours_used=to_hours("used"),
        actual_breakage=to_hours("left_over"),
        exact_breakage_usd=to_dollars("actual_breakage * price_per_hour_usd"),
        unused="left_over / 100",
        **revenue_columns(
            "actual", "unused", "purchased", "price", params.commission_rate
        ),
    )


def with_historic_pace(settled_cycles: DataFrame, ranking: RankedWindows) -> DataFrame:
    """Add the count and average daily usage of the student's earlier closed cycles."""
    usage_if_closed = "IF(is_cycle_closed, used, 0)"
    count_if_closed = "IF(is_cycle_closed, 1, 0)"
    return add_columns(
        ranking.running(
            settled_cycles, closed_use=usage_if_closed, closed_count=count_if_closed
        ),
        final_avg_hours_per_day="IF(is_cycle_closed, used / 100 / total_cycle_days, NULL)",
        n_historic_completed_cycles=f"closed_count - {count_if_closed}",
        historic_avg_hours_per_day=(
            f"try_divide((closed_use - {usage_if_closed}) / 100, total_cycle_days * n_historic_completed_cycles)"
        ),
    )


def with_trailing_breakage(
    settled_cycles: DataFrame, ranking: RankedWindows
) -> DataFrame:
    """Add average breakage over the previous 1, 3 and 6 cycles. Each average is null unless all its cycles are closed."""
    average_exprs = {}
    over_clause = f"OVER ({ranking.window()})"
    for window_size, suffix in TRAILING_WINDOWS.items():
        trailing_window = f"OVER ({ranking.window()} ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING)"
        # Cycles close in order, so if the previous cycle is closed, all earlier ones are too.
        all_closed = f"lag(is_cycle_closed) {over_clause} AND lag(is_cycle_closed, {window_size}) {over_clause}"
        for unit, column in (("", "unused"), ("_usd", "actual_breakage_usd")):
            average_exprs[f"avg_actual_breakage{unit}_{suffix}"] = (
                f"IF({all_closed}, avg({column}) {trailing_window}, NULL)"
            )
    return ranking.neighbours(
        settled_cycles, reach=max(TRAILING_WINDOWS), **average_exprs
    )
