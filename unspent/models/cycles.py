"""Payment cycles: each payment with the validity window in which its hours can be used.

All cycles have the same duration, so a student's cycles expire in the order they start, and those
open at any point in time have consecutive ranks. The ledger and several reports rely on this invariant.
"""

from pyspark.sql import DataFrame

from unspent.functions.columns import add_columns, project, aggregate_by
from unspent.functions.dates import days
from unspent.functions.hours import to_hundredths
from unspent.operators.ordered import RankedWindows, Timeline
from unspent.operators.relational import union_all
from unspent.params import Params

# Hours a cycle makes available for lessons, in hundredths. Null or negative purchases count as zero.
USABLE_HUNDREDTHS_EXPR = f"greatest({to_hundredths('hours_purchased')}, 0)"

# Tie-break order for equal timestamps: cycle expiries, then cycle starts, then events.
_EXPIRY, _START, _EVENT = range(3)


def build_cycle_windows(
    payments: DataFrame, params: Params, *extra_cols: str
) -> DataFrame:
    """Return each staged payment with its validity window, amount and any ``extra_cols``, not yet ranked."""
    return project(
        payments,
        "payment_id",
        "student_id",
        "paid_at AS valid_from",
        f"paid_at + {days(params.cycle_days)} AS valid_to",
        "hours_purchased",
        "price_per_hour_usd",
        "CAST(hours_purchased * price_per_hour_usd AS DECIMAL(18, 4)) AS payment_amount_usd",
        *extra_cols,
    )


def payment_timeline(cycle_windows: DataFrame) -> Timeline:
    """Build the timeline of each student's payments, ordered by time (nulls last) and then by id."""
    return Timeline.measure(
        cycle_windows, "student_id", ["valid_from NULLS LAST", "payment_id"]
    )


def rank_cycles(cycle_windows: DataFrame, timeline: Timeline) -> DataFrame:
    """Build the cycle table: one row per payment, with its rank in the student's history as ``payment_rk``."""
    return timeline.number(cycle_windows, "payment_rk", identity=["payment_id"])


def filter_usable_cycles(cycles: DataFrame) -> DataFrame:
    """Keep the cycles that lessons can be matched to: those with a non-null student and start time."""
    return cycles.filter("student_id IS NOT NULL AND valid_from IS NOT NULL")


def payment_rank_upper_bound(cycle_windows: DataFrame) -> int:
    """Return an upper bound on the ``payment_rk`` of usable cycles."""
    payment_counts = aggregate_by(
        filter_usable_cycles(cycle_windows), ["student_id"], n_payments="count(*)"
    )
    return (
        aggregate_by(payment_counts, [], most="coalesce(max(n_payments), 0)")
        .first()
        .most
    )


def with_renewal(cycles: DataFrame, ranking: RankedWindows) -> DataFrame:
    """Add the next payment's time and hours, and whether it was made by the cycle's expiry (``is_renewed``)."""
    return ranking.neighbours(
        cycles,
        reach=1,
        next_valid_from=f"lead(valid_from) OVER ({ranking.window()})",
        next_hours_purchased=f"lead(hours_purchased) OVER ({ranking.window()})",
        is_renewed=f"coalesce(lead(valid_from) OVER ({ranking.window()}) <= valid_to, false)",
    )


def with_open_cycles(
    events: DataFrame,
    time_col: str,
    id_col: str,
    cycle_windows: DataFrame,
    **totals: str,
) -> DataFrame:
    """Annotate each event with the student's cycles that are open at the event time.

    Avoids a range join by unioning the events with cycle starts and expiries, then computing running
    totals per student. Both events and cycles are deduplicated.

    Args:
        events: Rows with non-null values in ``student_id``, ``time_col`` and ``id_col``.
        time_col: Name of the event time column.
        id_col: Name of the event id column.
        cycle_windows: The students' cycles, ranked or unranked.
        **totals: Expressions over the events to accumulate as running totals per student.

    Returns:
        The events with the number of open cycles (``n_cycles``) and their ranks (``first_rk`` through
        ``last_rk``); the usable hundredths of all started (``granted``) and expired (``lapsed``) cycles;
        and the running ``totals``.
    """
    boundaries = project(
        filter_usable_cycles(cycle_windows),
        "student_id",
        f"payment_id AS {id_col}",
        f"stack(2, {_START}, valid_from, {_EXPIRY}, valid_to) AS (step, {time_col})",
        usable_hundredths=USABLE_HUNDREDTHS_EXPR,
    )
    all_events = union_all([add_columns(events, step=str(_EVENT)), boundaries])
    timeline = Timeline.measure(all_events, "student_id", [time_col, "step", id_col])
    running_totals = timeline.running(
        timeline.drop_copies(timeline.spread(all_events), identity=["step", id_col]),
        n_started=f"IF(step = {_START}, 1, 0)",
        n_expired=f"IF(step = {_EXPIRY}, 1, 0)",
        granted=f"IF(step = {_START}, usable_hundredths, 0)",
        lapsed=f"IF(step = {_EXPIRY}, usable_hundredths, 0)",
        **totals,
    )
    return project(
        running_totals.filter(f"step = {_EVENT}"),
        *events.columns,
        *totals,
        "granted",
        "lapsed",
        n_cycles="n_started - n_expired",
        first_rk="n_expired + 1",
        last_rk="n_started",
    )
