"""Lesson ledger: allocate lesson hours to cycles.

A lesson is charged only while one or two of the student's cycles are open, and the older cycle is
charged first. Each cycle therefore has a *charge window* (``turn_start`` to ``turn_end``): the
interval in which it is the oldest open cycle and at most its successor is also open. A student's
charge windows don't overlap, and at most three fit in one cycle length regardless of payment
frequency, so each lesson joins to only a few candidates and matches at most one.
Within a charge window, lessons that match only that cycle precede those shared with its
successor, so a single running total gives the cycle's remaining balance for each shared lesson.
"""

from pyspark.sql import DataFrame

from unspent.functions.columns import add_columns, project
from unspent.functions.dates import days
from unspent.functions.hours import to_hours, to_hundredths
from unspent.models.cycles import with_open_cycles
from unspent.operators.ordered import RankedWindows, Timeline
from unspent.operators.relational import union_all
from unspent.operators.sizing import fits_in_task, get_shuffle_partitions
from unspent.params import Params

MAX_CYCLES_PER_LESSON = 2
HAS_STUDENT_AND_TIME = "student_id IS NOT NULL AND booked_at IS NOT NULL"
LESSON_COLUMNS = ("lesson_id", "student_id", "booked_at", "hours_booked")


def lesson_timeline(lessons: DataFrame) -> Timeline:
    """Return the allocation order of each student's lessons: by booking time, then lesson id."""
    return Timeline.measure(
        lessons.filter(HAS_STUDENT_AND_TIME), "student_id", ["booked_at", "lesson_id"]
    )


def build_charge_windows(cycles: DataFrame, ranking: RankedWindows) -> DataFrame:
    """Return usable cycles with a non-empty charge window, adding its bounds and the next cycle's details."""
    over_clause = f"OVER ({ranking.window()})"
    charge_windows = ranking.neighbours(
        cycles,
        reach=MAX_CYCLES_PER_LESSON,
        turn_start=f"greatest(valid_from, lag(valid_to) {over_clause})",
        turn_end=f"least(valid_to, lead(valid_from, {MAX_CYCLES_PER_LESSON}) {over_clause})",
        next_valid_from=f"lead(valid_from) {over_clause}",
        next_hours_purchased=f"lead(hours_purchased) {over_clause}",
        next_price_per_hour_usd=f"lead(price_per_hour_usd) {over_clause}",
    )
    return charge_windows.filter("turn_start < turn_end")


def split_lessons(
    lessons: DataFrame, charge_windows: DataFrame, timeline: Timeline
) -> DataFrame:
    """Return one row per chargeable lesson, with its charge window and each cycle's share in hundredths of an hour.

    ``older_share`` is charged to the window's cycle. If the lesson ``is_shared``, the rest of ``needed``
    is charged to the next cycle. A lesson that matches only one cycle is charged in full, even if that overdraws it.
    """
    lessons = timeline.spread(lessons.filter(HAS_STUDENT_AND_TIME))
    # Each student has few charge windows, so they are not skewed. A shuffle hash join avoids sorting the lessons.
    if not timeline.hot_keys and fits_in_task(
        charge_windows, n_pieces=get_shuffle_partitions(charge_windows.sparkSession)
    ):
        charge_windows = charge_windows.hint("shuffle_hash")
    matched_lessons = add_columns(
        timeline.join(lessons, charge_windows).filter(
            "booked_at >= turn_start AND booked_at < turn_end"
        ),
        needed=f"coalesce({to_hundredths('hours_booked')}, 0)",
        is_shared="coalesce(booked_at >= next_valid_from, false)",
    )
    deduplicated = timeline.drop_copies(
        matched_lessons, identity=["lesson_id"], within=["payment_rk"]
    )
    running_totals = timeline.running(
        deduplicated, within=["payment_rk"], needed_so_far="needed"
    )
    balance_expr = f"{to_hundredths('hours_purchased')} - (needed_so_far - needed)"
    return add_columns(
        running_totals,
        older_share=f"IF(is_shared, greatest(least(needed, {balance_expr}), 0), needed)",
    )


def get_overlap_splits(splits: DataFrame) -> DataFrame:
    """Return lessons that match two cycles, with the hours charged to the older (a) and newer (b) cycle."""
    return project(
        splits.filter("is_shared"),
        "lesson_id",
        "student_id",
        "booked_at",
        hours_booked="CAST(coalesce(hours_booked, 0) AS DECIMAL(10, 2))",
        cycle_a_payment_rk="payment_rk",
        cycle_b_payment_rk="payment_rk + 1",
        hours_from_cycle_a=to_hours("older_share"),
        hours_from_cycle_b=to_hours("needed - older_share"),
    )


def build_charges(splits: DataFrame, timeline: Timeline) -> DataFrame:
    """Return one row per lesson and charged cycle, with ``charged`` in hundredths of an hour."""
    charges = add_columns(
        splits, to_next="explode(IF(is_shared, array(false, true), array(false)))"
    )
    charges = add_columns(
        charges, charged="IF(to_next, needed - older_share, older_share)"
    )
    return project(
        charges.filter("charged > 0 OR NOT is_shared"),
        *timeline.groups,
        "lesson_id",
        "booked_at",
        "charged",
        payment_rk="IF(to_next, payment_rk + 1, payment_rk)",
        valid_from="IF(to_next, next_valid_from, valid_from)",
        hours_purchased="IF(to_next, next_hours_purchased, hours_purchased)",
        price_per_hour_usd="IF(to_next, next_price_per_hour_usd, price_per_hour_usd)",
    )


def build_ledger(charges: DataFrame, timeline: Timeline, params: Params) -> DataFrame:
    """Return the charges with each cycle's validity window and its balance after every lesson."""
    return project(
        timeline.running(charges, within=["payment_rk"], charged_so_far="charged"),
        "lesson_id",
        "student_id",
        "booked_at",
        f"{to_hours('charged')} AS hours_allocated",
        "payment_rk",
        "valid_from",
        f"valid_from + {days(params.cycle_days)} AS valid_to",
        "hours_purchased AS total_cycle_hours",
        "price_per_hour_usd",
        remaining_cycle_hours=to_hours(
            f"{to_hundredths('hours_purchased')} - charged_so_far"
        ),
    )


def extract_charges(ledger: DataFrame) -> DataFrame:
    """Extract the charges from a stored ledger."""
    charged = to_hundredths("hours_allocated")
    return project(
        ledger, "student_id", "payment_rk", "booked_at", "valid_from", charged=charged
    )


def _count_matches_split_by_null_key(
    lessons: DataFrame, windows: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Count matching cycles. Lessons with a null student or time match none and are split off to skip shuffles by student."""
    keyed_lessons = with_open_cycles(
        lessons.filter(HAS_STUDENT_AND_TIME), "booked_at", "lesson_id", windows
    )
    null_key_lessons = lessons.filter(f"NOT ({HAS_STUDENT_AND_TIME})").distinct()
    return keyed_lessons, add_columns(null_key_lessons, n_cycles="0L")


def count_matches(lessons: DataFrame, windows: DataFrame) -> DataFrame:
    """Return deduplicated lessons with the count (``n_cycles``) and ranks of their matching cycles."""
    return union_all(_count_matches_split_by_null_key(lessons, windows))


def join_lessons_to_cycles(
    lessons: DataFrame, windows: DataFrame, cycles: DataFrame, timeline: Timeline
) -> DataFrame:
    """Return one row per lesson and matching cycle. Unmatched lessons get one row with a null cycle."""
    keyed_lessons, null_key_lessons = _count_matches_split_by_null_key(lessons, windows)
    matches = add_columns(
        keyed_lessons,
        payment_rk="explode_outer(IF(n_cycles > 0, sequence(first_rk, last_rk), NULL))",
    )
    cycle_hours = project(cycles, "student_id", "payment_rk", "hours_purchased")
    all_lessons = union_all(
        [timeline.join(matches, cycle_hours, ["payment_rk"], "left"), null_key_lessons]
    )
    return project(
        all_lessons, *LESSON_COLUMNS, "payment_rk", "hours_purchased", "n_cycles"
    )
