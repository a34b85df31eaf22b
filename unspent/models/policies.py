"""Alternative allocation policies: strict first-in-first-out (FIFO) and rollover of unused hours."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from unspent.functions.columns import add_columns, project, aggregate_by
from unspent.functions.hours import to_hours, to_hundredths
from unspent.models.cycles import (
    USABLE_HUNDREDTHS_EXPR,
    payment_rank_upper_bound,
    with_open_cycles,
)
from unspent.models.graph import Models
from unspent.models.ledger import HAS_STUDENT_AND_TIME
from unspent.models.usage import CYCLE_KEY
from unspent.operators.clamped import add_clamped_running_total
from unspent.operators.relational import materialize

# Bucket width, in hundredths of an hour, for the range join of lessons to cycles. Bucketing avoids skewed join keys.
RANGE_BUCKET_SIZE = 6400


def allocate_fifo(models: Models) -> DataFrame:
    """Allocate lessons to the oldest cycle first, for any number of overlapping cycles, without overdrawing.

    Each cycle covers a range of the student's cumulative purchased hours, oldest first. An offset
    tracks consumption: it skips expired hours, advances by each lesson's hours and is capped at the
    hours granted so far. A lesson is charged to the cycles that overlap its allocation range
    (``draw_start`` to ``draw_end``). Uncovered hours produce a row with a null ``payment_rk``.
    """
    lesson_buckets = project(
        _compute_allocation_ranges(models),
        "lesson_id",
        "student_id",
        "draw_start",
        "draw_end",
        "uncovered",
        # Uncovered hours get their own negative bucket, which matches no cycle.
        bucket=f"""explode(concat(
            IF(draw_end > draw_start, sequence(draw_start DIV {RANGE_BUCKET_SIZE}, (draw_end - 1) DIV {RANGE_BUCKET_SIZE}), array()),
            IF(uncovered > 0, array(IF(lesson_id < 0, lesson_id, ~lesson_id)), array())))""",
    )
    cycle_offsets = models.ranking.running(
        models.usable_cycles, line_end=USABLE_HUNDREDTHS_EXPR
    ).filter("hours_purchased > 0")
    cycle_buckets = project(
        add_columns(cycle_offsets, line_start=f"line_end - {USABLE_HUNDREDTHS_EXPR}"),
        "student_id AS payer_id",
        "payment_rk",
        "line_start",
        "line_end",
        line_bucket=f"explode(sequence(line_start DIV {RANGE_BUCKET_SIZE}, (line_end - 1) DIV {RANGE_BUCKET_SIZE}))",
    )
    overlap_start = "greatest(draw_start, line_start)"
    overlap_end = "least(draw_end, line_end)"
    overlap_starts_in_bucket = f"{overlap_start} < {overlap_end} AND {overlap_start} DIV {RANGE_BUCKET_SIZE} = bucket"
    join_condition = expr(
        f"student_id = payer_id AND bucket = line_bucket AND {overlap_starts_in_bucket}"
    )
    return project(
        lesson_buckets.join(cycle_buckets, join_condition, "left").filter(
            "payment_rk IS NOT NULL OR bucket < 0"
        ),
        "lesson_id",
        *CYCLE_KEY,
        hours_allocated=to_hours(
            f"IF(bucket < 0, uncovered, {overlap_end} - {overlap_start})"
        ),
        remaining_cycle_hours=to_hours(f"line_end - {overlap_end}"),
    )


def _compute_allocation_ranges(models: Models) -> DataFrame:
    """Return lessons with positive hours, with their start and end offsets into cumulative purchased hours.

    The offset is carried from one *phase* to the next, where a phase is an interval in which no cycle
    starts or expires. Within a phase, the offset advances with the student's cumulative demand.
    """
    lessons = project(
        models.lessons.filter(f"{HAS_STUDENT_AND_TIME} AND hours_booked > 0"),
        "lesson_id",
        "student_id",
        "booked_at",
        needed=to_hundredths("hours_booked"),
    )
    lesson_demand = with_open_cycles(
        lessons, "booked_at", "lesson_id", models.windows, demand="needed"
    )
    lesson_demand = materialize(
        project(
            lesson_demand,
            *lessons.columns,
            "demand",
            "granted",
            "lapsed",
            phase="first_rk + last_rk",
        )
    )
    phases = aggregate_by(
        lesson_demand,
        ["student_id", "phase"],
        change="sum(needed)",
        low="least(max(lapsed) + sum(needed), max(granted))",
        high="max(granted)",
        lapsed_before="max(lapsed)",
        demand_before="min(demand - needed)",
    )
    running_totals = add_clamped_running_total(
        phases,
        "student_id",
        "phase",
        last_position=2 * payment_rank_upper_bound(models.windows) + 1,
    )
    phase_offsets = project(
        running_totals,
        "student_id",
        "phase",
        lead="greatest(total_before, lapsed_before) - demand_before",
    )
    return add_columns(
        models.lesson_timeline.join(lesson_demand, phase_offsets, ["phase"]),
        draw_start="least(lead + demand - needed, granted)",
        draw_end="least(lead + demand, granted)",
        uncovered="needed - (draw_end - draw_start)",
    )


def compute_rollover_breakage(models: Models) -> DataFrame:
    """Compute each closed cycle's breakage if unused hours, capped at the plan size, roll over on renewal without a gap."""
    balance_changes = project(
        models.renewals.filter("is_cycle_closed"),
        *CYCLE_KEY,
        "hours_purchased",
        "actual_breakage",
        change=f"{USABLE_HUNDREDTHS_EXPR} - used",
        low="0L",
        high=f"IF(is_renewed, {USABLE_HUNDREDTHS_EXPR}, 0)",
    )
    rollover_balances = add_clamped_running_total(
        balance_changes,
        *CYCLE_KEY,
        last_position=payment_rank_upper_bound(models.windows),
    )
    return project(
        rollover_balances.filter("hours_purchased > 0"),
        *CYCLE_KEY,
        f"{to_hours('total_before')} AS carried_in",
        f"{to_hours('total_after')} AS carried_out",
        f"{to_hours('greatest(total_before + change, 0) - total_after')} AS rollover_breakage",
        "actual_breakage",
    )
