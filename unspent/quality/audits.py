"""Audits of the raw data, and of the rows and hours that the models silently drop."""

from pyspark.sql import DataFrame

from unspent.functions.columns import project, aggregate_by, total
from unspent.functions.dates import date_literal, date_of
from unspent.functions.hours import to_hours
from unspent.models.cycles import filter_usable_cycles, with_open_cycles
from unspent.models.graph import Models
from unspent.models.ledger import (
    HAS_STUDENT_AND_TIME,
    LESSON_COLUMNS,
    MAX_CYCLES_PER_LESSON,
)
from unspent.models.usage import CYCLE_KEY, DAY_OF_CHARGE, counts_as_usage
from unspent.operators import checks
from unspent.operators.relational import union_all
from unspent.params import Params
from unspent.sources.raw import Tables
from unspent.sources.schemas import COLUMNS, RAW_TABLES, get_id_column

SECONDS_PER_DAY = 86_400
_EVENT_TIME_COLUMNS = {"raw_payments": "payment_ts", "raw_lessons": "booking_ts"}


def find_duplicate_ids(raw: Tables) -> DataFrame:
    """Return the duplicate IDs in each raw table."""
    return union_all(
        project(
            checks.find_duplicates(raw[table], [get_id_column(table)]),
            table_name=f"'{table}'",
            key_value=get_id_column(table),
            n_occurrences="n_occurrences",
        )
        for table in RAW_TABLES
    )


def find_missing_values(raw: Tables) -> DataFrame:
    """Return the table, record ID and column of each null value in the raw data."""
    return union_all(
        project(
            checks.find_nulls(raw[table], list(COLUMNS[table])),
            table_name=f"'{table}'",
            key_value=get_id_column(table),
            column_name="column_name",
        )
        for table in RAW_TABLES
    ).distinct()


def find_simultaneous_events(raw: Tables) -> DataFrame:
    """Return groups of payments or lessons that share a student and timestamp but have different IDs."""

    def find_in_table(table: str, ts_col: str) -> DataFrame:
        events = (
            project(
                raw[table], "student_id", event_ts=ts_col, event_id=get_id_column(table)
            )
            .dropna()
            .distinct()
        )
        groups = checks.find_duplicates(
            events,
            ["student_id", "event_ts"],
            first_id="min(event_id)",
            last_id="max(event_id)",
        )
        table_expr = f"'{table}' AS table_name"
        return project(
            groups,
            table_expr,
            "student_id",
            "event_ts",
            "n_occurrences AS n_ids",
            "first_id",
            "last_id",
        )

    return union_all(
        find_in_table(table, ts_col) for table, ts_col in _EVENT_TIME_COLUMNS.items()
    )


def find_lessons_over_cycle_limit(
    counted_lessons: DataFrame, max_cycles: int
) -> DataFrame:
    """Return the lessons that fall in more than ``max_cycles`` cycles."""
    return project(
        counted_lessons.filter(f"n_cycles > {max_cycles:d}"),
        "lesson_id",
        "student_id",
        n_occurrences="n_cycles",
        first_payment_rk="first_rk",
        last_payment_rk="last_rk",
    )


def find_uncharged_lessons(counted_lessons: DataFrame) -> DataFrame:
    """Return the lessons missing from the ledger, with the ``reason`` each was excluded."""
    reason_expr = f"""
        CASE WHEN NOT ({HAS_STUDENT_AND_TIME}) THEN 'missing_key'
             WHEN n_cycles = 0 THEN 'no_cycle'
             WHEN n_cycles > {MAX_CYCLES_PER_LESSON} THEN 'too_many_cycles'
             WHEN n_cycles > 1 AND coalesce(hours_booked, 0) <= 0 THEN 'no_hours' END
    """
    return project(
        counted_lessons, *LESSON_COLUMNS, "n_cycles", reason=reason_expr
    ).filter("reason IS NOT NULL")


def find_usage_mismatches(charges: DataFrame, params: Params) -> DataFrame:
    """Return the cycles whose ledger hours do not reconcile with their reported daily usage."""
    cycle_totals = aggregate_by(
        charges,
        CYCLE_KEY,
        in_ledger="sum(charged)",
        on_days=total(f"IF({counts_as_usage(params)}, charged, 0)"),
        on_last_date=total(f"IF({DAY_OF_CHARGE} > {params.cycle_days}, charged, 0)"),
    )
    return project(
        cycle_totals.filter("in_ledger <> on_days"),
        *CYCLE_KEY,
        ledger_hours=to_hours("in_ledger"),
        daily_hours=to_hours("on_days"),
        dropped_hours=to_hours("in_ledger - on_days"),
        last_date_hours=to_hours("on_last_date"),
        other_hours=to_hours("in_ledger - on_days - on_last_date"),
    )


def find_cycles_outside_calendar(cycles: DataFrame, params: Params) -> DataFrame:
    """Return the cycles with days up to the as-of date that are missing from the calendar, and so from the mart."""
    start = date_literal(params.calendar_start)
    end = date_literal(params.calendar_end)
    coverage = project(
        filter_usable_cycles(cycles),
        "payment_id",
        *CYCLE_KEY,
        cycle_start_date=date_of("valid_from"),
        latest_date=f"least({date_of('valid_to')} - 1, {date_literal(params.as_of)})",
        n_days="greatest(datediff(latest_date, cycle_start_date) + 1, 0)",
        n_covered=f"greatest(datediff(least(latest_date, {end}), greatest(cycle_start_date, {start})) + 1, 0)",
        n_missing_days="n_days - n_covered",
    )
    return coverage.filter("n_missing_days > 0").drop("latest_date", "n_covered")


def find_off_schedule_payments(models: Models) -> DataFrame:
    """Return the payments not made exactly at the previous cycle's expiry, with the open cycle count at payment time."""
    payments = project(
        filter_usable_cycles(models.windows), "payment_id", "student_id", "valid_from"
    )
    with_cycle_counts = with_open_cycles(
        payments, "valid_from", "payment_id", models.windows
    )
    over_clause = f"OVER ({models.ranking.window()})"
    gaps = models.ranking.neighbours(
        models.payment_timeline.number(with_cycle_counts, "payment_rk"),
        reach=1,
        previous_payment_id=f"lag(payment_id) {over_clause}",
        gap_seconds=f"CAST(valid_from - lag(valid_from) {over_clause} AS DECIMAL(20, 6))",
    )
    cycle_seconds = models.params.cycle_days * SECONDS_PER_DAY
    return project(
        gaps.filter(f"gap_seconds <> {cycle_seconds}"),
        "payment_id",
        "student_id",
        "previous_payment_id",
        gap_days=f"CAST(gap_seconds AS DOUBLE) / {SECONDS_PER_DAY}",
        kind=f"IF(gap_seconds = 0, 'same_instant', IF(gap_seconds < {cycle_seconds}, 'early', 'late'))",
        n_valid_cycles="n_cycles",
    )
