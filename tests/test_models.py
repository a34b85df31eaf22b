"""Model tests with hand-calculated expected values. Each scenario has its own student; the as-of date is 2026-04-17."""

from datetime import date, datetime
from itertools import count

import pytest
from tests.support.tables import build_models, student, values
from unspent.models.calendar import build_calendar
from unspent.params import DEFAULT_PARAMS, Params
from unspent.quality import audits

PLAIN, TOPS_UP, STACKS, LAST_MORNING, ENDS_AT_MIDNIGHT, ENDS_LATER = range(1, 7)
NEWCOMER, GOES_QUIET, REGULAR, NEVER_PAYS, TWICE = range(7, 12)
UNKNOWN_STUDENT = 99

PAYMENTS = [
    (1, PLAIN, "2026-01-01 08:00", 8, 10),
    (2, TOPS_UP, "2026-01-01 10:00", 4, 10),
    (3, TOPS_UP, "2026-01-20 10:00", 8, 12),
    (4, STACKS, "2026-01-01", 4, 10),
    (5, STACKS, "2026-01-10", 4, 10),
    (6, STACKS, "2026-01-20", 4, 10),
    (7, LAST_MORNING, "2026-01-01 08:00", 10, 10),
    (8, ENDS_AT_MIDNIGHT, "2026-03-20 00:00", 4, 10),
    (9, ENDS_LATER, "2026-03-20 08:00", 4, 10),
    (10, NEWCOMER, "2026-04-01", 10, 10),
    (11, GOES_QUIET, "2026-02-01", 28, 10),
    (12, GOES_QUIET, "2026-03-01", 10, 10),
    (13, REGULAR, "2025-11-01", 2, 10),
    (14, REGULAR, "2025-11-29", 4, 10),
    (15, REGULAR, "2025-12-27", 6, 20),
    (16, REGULAR, "2026-01-24", 8, 10),
    (18, TWICE, "2026-01-01", 4, 10),
    (17, TWICE, "2026-01-01", 4, 10),
    (17, TWICE, "2026-01-01", 4, 10),
    (19, UNKNOWN_STUDENT, "2026-01-01", 4, 10),
]
BOOKINGS = {
    PLAIN: [("2026-01-03", 2), ("2026-01-10", 2), ("2026-01-17", 2)],
    TOPS_UP: [
        ("2026-01-05", 1.5),
        ("2026-01-08", 1.5),
        ("2026-01-21", 0.5),
        ("2026-01-22", 1),
        ("2026-01-23", 1),
    ],
    STACKS: [("2025-12-31", 1), ("2026-01-22", 1)],
    LAST_MORNING: [
        ("2026-01-28 09:00", 1),
        ("2026-01-29 07:00", 2),
        ("2026-01-29 08:00", 1),
    ],
    NEWCOMER: [("2026-04-01 12:00", 1)],
    GOES_QUIET: [("2026-02-10", 14)],
}


@pytest.fixture(scope="module")
def models(spark):
    ids = count(1)
    lessons = [
        (next(ids), student_id, *booking)
        for student_id, bookings in BOOKINGS.items()
        for booking in bookings
    ]
    return build_models(
        spark,
        PAYMENTS,
        lessons + lessons[:5],
        [student(i) for i in range(PLAIN, TWICE + 1)],
    )


@pytest.fixture(scope="module")
def days_of(models):
    rows = sorted(models.mart.collect(), key=lambda row: row.date_day)
    return lambda student_id, rank=1: [
        row for row in rows if (row.student_id, row.payment_rk) == (student_id, rank)
    ]


def test_closed_cycle_earns_breakage_and_commission(days_of):
    days = days_of(PLAIN)
    assert [day.days_elapsed_in_cycle for day in days] == list(range(1, 29))
    assert {
        (
            day.actual_breakage_usd,
            day.actual_commission_usd,
            day.actual_total_revenue_usd,
        )
        for day in days
    } == {(20, 12, 32)}
    assert days[-1].predicted_breakage == pytest.approx(2)


def test_overlapping_cycles_use_fifo_allocation(models, days_of):
    ledger = models.ledger.filter(f"student_id = {TOPS_UP}")
    assert values(
        ledger,
        "day(booked_at)",
        "payment_rk",
        "hours_allocated",
        "remaining_cycle_hours",
    ) == [
        (5, 1, 1.5, 2.5),
        (8, 1, 1.5, 1),
        (21, 1, 0.5, 0.5),
        (22, 1, 0.5, 0),
        (22, 2, 0.5, 7.5),
        (23, 2, 1, 6.5),
    ]
    assert [days_of(TOPS_UP, rank)[0].actual_breakage_usd for rank in (1, 2)] == [0, 78]


def test_lessons_matching_zero_or_three_cycles_are_reported_as_uncharged(models):
    assert values(
        audits.find_uncharged_lessons(models.counted_lessons),
        "student_id",
        "n_cycles",
        "reason",
    ) == [
        (STACKS, 0, "no_cycle"),
        (STACKS, 3, "too_many_cycles"),
        (LAST_MORNING, 0, "no_cycle"),
    ]


def test_lesson_on_cycle_end_date_is_charged_but_excluded_from_usage(models, days_of):
    last = days_of(LAST_MORNING)[-1]
    assert (last.date_day, last.cumulative_hours_used, last.actual_breakage) == (
        date(2026, 1, 28),
        1,
        9,
    )
    mismatches = audits.find_usage_mismatches(models.charges, DEFAULT_PARAMS)
    assert values(mismatches, "student_id", "ledger_hours", "last_date_hours") == [
        (LAST_MORNING, 3, 2)
    ]


def test_cycle_is_closed_only_if_it_ends_by_start_of_as_of_date(days_of):
    closed_days = days_of(ENDS_AT_MIDNIGHT)
    open_days = days_of(ENDS_LATER)
    assert (
        len(closed_days),
        closed_days[0].is_cycle_closed,
        closed_days[0].actual_breakage,
    ) == (28, True, 4)
    assert (
        len(open_days),
        open_days[0].is_cycle_closed,
        open_days[0].actual_breakage,
    ) == (28, False, None)


def test_student_status(models):
    statuses = {
        row.student_id: (row.student_status, row.latest_cycle_end_date)
        for row in models.students.collect()
    }
    assert statuses[ENDS_AT_MIDNIGHT] == ("Active", datetime(2026, 4, 17))
    assert statuses[PLAIN] == ("Expired", datetime(2026, 1, 29, 8))
    assert statuses[NEVER_PAYS] == ("Inactive", None)


def test_first_cycle_prediction_falls_back_to_current_pace(days_of):
    days = days_of(NEWCOMER)
    assert len(days) == 17
    assert [
        days[day - 1].predicted_breakage for day in (1, 14, 15, 17)
    ] == pytest.approx([0, 8, 8.133333, 8.352941])
    assert [day.prediction_source for day in days[13:15]] == [
        "historic_cycle_average",
        "current_cycle_pace",
    ]


def test_prediction_uses_historic_average_before_day_15(days_of):
    days = days_of(GOES_QUIET, 2)
    assert (
        days[0].historic_avg_hours_per_day,
        days[0].n_historic_completed_cycles,
    ) == (0.5, 1)
    assert [day.predicted_breakage for day in days] == [0] * 14 + [10] * 14


def test_trailing_averages_use_per_cycle_price_and_require_full_window(days_of):
    assert tuple(days_of(REGULAR, 3)[0])[-6:] == (4, 40, None, None, None, None)
    assert tuple(days_of(REGULAR, 4)[0])[-6:] == (6, 120, 4, 60, None, None)


def test_payments_are_deduplicated_and_timestamp_ties_rank_by_id(models):
    assert values(
        models.cycles.filter(f"student_id = {TWICE}"), "payment_id", "payment_rk"
    ) == [(17, 1), (18, 2)]


def test_unknown_student_has_a_cycle_but_no_mart_rows(models, days_of):
    assert models.cycles.filter(f"student_id = {UNKNOWN_STUDENT}").count() == 1
    assert days_of(UNKNOWN_STUDENT) == []


@pytest.mark.parametrize(
    "nonsense",
    [
        {"cycle_days": 0},
        {"commission_rate": 20},
        {"calendar_end": date(2023, 1, 1)},
        {"calendar_end": date.max},
    ],
)
def test_invalid_params_are_rejected(nonsense):
    with pytest.raises(ValueError):
        Params(**nonsense)


def test_params_serialization_round_trip():
    params = Params(as_of=date(2025, 12, 31), cycle_days=30, commission_rate=0.125)
    assert Params.from_text(params.as_text()) == params
