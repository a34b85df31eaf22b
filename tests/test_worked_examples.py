"""Report tests on small inputs, with expected values calculated by hand so they are independent of our own SQL."""

from datetime import date, datetime, timedelta

import pytest

from tests.support.tables import student, values, write_tables
from unspent.catalog import QUERIES

pytestmark = pytest.mark.side_by_side


def run_report(
    spark, folder, query_name, payments, lessons=(), students=(student(1),), views=()
):
    tables = {
        "raw_students": students,
        "raw_payments": payments,
        "raw_lessons": lessons,
        "dashboard_views": views,
    }
    return QUERIES[query_name](spark, write_tables(folder, tables))


def make_recurring_payments(student_id, start_date, n_payments):
    """Return payments for 8 hours at $10 per hour, exactly one cycle apart."""
    start = datetime.fromisoformat(start_date)
    return [
        (100 * student_id + n, student_id, start + timedelta(28 * n), 8, 10)
        for n in range(n_payments)
    ]


def make_cycle_lessons(payments, lesson_hours):
    """Return one lesson of the given duration at the start of each cycle."""
    return [
        (*payment[:3], hours)
        for payment, hours in zip(payments, lesson_hours, strict=True)
    ]


def test_deferred_revenue_rolls_forward_to_open_cycle_balance(spark, tmp_path):
    payments = [(1, 1, "2026-01-20", 8, 10), (2, 1, "2026-04-01", 4, 20)]
    lessons = [
        (1, 1, "2026-01-25", 2),
        (2, 1, "2026-02-05", 1),
        (3, 1, "2026-04-02", 1),
    ]
    assert values(
        run_report(spark, tmp_path, "deferred_revenue_rollforward", payments, lessons)
    ) == [
        (date(2026, 1, 1), 0, 80, 20, 0, 60),
        (date(2026, 2, 1), 60, 0, 10, 50, 0),
        (date(2026, 4, 1), 0, 80, 20, 0, 60),
    ]


def test_survival_right_censors_active_subscriptions(spark, tmp_path):
    churned_payments = [
        payment
        for n in (1, 2, 3)
        for payment in make_recurring_payments(n, "2025-06-01", n)
    ]
    payments = [*churned_payments, *make_recurring_payments(4, "2026-03-10", 2)]
    students = map(student, (1, 2, 3, 4))
    df = run_report(
        spark, tmp_path, "subscription_survival", payments, students=students
    )
    survival = values(df, "payment_no", "n_at_risk", "n_ended", "round(survival, 9)")
    assert survival == [(1, 4, 1, 0.75), (2, 2, 1, 0.375), (3, 1, 1, 0)]


def test_rollover_is_capped_at_plan_size_and_forfeited_on_renewal_gap(spark, tmp_path):
    payments = [
        *make_recurring_payments(1, "2025-06-01", 3),
        (9, 1, "2026-01-01", 8, 10),
    ]
    df = run_report(
        spark,
        tmp_path,
        "hours_rollover",
        payments,
        make_cycle_lessons(payments, [3, 1, 10, 8]),
    )
    rollovers = values(
        df,
        "payment_rk",
        "carried_in",
        "carried_out",
        "rollover_breakage",
        "actual_breakage",
    )
    assert rollovers == [
        (1, 0, 5, 0, 5),
        (2, 5, 8, 4, 7),
        (3, 8, 0, 6, 0),
        (4, 0, 0, 0, 0),
    ]


def test_error_bands_use_p10_and_p90_of_historic_errors(spark, tmp_path):
    # No cycle has usage by day 2, so each predicts 10 hours of breakage. The closed cycles later used 0 to 9 hours.
    payments = [
        *((n, n, "2026-01-01", 10, 10) for n in range(10)),
        (10, 10, "2026-04-16", 10, 10),
    ]
    lessons = [(n, n, "2026-01-20", n) for n in range(10)]
    df = run_report(
        spark,
        tmp_path,
        "forecast_error_bands",
        payments,
        lessons,
        map(student, range(11)),
    )
    assert values(df) == [pytest.approx((10, 1, 2, 10, 1, 9, 10))]


def test_daily_student_status_is_evaluated_at_start_of_day(spark, tmp_path):
    df = run_report(
        spark, tmp_path, "student_status_daily", [(1, 1, "2026-01-01 08:00", 8, 10)]
    )
    counts_by_day = {
        str(day): counts
        for day, *counts in values(
            df, "date_day", "n_inactive", "n_active", "n_expired"
        )
    }
    days = (
        "2024-12-31",
        "2025-01-01",
        "2026-01-01",
        "2026-01-02",
        "2026-01-29",
        "2026-01-30",
    )
    assert [counts_by_day[day] for day in days] == [
        [0, 0, 0],
        [1, 0, 0],
        [1, 0, 0],
        [0, 1, 0],
        [0, 1, 0],
        [0, 0, 1],
    ]


def test_six_cycle_moving_average_starts_at_seventh_cycle(spark, tmp_path):
    payments = make_recurring_payments(1, "2025-06-01", 8)
    df = run_report(
        spark,
        tmp_path,
        "trailing_breakage",
        payments,
        make_cycle_lessons(payments, [7, 6, 5, 4, 3, 2, 1, 0]),
    )
    averages = values(
        df,
        "payment_rk",
        "avg_actual_breakage_last_6_cycles",
        "avg_actual_breakage_usd_last_6_cycles",
    )
    assert averages[5:] == [(6, None, None), (7, 3.5, 35), (8, 4.5, 45)]


def test_breakage_bridge_attributes_change_to_factors_sequentially(spark, tmp_path):
    payments = [
        (1, 1, "2026-01-01", 4, 10),
        *((n, n, "2026-01-20", 8, 20) for n in (2, 3)),
        (4, 1, "2026-03-10", 4, 5),
    ]
    lessons = make_cycle_lessons(payments, [2, 6, 6, 4])
    students = map(student, (1, 2, 3))
    assert values(
        run_report(
            spark, tmp_path, "breakage_change_bridge", payments, lessons, students
        )
    ) == [
        (date(2026, 1, 1), 20, None, None, None, None, None),
        (date(2026, 2, 1), 80, 60, 20, 40, 80, -80),
        (date(2026, 4, 1), 0, None, None, None, None, None),
    ]


def run_filtered_report(spark, folder, query_name):
    """Run a report for three April saved views: unfiltered (1), Spain only (2) and no matching students (3).

    The ES student has breakage of $20 in March and $40 in April, with another $80 predicted. The DE
    student has breakage of $70 in April and a January cycle with a null price.
    """
    payments = [
        *make_recurring_payments(1, "2026-02-04", 3),
        (1, 2, "2026-01-01", 8, None),
        (2, 2, "2026-03-10", 8, 10),
    ]
    views = [
        (n, "2026-04-01", None, countries, [], [], [])
        for n, countries in enumerate(([], ["ES"], ["XX"]), 1)
    ]
    lessons = make_cycle_lessons(payments, [6, 4, 0, 0, 1])
    students = [student(1), student(2, "DE")]
    return run_report(spark, folder, query_name, payments, lessons, students, views)


def test_saved_view_total_is_null_for_month_without_prices(spark, tmp_path):
    trends = run_filtered_report(spark, tmp_path, "saved_view_trends")
    totals = values(trends, "view_id", "month(breakage_month)", "total_breakage_usd")
    assert totals == [(1, 1, None), (1, 3, 20), (1, 4, 190), (2, 3, 20), (2, 4, 120)]
    unfiltered = QUERIES["monthly_breakage_trend"](spark, str(tmp_path))
    assert values(unfiltered, "month(breakage_month)", "total_breakage_usd") == [
        (1, None),
        (3, 20),
        (4, 190),
    ]


def test_saved_view_ranks_only_segments_matching_its_filters(spark, tmp_path):
    countries = (
        run_filtered_report(spark, tmp_path, "saved_view_segments")
        .filter("dimension = 'country_code'")
        .drop("dimension")
    )
    assert values(countries) == [
        (1, "DE", 1, 70, 0.875, 1),
        (1, "ES", 1, 40, 0.5, 2),
        (2, "ES", 1, 40, 0.5, 1),
    ]


def test_saved_view_benchmarks_include_cycles_from_other_months(spark, tmp_path):
    assert values(run_filtered_report(spark, tmp_path, "saved_view_benchmarks")) == [
        (1, 80, 30, None, None),
        (2, 80, 30, None, None),
        (3, None, None, None, None),
    ]
