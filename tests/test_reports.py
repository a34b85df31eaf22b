"""Tests for approximate reports, checked against brute-force results, and for dashboard filters."""

from collections import defaultdict
from datetime import date, timedelta

import pytest
from tests.support.tables import values
from unspent.catalog import QUERIES
from unspent.functions.columns import project
from unspent.models.graph import Models
from unspent.operators.relational import materialize
from unspent.params import DEFAULT_PARAMS
from unspent.reports import activity
from unspent.reports.dashboard import Dashboard
from unspent.reports.selection import Selection

pytestmark = pytest.mark.side_by_side


def test_active_student_estimate_is_exact_at_low_cardinality(
    spark, awkward, awkward_dir
):
    active_by_day = defaultdict(set)
    for _, student_id, booked_at, _ in awkward["raw_lessons"]:
        for day_offset in range(28) if student_id is not None and booked_at else ():
            active_by_day[booked_at.date() + timedelta(day_offset)].add(student_id)
    days = sorted(
        day
        for day in active_by_day
        if DEFAULT_PARAMS.calendar_start <= day <= DEFAULT_PARAMS.as_of
    )
    expected = [(day, len(active_by_day[day])) for day in days]
    assert values(QUERIES["approx_active_students"](spark, awkward_dir)) == expected


def test_active_student_estimate_is_accurate_at_high_cardinality_and_ignores_duplicates(
    spark,
):
    booked_at = (
        "TIMESTAMP_NTZ '2026-04-16 10:00:00' + make_dt_interval(CAST(id % 2 AS INT))"
    )
    lessons = project(spark.range(200_000), student_id="id", booked_at=booked_at)
    baseline = values(activity.estimate_active_students(lessons, DEFAULT_PARAMS, 28))
    assert [estimate for _, estimate in baseline] == pytest.approx(
        [100_000, 200_000], rel=0.03
    )
    assert (
        values(
            activity.estimate_active_students(
                lessons.union(lessons).repartition(5), DEFAULT_PARAMS, 28
            )
        )
        == baseline
    )


@pytest.fixture(scope="module")
def dashboard(spark, awkward_dir):
    return Dashboard(materialize(Models.read(spark, awkward_dir).mart))


def test_filters_do_not_change_current_month(dashboard):
    filters = Selection(month=date(2025, 10, 1), plan_sizes=[4])
    assert values(dashboard.overview_benchmarks(filters), "open_estimate_usd") == [
        (None,)
    ]
    trend = dashboard.monthly_breakage_trend(filters)
    assert values(trend.filter("is_current_month"), "breakage_month") == [
        (date(2026, 4, 1),)
    ]
    october = trend.filter("breakage_month = DATE '2025-10-01'").first()
    assert october.total_breakage_usd == pytest.approx(
        dashboard.overview_kpis(filters).first().total_breakage_usd
    )
