"""Tests for the physical plan properties that the library relies on to scale."""

import re
from datetime import date

import pytest

from tests.support.awkward import BULK_BOOKER, FREQUENT_PAYER
from unspent.catalog import QUERIES
from unspent.models.graph import Models
from unspent.params import Params

pytestmark = pytest.mark.side_by_side


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def unbroadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


def test_mart_shuffles_only_raw_rows_and_only_by_student(unbroadcast, awkward_dir):
    plan = get_executed_plan(Models.read(unbroadcast, awkward_dir).mart)
    assert (
        re.findall(r"Exchange hashpartitioning\((\w+)#\w+, \d+\)", plan)
        == ["student_id"] * 4
    )
    assert plan.count(" Exchange ") == 4
    assert plan.count("raw_lessons.parquet") == 1
    assert plan.index("Generate explode(sequence(first_day") < plan.index(" Exchange ")


def test_snapshot_does_not_explode_cycles_into_days(unbroadcast, awkward_dir):
    plan = get_executed_plan(QUERIES["overview_kpis"](unbroadcast, awkward_dir))
    assert "sequence(" not in plan
    assert "persona" not in plan


def test_available_months_does_not_scan_lessons(unbroadcast, awkward_dir):
    assert "raw_lessons" not in get_executed_plan(
        QUERIES["available_months"](unbroadcast, awkward_dir)
    )


@pytest.mark.parametrize(
    "name",
    [
        "lesson_cycle_matches",
        "fifo_allocation_any_overlap",
        "saved_view_cohorts",
        "student_status_daily",
        "pace_switch_backtest",
    ],
)
def test_plan_has_no_cartesian_products_nested_loop_joins_or_python_udfs(
    unbroadcast, awkward_dir, name
):
    plan = get_executed_plan(QUERIES[name](unbroadcast, awkward_dir))
    assert not re.search("CartesianProduct|NestedLoop|EvalPython|InPandas", plan)


def test_hot_keys_are_detected(slicing_spark, awkward_dir):
    models = Models.read(slicing_spark, awkward_dir)
    assert models.lesson_timeline.hot_keys == (BULK_BOOKER,)
    assert models.ranking.hot_keys == (FREQUENT_PAYER,)


def test_hot_key_adds_only_one_raw_lessons_scan(slicing_spark, awkward_dir):
    plan = get_executed_plan(Models.read(slicing_spark, awkward_dir).ledger)
    assert len(re.findall(r"FileScan parquet \[[^]]*lesson_id", plan)) == 2


def test_aggregate_count_is_independent_of_cycle_length(unbroadcast, awkward_dir):
    short, long = (
        Models.read(unbroadcast, awkward_dir, Params(cycle_days=days)).cycle_usage
        for days in (28, 365)
    )
    assert get_executed_plan(short).count("sum(") == get_executed_plan(long).count(
        "sum("
    )


def test_filtered_snapshot_semi_joins_lessons_before_shuffle(unbroadcast, awkward_dir):
    plan_above_scan = get_executed_plan(
        QUERIES["filtered_snapshot"](unbroadcast, awkward_dir)
    ).partition("raw_lessons")[0]
    assert "LeftSemi" in plan_above_scan.rpartition("Exchange hashpartitioning")[2]
