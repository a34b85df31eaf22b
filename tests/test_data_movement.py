"""Tests for sorts and shuffles in writes, updates and streaming jobs, which drive their cost on large tables."""

from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_same_rows
from tests.support.plans import (
    make_plan_session,
    plans_run,
    get_shuffle_keys,
    count_shuffled_rows,
)
from tests.support.tables import to_dataframe, deliver, student, values
from unspent.catalog import QUERIES
from unspent.models.graph import Models
from unspent.models.queries import YEAR_END_WITH_LONGER_CYCLES
from unspent.models.storage import LEDGER
from unspent.operators.membership import excluding, restricted
from unspent.operators.relational import create_small_dataframe
from unspent.operators.sizing import (
    HOT_ROWS_SETTING,
    PARTITIONS_SETTING,
    TASK_BYTES_SETTING,
    get_shuffle_partitions,
    small_tasks,
)
from unspent.params import DEFAULT_PARAMS
from unspent.quality.suite import MODEL_TESTS, check_model
from unspent.session import setting
from unspent.sources.table import Table
from unspent.streaming.breakage import BreakageAlerts, BreakageEstimates
from unspent.streaming.events import union_events
from unspent.streaming.lookups import MAX_PUSHDOWN_KEYS
from unspent.streaming.payments import CycleBalances

pytestmark = pytest.mark.side_by_side


def test_setting_is_restored_only_after_last_overlapping_context_exits(spark):
    session = make_plan_session(spark)
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    first_context = setting(session, conf_key, "5")
    first_context.__enter__()
    with setting(session, conf_key, "5"):
        first_context.__exit__(None, None, None)
        assert session.conf.get(conf_key) == "5"
    assert session.conf.get(conf_key) == "0"


@pytest.mark.parametrize("extremes", [[None, -(2**63)], [2**63 - 1]])
def test_large_integer_key_set_is_matched_exactly_without_shuffle(spark, extremes):
    session = make_plan_session(spark, small_bytes=2000)
    key_values = [*range(-999, 999, 3), 0, *extremes]
    ids = [*range(-1100, 1100), 3, None, -(2**63), 2**63 - 1]
    df = create_small_dataframe(session, enumerate(ids), "n int, id bigint")
    keys_df = create_small_dataframe(session, zip(key_values), "id bigint")
    for operator, keep_matches in ((restricted, True), (excluding, False)):
        result_df = operator(df, keys_df, "id")
        assert get_shuffle_keys(result_df) == []
        assert sorted(map(tuple, result_df.collect())) == [
            row for row in enumerate(ids) if (row[1] in key_values) == keep_matches
        ]


def test_replacing_many_students_does_not_shuffle_unaffected_rows(spark, tmp_path):
    session = make_plan_session(spark, small_bytes=2000)
    df = session.range(3000).selectExpr(
        "id AS student_id", "date_add(DATE '2026-01-01', int(id % 90)) AS day"
    )
    table = Table(session, tmp_path, by_month_of="day").replace(df)
    with plans_run(session) as plans:
        table.exchange(
            df.filter("student_id = 0"),
            [df.filter("student_id % 2 = 0").select("student_id")],
        )
    assert not any(
        "student_id" in keys for plan in plans for keys in get_shuffle_keys(plan)
    )
    assert_same_rows(
        session.sql(table.as_sql()), df.filter("student_id % 2 = 1 OR student_id = 0")
    )


def make_large_inputs(session):
    ids = range(MAX_PUSHDOWN_KEYS + 1)
    tables = {
        "raw_students": [student(n) for n in ids],
        "raw_payments": [(n, n, "2026-04-01", 8, 10) for n in ids],
        "raw_lessons": [(n, n, "2026-04-02", 1) for n in ids],
    }
    return {name: to_dataframe(session, name, rows) for name, rows in tables.items()}


def get_batch_shuffle_keys(job, input_df):
    batch = job.prepare(input_df)
    with plans_run(job.spark) as plans:
        job.absorb(batch, 0)
    return {keys for plan in plans for keys in get_shuffle_keys(plan)}


def test_balances_filter_history_without_extra_shuffle(spark, tmp_path):
    job = CycleBalances(make_plan_session(spark), tmp_path, DEFAULT_PARAMS)
    raw = make_large_inputs(job.spark)
    shuffle_keys = get_batch_shuffle_keys(
        job, union_events(raw["raw_lessons"], raw["raw_payments"])
    )
    assert "student_id" in shuffle_keys and not any(
        "isnull" in keys for keys in shuffle_keys
    )
    assert values(job.result(), "remaining_hours") == [(7,)] * (MAX_PUSHDOWN_KEYS + 1)


def test_alerts_shuffle_large_batch_only_by_student(spark, tmp_path):
    raw = make_large_inputs(session := make_plan_session(spark))
    job = BreakageAlerts(session, tmp_path, Models(raw))
    assert get_batch_shuffle_keys(job, raw["raw_lessons"]) == {"student_id"}
    assert values(job.result(), "day(alert_date)", "hours_used") == [(15, 1)] * (
        MAX_PUSHDOWN_KEYS + 1
    )


def test_estimates_shuffle_stored_usage_only_by_student(spark, tmp_path):
    raw = make_large_inputs(session := make_plan_session(spark, small_bytes=2000))
    job = BreakageEstimates(session, tmp_path, Models(raw))
    shuffle_keys = get_batch_shuffle_keys(job, raw["raw_lessons"])
    assert {keys for keys in shuffle_keys if "student_id" in keys} == {"student_id"}
    assert values(job.result(), "cumulative_hours_used") == [(1,)] * (
        MAX_PUSHDOWN_KEYS + 1
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("stream_lesson_cycle_matches", [(1,)] * (MAX_PUSHDOWN_KEYS + 2)),
        ("stream_daily_bookings", [(MAX_PUSHDOWN_KEYS + 2,)]),
    ],
)
def test_deduplicates_within_and_across_batches_without_state_store(
    spark, tmp_path, name, expected
):
    lessons = [(n, 1, "2026-04-02", 1) for n in [None, *range(MAX_PUSHDOWN_KEYS + 1)]]
    deliver(tmp_path, raw_students=[student(1)])
    for batch in (lessons[:100] * 2, lessons, lessons[:5]):
        data_dir = deliver(
            tmp_path, raw_lessons=batch, raw_payments=[(1, 1, "2026-04-01", 8, 10)]
        )
    assert (
        values(
            QUERIES[name](spark, data_dir, output=str(tmp_path / "job")), "hours_booked"
        )
        == expected
    )
    assert not (tmp_path / "job" / "checkpoint" / "state").exists()


def test_ledger_occurrence_checks_only_consider_repeated_lessons(spark):
    charges = [
        (1, 1),
        (2, 1),
        (2, 2),
        (3, 1),
        (3, 1),
        (4, 1),
        (4, 2),
        (4, 3),
        (None, 1),
        (None, 1),
    ]
    ledger = create_small_dataframe(
        spark, charges, "lesson_id bigint, payment_rk bigint"
    )
    ledger = ledger.selectExpr("*", "1L AS student_id", "0 AS remaining_cycle_hours")
    assert MODEL_TESTS[LEDGER].suspects(ledger).count() == len(charges) - 1
    failures = {
        outcome.test_name: outcome.failures
        for outcome in check_model(LEDGER, ledger, ledger).outcomes
    }
    assert (failures["unique_combination"], failures["max_occurrences"]) == (2, 1)


@pytest.mark.parametrize("key", [("code",), ("code", "label")])
def test_sparse_keys_are_matched_exactly_and_few_unmatched_rows_are_shuffled(
    spark, key
):
    session = make_plan_session(spark, small_bytes=2000)
    columns = (
        "id",
        "IF(id < 3, NULL, xxhash64(id)) AS code",
        "IF(id % 2 = 0, NULL, string(id)) AS label",
    )
    df = session.range(10_000).selectExpr(*columns)
    keys_df = session.range(0, 10_000, 20).selectExpr(*columns).select(*key)
    key_values = set(map(tuple, keys_df.collect()))
    for operator, keep_matches in ((restricted, True), (excluding, False)):
        result_df = operator(df.union(df), keys_df, *key)
        expected = [
            row.id
            for row in df.collect()
            if (tuple(row[name] for name in key) in key_values) == keep_matches
        ]
        assert sorted(row.id for row in result_df.collect()) == sorted(expected * 2)
        assert 0 < count_shuffled_rows(result_df) < 3000


@pytest.mark.alone
def test_ids_and_timestamps_are_written_without_dictionary_encoding(spark, tmp_path):
    # Parquet dictionary settings are shared within a process, so a concurrent write would override them.
    columns = (
        "id DIV 50 AS student_id",
        "timestamp_ntz '2026-01-01 08:00:00' AS valid_from",
        "id % 3 AS plan",
    )
    Table(spark, tmp_path, by_month_of="valid_from").replace(
        spark.range(1000, numPartitions=1).selectExpr(*columns)
    )
    (parquet_file,) = tmp_path.rglob("*.parquet")
    row_group = pq.read_metadata(parquet_file).row_group(0)
    assert [row_group.column(n).has_dictionary_page for n in range(3)] == [
        False,
        False,
        True,
    ]


def make_single_partition_session(spark, task_bytes):
    session = make_plan_session(spark)
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    session.conf.set(TASK_BYTES_SETTING, str(task_bytes))
    return session


def test_nested_small_tasks_keeps_larger_partition_count_and_restores_config(spark):
    session = make_single_partition_session(spark, task_bytes=1600)
    with small_tasks(session.range(5000)), small_tasks(session.range(500)):
        assert (
            session.conf.get(PARTITIONS_SETTING),
            get_shuffle_partitions(session),
        ) == ("50", 1)
    assert session.conf.get(PARTITIONS_SETTING) is None


def test_rebuild_splits_skewed_account_even_with_one_shuffle_partition(spark, tmp_path):
    session = make_single_partition_session(spark, task_bytes=8000)
    session.conf.set(HOT_ROWS_SETTING, "100")
    payments = [(n, n, "2025-11-01", 5000, 10) for n in (0, 1)]
    lessons = [(n, n % 2, f"2025-11-{n % 29 + 1:02d}", 1) for n in range(8000)]
    data_dir = deliver(
        tmp_path,
        raw_students=map(student, (0, 1)),
        raw_payments=payments,
        raw_lessons=lessons,
    )
    models = Models.read(session, data_dir, YEAR_END_WITH_LONGER_CYCLES)
    partition_ids = models.lesson_timeline.spread(models.lessons).selectExpr(
        "spark_partition_id() AS task"
    )
    assert max(values(partition_ids.groupBy("task").count(), "count")) < (2000,)
    expected_df = Models.read(spark, data_dir, YEAR_END_WITH_LONGER_CYCLES).mart
    assert_same_rows(QUERIES["rebuild_with_parameters"](session, data_dir), expected_df)
