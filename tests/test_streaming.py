"""Tests that streaming jobs match batch results despite out-of-order data, late duplicates, crashes and restarts."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from tests.support.faults import stop_after_next_write, stop_before_next_write
from tests.support.tables import to_arrow_table, deliver, build_models, values
from unspent.operators.relational import materialize
from unspent.params import DEFAULT_PARAMS, Params
from unspent.streaming.arrivals import read_parquet_stream
from unspent.streaming.bookings import CorrectedUsage, DailyBookings, LessonIngest
from unspent.streaming.breakage import BreakageAlerts, BreakageEstimates
from unspent.streaming.events import union_events
from unspent.streaming.job import STATE_STORE_SETTINGS
from unspent.streaming.lookups import MAX_PUSHDOWN_KEYS, BatchKeys, UpsertTable
from unspent.streaming.payments import CycleBalances, CycleMatches, StudentStatus

pytestmark = pytest.mark.side_by_side

LESSONS = ["raw_lessons"]
BOTH = ["raw_lessons", "raw_payments"]

# Query name -> (job class, factory for extra arguments, input feeds, table to inject a fault into, fault injector).
JOBS = {
    "stream_breakage_estimates": (
        BreakageEstimates,
        lambda models: [models],
        LESSONS,
        "usage",
        stop_after_next_write,
    ),
    "stream_breakage_alerts": (
        BreakageAlerts,
        lambda models: [models],
        LESSONS,
        "alerts",
        stop_after_next_write,
    ),
    "stream_cycle_balances": (
        CycleBalances,
        lambda _: [DEFAULT_PARAMS],
        BOTH,
        "log",
        stop_after_next_write,
    ),
    "stream_lesson_cycle_matches": (
        CycleMatches,
        lambda _: [DEFAULT_PARAMS],
        BOTH,
        "pairs",
        stop_before_next_write,
    ),
    "stream_corrected_usage": (
        CorrectedUsage,
        lambda models: [models.raw["raw_lessons"]],
        ["lesson_updates"],
        "totals",
        stop_before_next_write,
    ),
    "stream_daily_bookings": (
        DailyBookings,
        lambda models: [models.staged_students],
        LESSONS,
        "totals",
        stop_after_next_write,
    ),
    "stream_student_status": (
        StudentStatus,
        lambda models: [models.staged_students, DEFAULT_PARAMS],
        ["raw_payments"],
        "statuses",
        stop_after_next_write,
    ),
    "stream_lesson_ingest": (
        LessonIngest,
        lambda _: [],
        LESSONS,
        "lessons",
        stop_after_next_write,
    ),
}


class LandingZone:
    """Streaming source directories where a test writes Parquet files for one or two feeds."""

    def __init__(self, spark, folder, feeds):
        self.spark = spark
        self.folders = {feed: folder / feed for feed in feeds}
        for path in self.folders.values():
            path.mkdir()

    def deliver(self, feed, rows):
        folder = self.folders[feed]
        pq.write_table(
            to_arrow_table(feed, rows),
            folder / f"{len(list(folder.iterdir()))}.parquet",
        )
        return self

    def stream(self):
        streams = [
            read_parquet_stream(self.spark, feed, str(folder))
            for feed, folder in self.folders.items()
        ]
        return streams[0] if len(streams) == 1 else union_events(*streams)


def test_scratch_files_are_deleted_after_each_micro_batch(spark, tmp_path):
    session, n_batches = spark.newSession(), 50
    session.conf.set("spark.sql.shuffle.partitions", "1")
    landing = LandingZone(session, tmp_path, LESSONS)
    job = LessonIngest(session, tmp_path / "job")
    written_paths, existing_file_counts = [], []

    def process_batch(batch_df, _):
        written_paths.extend(
            Path(urlparse(uri).path) for uri in materialize(batch_df).inputFiles()
        )
        existing_file_counts.append(sum(path.exists() for path in written_paths))

    job.absorb = process_batch
    for lesson_id in range(n_batches):
        landing.deliver("raw_lessons", [(lesson_id, 1, "2026-01-02", 1)])
    job.catch_up(landing.stream())
    assert existing_file_counts == [1] * n_batches
    assert not any(path.exists() for path in written_paths)


@pytest.mark.parametrize("n_keys", [0, 3, MAX_PUSHDOWN_KEYS, MAX_PUSHDOWN_KEYS + 1])
def test_upsert_table_returns_latest_rows_below_and_above_pushdown_limit(
    spark, tmp_path, n_keys
):
    table = UpsertTable(spark, tmp_path, ["id"])
    table.begin(spark.range(1000).selectExpr("id", "'old' AS text"))
    table.put(spark.range(2).selectExpr("id", "'new' AS text"), batch_id=0)
    expected = [(key, "new" if key < 2 else "old") for key in range(n_keys)]
    assert values(table.current(BatchKeys(spark.range(n_keys), "id"))) == expected
    assert table.compact().read().count() == 1000


def test_late_records_update_only_affected_cycles(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, BOTH)
    job = CycleBalances(spark, tmp_path / "job", DEFAULT_PARAMS)
    columns = ("payment_id", "payment_rk", "hours_allocated")
    payments = [
        (1, 1, "2025-01-01", 4, 10),
        (3, 1, "2026-01-28", 4, 10),
        (4, 2, "2026-01-01", 4, 10),
    ]
    landing.deliver("raw_payments", payments)
    landing.deliver(
        "raw_lessons", [(1, 1, "2025-01-02", 1), (2, 1, "2026-01-28 12:00", 2)]
    )
    assert values(job.catch_up(landing.stream()), *columns) == [
        (1, 1, 1),
        (3, 2, 2),
        (4, 1, 0),
    ]

    landing.deliver("raw_payments", [(2, 1, "2026-01-01", 4, 10)])
    assert values(job.catch_up(landing.stream()), *columns) == [
        (1, 1, 1),
        (2, 2, 2),
        (3, 3, 0),
        (4, 1, 0),
    ]

    landing.deliver("raw_lessons", [(3, 1, "2026-01-01", 3.5)])
    job.catch_up(landing.stream())
    assert values(job.balances.last_written(), *columns) == [(2, 2, 4), (3, 3, 1.5)]


def test_late_booking_retracts_alert(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, LESSONS)
    job = BreakageAlerts(
        spark,
        tmp_path / "job",
        build_models(spark, payments=[(1, 1, "2026-01-01", 8, 10)]),
    )
    alerts = job.catch_up(
        landing.deliver("raw_lessons", [(1, 1, "2026-01-20", 6)]).stream()
    )
    assert values(alerts, "day(alert_date)", "hours_used", "still_at_risk") == [
        (15, 0, False)
    ]
    assert job.catch_up(
        landing.deliver("raw_lessons", [(2, 1, "2026-01-03", 3)]).stream()
    ).isEmpty()


def test_state_store_uses_disk_without_changing_session_config(spark, tmp_path):
    session = spark.newSession()
    landing = LandingZone(session, tmp_path, LESSONS).deliver(
        "raw_lessons", [(1, 1, "2026-01-20", 6)]
    )
    LessonIngest(session, tmp_path / "job").catch_up(landing.stream())
    assert list(tmp_path.rglob("*.changelog"))
    assert all(session.conf.get(name, None) is None for name in STATE_STORE_SETTINGS)


def test_job_fails_when_table_is_ahead_of_checkpoint(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, LESSONS).deliver(
        "raw_lessons", [(1, 1, "2026-01-20", 6)]
    )
    job = LessonIngest(spark, tmp_path / "job")
    job.lessons.replace(spark.range(1), batch_id=5)
    with pytest.raises(StreamingQueryException, match="checkpoint lost"):
        job.catch_up(landing.stream())


def test_job_fails_when_resumed_with_different_params(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, BOTH).deliver(
        "raw_lessons", [(1, 1, "2026-01-20", 6)]
    )
    CycleMatches(spark, tmp_path / "job", DEFAULT_PARAMS).catch_up(landing.stream())
    landing.deliver("raw_payments", [(1, 1, "2026-01-01", 8, 10)])
    with pytest.raises(StreamingQueryException, match="other parameters"):
        CycleMatches(spark, tmp_path / "job", Params(cycle_days=30)).catch_up(
            landing.stream()
        )
