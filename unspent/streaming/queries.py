"""Entry points for the streaming jobs. Each takes a Spark session and the input data directory.

Each replays full tables through its job in several micro-batches and returns the job's final result.
Tables and the checkpoint are written to ``output``, or to a scratch folder by default. Reusing ``output``
resumes an interrupted run. For live data, start the job on ``arrivals.read_parquet_stream`` instead.
"""

from pyspark.sql import DataFrame, SparkSession

from unspent.models.graph import Models
from unspent.params import DEFAULT_PARAMS, Params
from unspent.session import run_concurrently
from unspent.sources.files import create_scratch_folder
from unspent.sources.raw import RawTables
from unspent.streaming.arrivals import replay_as_stream
from unspent.streaming.bookings import CorrectedUsage, DailyBookings, LessonIngest
from unspent.streaming.breakage import BreakageAlerts, BreakageEstimates
from unspent.streaming.events import union_events
from unspent.streaming.payments import CycleBalances, CycleMatches, StudentStatus


def _prepare_source_and_output(
    spark: SparkSession, data_dir: str, output: str | None
) -> tuple[RawTables, str]:
    return RawTables(spark, data_dir), output or create_scratch_folder(spark, "stream")


def _replay_events(raw_tables: RawTables, folder: str) -> DataFrame:
    streams = run_concurrently(
        raw_tables.spark,
        lambda table_name: replay_as_stream(raw_tables, table_name, folder),
        ["raw_payments", "raw_lessons"],
    )
    return union_events(**streams)


def stream_lesson_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest and deduplicate bookings, quarantining those with a missing student, timestamp or hours."""
    raw_tables, folder = _prepare_source_and_output(spark, data_dir, output)
    return LessonIngest(spark, folder).catch_up(
        replay_as_stream(raw_tables, "raw_lessons", folder)
    )


def stream_daily_bookings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate lessons and hours by booking date and country for a live view of demand."""
    raw_tables, folder = _prepare_source_and_output(spark, data_dir, output)
    return DailyBookings(spark, folder, raw_tables["raw_students"]).catch_up(
        replay_as_stream(raw_tables, "raw_lessons", folder)
    )


def stream_corrected_usage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each student's monthly bookings, applying corrections and cancellations that may arrive out of order."""
    raw_tables, folder = _prepare_source_and_output(spark, data_dir, output)
    return CorrectedUsage(spark, folder, raw_tables["raw_lessons"]).catch_up(
        replay_as_stream(raw_tables, "lesson_updates", folder)
    )


def stream_student_status(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULT_PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Update subscription status as payments arrive, without waiting for the next batch build."""
    raw_tables, folder = _prepare_source_and_output(spark, data_dir, output)
    return StudentStatus(spark, folder, raw_tables["raw_students"], params).catch_up(
        replay_as_stream(raw_tables, "raw_payments", folder)
    )


def stream_lesson_cycle_matches(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULT_PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Match lessons to the payments that cover them, including late-arriving payments."""
    raw_tables, folder = _prepare_source_and_output(spark, data_dir, output)
    return CycleMatches(spark, folder, params).catch_up(
        _replay_events(raw_tables, folder)
    )


def stream_cycle_balances(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULT_PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Maintain each cycle's remaining hours, consistent with the ledger regardless of how late records arrive."""
    raw_tables, folder = _prepare_source_and_output(spark, data_dir, output)
    return CycleBalances(spark, folder, params).catch_up(
        _replay_events(raw_tables, folder)
    )


def stream_breakage_estimates(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULT_PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Update the mart's breakage estimate for each open cycle as bookings change its usage pace or history."""
    raw_tables, folder = _prepare_source_and_output(spark, data_dir, output)
    return BreakageEstimates(spark, folder, Models(raw_tables, params)).catch_up(
        replay_as_stream(raw_tables, "raw_lessons", folder)
    )


def stream_breakage_alerts(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULT_PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Maintain a live list of cycles with high estimated breakage, so that reminders are not based on stale data."""
    raw_tables, folder = _prepare_source_and_output(spark, data_dir, output)
    return BreakageAlerts(spark, folder, Models(raw_tables, params)).catch_up(
        replay_as_stream(raw_tables, "raw_lessons", folder)
    )
