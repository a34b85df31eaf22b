"""Entry points for the models. Each takes a Spark session and the raw data directory.

Functions with an ``output`` parameter write their table to that directory, overwriting any existing
table, and return the stored data. If ``output`` is omitted, a temporary directory is used.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from unspent.functions.columns import project
from unspent.models import ledger, mart, policies, usage
from unspent.models.graph import Models
from unspent.models.storage import MONTH_PARTITION_SOURCES, MART, model_table
from unspent.operators.checks import (
    find_duplicate_days,
    assert_unique_not_null,
    assert_no_failures,
)
from unspent.params import DEFAULT_PARAMS, Params
from unspent.sources.raw import RawTables
from unspent.sources.table import Table

YEAR_END_WITH_LONGER_CYCLES = Params(as_of=date(2025, 12, 31), cycle_days=30)


def _staged_view(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    staged_df = Models.read(spark, data_dir).published(name)
    assert_unique_not_null(staged_df, staged_df.columns[0])
    staged_df.createOrReplaceTempView(name)
    return staged_df


def _materialize_model(
    spark: SparkSession, data_dir: str, name: str, params: Params, output: str | None
) -> DataFrame:
    raw = RawTables(spark, data_dir)
    model_df = Models(raw, params).published(name)
    inputs = raw.manifest() if name == MART else {}
    return (
        model_table(spark, name, output)
        .replace(model_df, params=params.as_text(), inputs=inputs)
        .read()
    )


def stg_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the ``stg_students`` temp view after validating that student ids are unique and non-null."""
    return _staged_view(spark, data_dir, "stg_students")


def stg_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register deduplicated payments as the ``stg_payments`` temp view. Fails if records with the same id conflict."""
    return _staged_view(spark, data_dir, "stg_payments")


def stg_lessons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register deduplicated lessons as the ``stg_lessons`` temp view. Fails if records with the same id conflict."""
    return _staged_view(spark, data_dir, "stg_lessons")


def student_paid_hours(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULT_PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Write the cycle table: each payment's hours, validity window and rank among the student's payments."""
    return _materialize_model(spark, data_dir, "student_paid_hours", params, output)


def dim_student(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULT_PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Write the student dimension, with each student's subscription status: active, expired or inactive."""
    return _materialize_model(spark, data_dir, "dim_student", params, output)


def lesson_allocations(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULT_PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Write the ledger: the hours allocated per lesson and cycle, and the cycle's remaining balance."""
    return _materialize_model(spark, data_dir, "lesson_allocations", params, output)


def student_breakage_daily(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULT_PARAMS,
    output: str | None = None,
) -> DataFrame:
    """Write the daily mart used by the dashboard and validate that it has one row per cycle and day."""
    mart_df = _materialize_model(
        spark, data_dir, "student_breakage_daily", params, output
    )
    assert_no_failures(
        find_duplicate_days(mart_df, usage.CYCLE_KEY, "date_day"),
        "a cycle has the same day twice",
    )
    return mart_df


def rebuild_with_parameters(
    spark: SparkSession,
    data_dir: str,
    params: Params = YEAR_END_WITH_LONGER_CYCLES,
    output: str | None = None,
) -> DataFrame:
    """Write the mart for a different as-of date and cycle length to a separate table named after those values."""
    name = f"{MART}_{params.as_of:%Y%m%d}_{params.cycle_days}d"
    table = Table.named(spark, name, output, by_month_of=MONTH_PARTITION_SOURCES[MART])
    return table.replace(
        Models.read(spark, data_dir, params).mart, params=params.as_text()
    ).read()


def lesson_cycle_matches(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Return all candidate cycles for each lesson, to show how much cycles overlap."""
    models = Models.read(spark, data_dir, params)
    return ledger.join_lessons_to_cycles(
        models.lessons, models.windows, models.usable_cycles, models.lesson_timeline
    )


def overlap_fifo_split(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Split lessons that match two cycles: use the older cycle's balance first and charge the rest to the newer one."""
    return ledger.get_overlap_splits(Models.read(spark, data_dir, params).splits)


def cycle_day_spine(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Return the date spine for all daily metrics, with one row per cycle and day to date."""
    models = Models.read(spark, data_dir, params)
    days = mart.expand_to_days(
        usage.get_reportable_cycles(models.usable_cycles, params), mart.EVERY_DAY
    )
    return project(mart.with_periods(days, models.calendar), *mart.SPINE_COLUMNS)


def cycle_daily_usage(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Return daily and cumulative hours used for each cycle, including days without lessons."""
    daily_usage = mart.with_daily_usage(
        mart.expand_to_days(
            Models.read(spark, data_dir, params).settled, mart.EVERY_DAY
        )
    )
    return project(
        daily_usage,
        *mart.DAY_KEY,
        "days_elapsed_in_cycle",
        "hours_used_that_day",
        "cumulative_hours_used",
    )


def cycle_actual_breakage(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Return each cycle's hours used and, for closed cycles, the breakage in hours and its exact USD value."""
    return project(
        Models.read(spark, data_dir, params).settled,
        *usage.CYCLE_KEY,
        "payment_id",
        "cycle_start_date",
        "cycle_end_date",
        "is_cycle_closed",
        "hours_purchased",
        "price_per_hour_usd",
        "hours_used",
        "actual_breakage",
        actual_breakage_usd="exact_breakage_usd",
    )


def historic_pace(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Return each cycle's expected daily usage, based on the student's earlier closed cycles."""
    return project(
        Models.read(spark, data_dir, params).paced,
        *usage.CYCLE_KEY,
        "final_avg_hours_per_day",
        "historic_avg_hours_per_day",
        "n_historic_completed_cycles",
    )


def breakage_prediction(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Return the predicted breakage hours per cycle and day, with the pace used for the prediction."""
    return project(
        mart.compute_daily_metrics(
            Models.read(spark, data_dir, params).paced, mart.EVERY_DAY, params
        ),
        *mart.DAY_KEY,
        "current_cycle_avg_hours_per_day",
        "effective_avg_hours_per_day",
        "prediction_source",
        "predicted_hours_used_by_cycle_end",
        "predicted_breakage",
    )


def trailing_breakage(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """For each cycle, return the student's average breakage over the previous 1, 3 and 6 cycles."""
    models = Models.read(spark, data_dir, params)
    trailing_averages = usage.with_trailing_breakage(models.settled, models.ranking)
    return project(trailing_averages, *usage.CYCLE_KEY, *usage.TRAILING_COLUMNS)


def revenue_daily(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Return the commission earned and the predicted and actual final revenue per cycle and day, in USD."""
    daily_metrics = mart.compute_daily_metrics(
        Models.read(spark, data_dir, params).paced, mart.EVERY_DAY, params
    )
    return project(daily_metrics, *mart.DAY_KEY, *mart.REVENUE_COLUMNS)


def fifo_allocation_any_overlap(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Build a strict FIFO ledger that handles any cycle overlap and reports uncovered hours instead of overdrafts."""
    return policies.allocate_fifo(Models.read(spark, data_dir, params))


def hours_rollover(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Compute breakage under a policy that rolls over unused hours when a cycle is renewed without a gap."""
    return policies.compute_rollover_breakage(Models.read(spark, data_dir, params))
