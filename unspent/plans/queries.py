"""Entry points for the batch jobs. Each takes a Spark session and the input data directory.

Each runs its job end to end, writes its tables to ``output`` (a scratch folder by default),
and returns the written data or a report on it.
"""

import uuid
from collections.abc import Collection, Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from unspent.functions.columns import project
from unspent.functions.dates import date_literal
from unspent.models.graph import Models
from unspent.models.mart import DAY_KEY
from unspent.models.storage import CYCLES, MART, model_table
from unspent.operators.changes import apply_updates
from unspent.operators.membership import join_lookup
from unspent.operators.relational import materialize, create_small_dataframe, union_all
from unspent.params import DEFAULT_PARAMS, Params
from unspent.plans import backfill, csv_load
from unspent.reports.dashboard import Dashboard
from unspent.reports.finance import find_restated_payments
from unspent.sources.files import create_scratch_folder
from unspent.sources.raw import RawTables
from unspent.sources.schemas import UPDATE_TABLES, get_id_column
from unspent.sources.table import Table

PAST_MONTH_ENDS = tuple(
    backfill.list_month_ends(date(2025, 3, 1), DEFAULT_PARAMS.as_of)
)

# Nightly run schedule, in days before the as-of date. Includes one missed run.
NIGHTLY_RUN_DAYS_AGO = (3, 2, 0)


def _load_csv(
    spark: SparkSession, data_dir: str, table: str, output: str | None
) -> DataFrame:
    valid_df = csv_load.get_valid_rows(
        RawTables(spark, data_dir)["export_lines"], table
    )
    return Table.named(spark, table, output).replace(valid_df).read()


def csv_load_students(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all well-formed student lines into ``raw_students``, leaving text values unchanged."""
    return _load_csv(spark, data_dir, "raw_students", output)


def csv_load_payments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all well-formed payment lines into ``raw_payments``, parsing prices as exact decimals."""
    return _load_csv(spark, data_dir, "raw_payments", output)


def csv_load_lessons(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all well-formed booking lines into ``raw_lessons``, parsing hours as exact decimals."""
    return _load_csv(spark, data_dir, "raw_lessons", output)


def csv_load_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine rejected lines with their rejection reason, so that none is silently dropped."""
    rejected_df = csv_load.get_rejected_lines(
        RawTables(spark, data_dir)["export_lines"]
    )
    return (
        Table.named(spark, csv_load.QUARANTINE_TABLE, output)
        .replace(rejected_df)
        .read()
    )


def month_end_backfill(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULT_PARAMS,
    output: str | None = None,
    dates: Sequence[date] = PAST_MONTH_ENDS,
    redo: Collection[date] = (),
) -> DataFrame:
    """Backfill breakage as of each past month end, for reconciliation with the amounts booked at the time."""
    table = Table.named(spark, backfill.MONTH_END_TABLE, output)
    backfill.backfill(table, RawTables(spark, data_dir), dates, params, redo)
    return table.read()
