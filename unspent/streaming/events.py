"""Combine payments and lessons into one event stream and find the cycles affected by each micro-batch.

Time is bucketed into *periods* of one cycle length. Event logs are sorted by student and period, so a job
reads only the relevant periods for the batch's students and skips the rest of the history.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from unspent.functions.columns import add_columns, project, aggregate_by
from unspent.functions.dates import date_of
from unspent.models.graph import Models
from unspent.operators.relational import materialize, union_all
from unspent.operators.sizing import is_broadcastable
from unspent.params import Params
from unspent.sources.table import Table
from unspent.streaming.job import deduplicate_against_log, is_batch_pending
from unspent.streaming.lookups import BatchKeys

LOG_SORT_COLUMNS = ("is_payment", "student_id", "period", "id")


def union_events(
    raw_lessons: DataFrame, raw_payments: DataFrame | None = None
) -> DataFrame:
    """Union lessons and payments into one event stream so that they share a single checkpoint.

    Events with a null student ID or timestamp belong to no cycle and are dropped.
    """
    events = project(
        raw_lessons,
        "student_id",
        "hours_booked",
        is_payment="false",
        id="lesson_id",
        at="booking_ts",
    )
    if raw_payments is not None:
        columns = ("student_id", "hours", "price_per_hour_usd")
        events = union_all(
            [
                events,
                project(
                    raw_payments,
                    *columns,
                    is_payment="true",
                    id="payment_id",
                    at="payment_ts",
                ),
            ]
        )
    return events.dropna(subset=["student_id", "at"])


def select_payments(events: DataFrame) -> DataFrame:
    """Return the payment events with the column names of ``raw_payments``."""
    return events.filter("is_payment").withColumnsRenamed(
        {"id": "payment_id", "at": "payment_ts"}
    )


def select_lessons(events: DataFrame) -> DataFrame:
    """Return the lesson events with the column names of ``raw_lessons``."""
    return events.filter("NOT is_payment").withColumnsRenamed(
        {"id": "lesson_id", "at": "booking_ts"}
    )


def period_index_sql(timestamp_column: str, params: Params) -> str:
    """Return SQL for a timestamp's period index. A cycle ends in the period after the one it starts in."""
    return f"CAST(floor(unix_date({date_of(timestamp_column)}) / {params.cycle_days}) AS INT)"


def filter_to_matching_periods(events: DataFrame, periods_df: DataFrame) -> DataFrame:
    """Return the logged events whose ``period`` appears in ``periods_df``.

    The periods are collected to the driver so that predicate pushdown can use Parquet statistics to
    skip the rest of the log. There are only about 13 periods per year.
    """
    periods = (
        aggregate_by(periods_df, [], periods="collect_set(period)").first().periods
    )
    return events.filter(col("period").isin(sorted(periods)))


def expand_to_nearby_periods(events: DataFrame, before: int, after: int) -> DataFrame:
    """Explode each event into one row per nearby ``period``, with its student ID and period ``offset``."""
    exploded_df = add_columns(events, offset=f"explode(sequence({-before}, {after}))")
    return project(exploded_df, "student_id", "offset", period="period + offset")


class LoggedBatch:
    """A micro-batch of events, appended idempotently to ``log``.

    ``new`` holds the batch's events, ``students`` their student keys, and ``all`` every logged event for
    those students. For a large batch, ``all`` may also include other students' events.
    """

    def __init__(
        self, log: Table, batch_df: DataFrame, batch_id: int, params: Params
    ) -> None:
        if log.properties.get("params", params.as_text()) != params.as_text():
            raise ValueError(
                f"{log.path} was begun with other parameters: {log.properties['params']}"
            )
        if is_batch_pending(log, batch_id):
            tagged_events = add_columns(
                batch_df, period=period_index_sql("at", params), batch_id=f"{batch_id}L"
            )
            log.append(tagged_events, batch_id=batch_id, params=params.as_text())
        self.new = log.last_written().filter(f"batch_id = {batch_id}")
        self.students = BatchKeys(self.new, "student_id")
        self.all = self.students.covering(log.read())


def deduplicate_events(batch_df: DataFrame, log: Table) -> DataFrame:
    """Deduplicate events within the batch and against the log."""
    logged_events = (
        BatchKeys(batch_df, "student_id").covering(log.read())
        if log.exists()
        else batch_df.limit(0)
    )
    return deduplicate_against_log(batch_df, logged_events, "id")


class AffectedCycles:
    """Identifies the cycles that new events may affect and builds ``models`` that are valid only for those cycles.

    A cycle's charges depend on the lessons in its own window and the previous cycle's, all of which
    fall within one period of its start. An event therefore affects the student's cycles that start
    within one period of it, and recomputing them needs the logged lessons within two periods. Extra
    lessons and payments don't change the result, so they are filtered out only when no shuffle is needed.
    """

    def __init__(
        self,
        new_events: DataFrame,
        logged_events: DataFrame,
        payments: DataFrame,
        params: Params,
    ) -> None:
        self._params = params
        self._changed = materialize(
            aggregate_by(
                new_events, ["student_id"], changed_periods="collect_set(period)"
            )
        )
        nearby_periods = expand_to_nearby_periods(
            project(self._changed, "student_id", period="explode(changed_periods)"),
            before=2,
            after=2,
        )

        lessons = select_lessons(
            filter_to_matching_periods(logged_events, nearby_periods)
        )
        if is_broadcastable(self._changed):
            changed_students = broadcast(
                self._changed.withColumnRenamed("student_id", "changed_id")
            )
            lessons = lessons.join(
                changed_students,
                expr(
                    f"student_id = changed_id AND {_near_changed_period_sql('period', 2)}"
                ),
                "left_semi",
            )
        self.models = Models({"raw_payments": payments, "raw_lessons": lessons}, params)

    def cycles_among(self, cycles: DataFrame) -> DataFrame:
        """Filter ``cycles`` to those that the new events may affect."""
        is_affected = _near_changed_period_sql(
            period_index_sql("valid_from", self._params), 1
        )
        return (
            self.models.of_students(cycles, self._changed)
            .filter(is_affected)
            .select(cycles.columns)
        )


def _near_changed_period_sql(period_sql: str, max_distance: int) -> str:
    return f"arrays_overlap(changed_periods, sequence({period_sql} - {max_distance}, {period_sql} + {max_distance}))"
