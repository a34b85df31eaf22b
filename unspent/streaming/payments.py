"""Streaming jobs that process payments."""

from pyspark.sql import DataFrame, SparkSession

from unspent.functions.columns import add_columns, project, aggregate_by, total
from unspent.functions.hours import HOURS, to_hours, to_hundredths
from unspent.models.cycles import build_cycle_windows
from unspent.models.ledger import LESSON_COLUMNS, lesson_timeline
from unspent.models.staging import cast_raw_lessons, cast_raw_payments
from unspent.models.students import LATEST_CYCLE_END, student_status
from unspent.models.usage import CYCLE_KEY
from unspent.operators.membership import prefilter_by_keys
from unspent.operators.relational import materialize, union_all
from unspent.params import Params
from unspent.streaming.events import (
    LOG_SORT_COLUMNS,
    LoggedBatch,
    AffectedCycles,
    expand_to_nearby_periods,
    deduplicate_events,
    filter_to_matching_periods,
    select_lessons,
    select_payments,
    period_index_sql,
)
from unspent.streaming.job import StreamJob, deduplicate_stream, is_batch_pending
from unspent.streaming.lookups import BatchKeys


class StudentStatus(StreamJob):
    """Maintains the payment count and subscription status of every known student."""

    def __init__(
        self, spark: SparkSession, folder: str, students: DataFrame, params: Params
    ) -> None:
        super().__init__(spark, folder)
        self.students = students
        self.params = params
        self.statuses = self.live_table("student_status", "student_id")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        if not self.statuses.exists():
            initial_values = {
                "n_payments": "0L",
                "latest_cycle_end_date": "CAST(NULL AS TIMESTAMP_NTZ)",
            }
            self.statuses.begin(
                self._with_status(
                    project(self.students, "student_id", **initial_values)
                )
            )
        return build_cycle_windows(
            cast_raw_payments(deduplicate_stream(stream_df)), self.params
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_pending(self.statuses, batch_id):
            return
        payment_stats_df = materialize(
            aggregate_by(
                batch_df, ["student_id"], n_new="count(*)", new_end=LATEST_CYCLE_END
            )
        )
        end_is_unknown = (
            "new_end IS NULL OR (n_payments > 0 AND latest_cycle_end_date IS NULL)"
        )
        updates_df = project(
            payment_stats_df.join(
                self.statuses.current(BatchKeys(payment_stats_df, "student_id")),
                "student_id",
            ),
            "student_id",
            n_payments="n_payments + n_new",
            latest_cycle_end_date=f"IF({end_is_unknown}, NULL, greatest(latest_cycle_end_date, new_end))",
        )
        self.statuses.put(self._with_status(updates_df), batch_id)

    def result(self) -> DataFrame:
        return self.statuses.current()

    def _with_status(self, students: DataFrame) -> DataFrame:
        return add_columns(students, student_status=student_status(self.params))


class CycleMatches(StreamJob):
    """Matches lessons to the cycles they fall in, writing each pair in the batch where its second record arrives.

    Takes both streams combined by ``union_events``. Earlier events are stored in a log table rather than in
    stream-stream join state, which would hold all of a high-volume account's lessons under one hot key.
    The log is also used to deduplicate events.
    """

    SCHEMA = """
        lesson_id bigint, payment_id bigint, student_id bigint, booked_at timestamp_ntz, hours_booked decimal(10,2),
        valid_from timestamp_ntz, valid_to timestamp_ntz, price_per_hour_usd decimal(12,4)"""

    def __init__(self, spark: SparkSession, folder: str, params: Params) -> None:
        super().__init__(spark, folder)
        self.params = params
        self.log = self.table("events", *LOG_SORT_COLUMNS)
        self.pairs = self.table("lesson_cycle_pairs")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        self.pairs.create(self.SCHEMA)
        return stream_df

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        events = LoggedBatch(
            self.log, deduplicate_events(batch_df, self.log), batch_id, self.params
        )
        if is_batch_pending(self.pairs, batch_id):
            payer_keys = BatchKeys(select_payments(events.new), "student_id")
            previous_events_df = payer_keys.covering(
                self.log.read().filter(f"batch_id < {batch_id}")
            )
            lesson_candidates_df = filter_to_matching_periods(
                previous_events_df,
                expand_to_nearby_periods(
                    select_payments(events.new), before=0, after=1
                ),
            )
            payment_candidates_df = filter_to_matching_periods(
                events.all, expand_to_nearby_periods(events.new, before=1, after=0)
            )
            self.pairs.append(
                self._pairs(
                    events.new.unionByName(lesson_candidates_df),
                    payment_candidates_df,
                    batch_id,
                ),
                batch_id=batch_id,
            )

    def result(self) -> DataFrame:
        return self.pairs.read()

    def _pairs(
        self, lesson_source_df: DataFrame, payment_source_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return this batch's new pairs, joining each lesson only to the student's cycles that overlap its period."""
        lesson_period = period_index_sql("booked_at", self.params)
        cycle_start_period = period_index_sql("valid_from", self.params)
        lessons_df = cast_raw_lessons(
            select_lessons(lesson_source_df), f"batch_id = {batch_id} AS is_new_lesson"
        )
        lessons_df = add_columns(lessons_df, period=lesson_period)
        cycle_windows_df = add_columns(
            build_cycle_windows(
                cast_raw_payments(select_payments(payment_source_df), "batch_id"),
                self.params,
                "batch_id",
            ),
            period=f"explode(array({cycle_start_period}, {cycle_start_period} + 1))",
        )
        candidates_df = lesson_timeline(lessons_df).join(
            lessons_df, cycle_windows_df, ["period"]
        )
        new_candidates_df = candidates_df.filter(
            f"is_new_lesson OR batch_id = {batch_id}"
        )
        matches_df = new_candidates_df.filter(
            "booked_at >= valid_from AND booked_at < valid_to"
        )
        return project(
            matches_df,
            *LESSON_COLUMNS,
            "payment_id",
            "valid_from",
            "valid_to",
            "price_per_hour_usd",
        )


class CycleBalances(StreamJob):
    """Maintains each cycle's rank, charged hours and remaining hours. Takes both streams combined by ``union_events``.

    The ledger deduplicates records, so this job needs no state beyond its event log.
    """

    SCHEMA = f"""
        payment_id bigint, student_id bigint, payment_rk bigint, hours_purchased decimal(10,2),
        n_lessons bigint, hours_allocated {HOURS}, remaining_hours {HOURS}, batch_id bigint"""

    def __init__(self, spark: SparkSession, folder: str, params: Params) -> None:
        super().__init__(spark, folder)
        self.params = params
        self.log = self.table("events", *LOG_SORT_COLUMNS)
        self.balances = self.live_table("cycle_balances", "student_id", "payment_id")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        self.balances.create(self.SCHEMA)
        return stream_df

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        events = LoggedBatch(self.log, batch_df, batch_id, self.params)
        if not is_batch_pending(self.balances, batch_id):
            return
        changes_df = union_all([events.new, self._renumbered(events)])
        affected = AffectedCycles(
            changes_df, events.all, select_payments(events.all), self.params
        )
        cycles_df = aggregate_by(
            union_all(
                [
                    affected.models.usable_cycles,
                    project(affected.models.charges, *CYCLE_KEY, "charged"),
                ]
            ),
            CYCLE_KEY,
            **{
                column: f"max({column})"
                for column in ("payment_id", "valid_from", "hours_purchased")
            },
            n_lessons="count(charged)",
            spent=total("charged"),
        )
        updates_df = project(
            affected.cycles_among(cycles_df),
            "payment_id",
            *CYCLE_KEY,
            "hours_purchased",
            "n_lessons",
            hours_allocated=to_hours("spent"),
            remaining_hours=to_hours(f"{to_hundredths('hours_purchased')} - spent"),
        )
        self.balances.put(updates_df, batch_id)

    def result(self) -> DataFrame:
        return self.balances.current()

    @staticmethod
    def _renumbered(events: LoggedBatch) -> DataFrame:
        """Return the students and periods whose cycles may be re-ranked: all from a new payment's period onward."""
        new_payments_df = select_payments(events.new)
        payment_periods_df = project(
            prefilter_by_keys(
                select_payments(events.all), new_payments_df, "student_id"
            ),
            "student_id",
            "period",
        )
        first_new_periods_df = aggregate_by(
            new_payments_df, ["student_id"], first_new="min(period)"
        )
        return (
            payment_periods_df.distinct()
            .join(first_new_periods_df, "student_id")
            .filter("period >= first_new")
        )
