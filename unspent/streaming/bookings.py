"""Streaming jobs that ingest and aggregate lesson bookings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from unspent.functions.columns import add_columns, project, aggregate_by, total
from unspent.functions.dates import date_of, trunc_to_month
from unspent.functions.hours import HOURS
from unspent.models.staging import cast_raw_lessons
from unspent.operators.relational import join_null_safe, materialize, union_all
from unspent.sources.schemas import COLUMNS
from unspent.streaming.job import (
    StreamJob,
    deduplicate_stream,
    deduplicate_against_log,
    is_batch_pending,
)
from unspent.streaming.lookups import BatchKeys

_REJECT_REASON_SQL = """
    CASE WHEN student_id IS NULL THEN 'no_student'
         WHEN booked_at IS NULL THEN 'no_time'
         WHEN coalesce(hours_booked, 0) <= 0 THEN 'bad_hours' END
"""


def _apply_deltas(
    totals: DataFrame, deltas: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the updated ``n_lessons`` and ``hours_booked`` totals for the keys in ``deltas``."""
    stored_totals = project(
        totals, *key_columns, stored_lessons="n_lessons", stored_hours="hours_booked"
    )
    return project(
        join_null_safe(deltas, stored_totals, key_columns, "left"),
        *key_columns,
        n_lessons="n_lessons + coalesce(stored_lessons, 0)",
        hours_booked=f"CAST(hours_booked + coalesce(stored_hours, 0) AS {HOURS})",
    )


class LessonIngest(StreamJob):
    """Deduplicates and stores incoming lessons, quarantining invalid ones with the reason in ``problem``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.lessons = self.table("lessons")
        self.quarantine = self.table("quarantined_lessons")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        validated_df = add_columns(
            cast_raw_lessons(deduplicate_stream(stream_df)), problem=_REJECT_REASON_SQL
        )
        self.lessons.create(validated_df.schema)
        self.quarantine.create(validated_df.schema)
        return validated_df

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        for table, condition in (
            (self.lessons, "problem IS NULL"),
            (self.quarantine, "problem IS NOT NULL"),
        ):
            if is_batch_pending(table, batch_id):
                table.append(batch_df.filter(condition), batch_id=batch_id)

    def result(self) -> DataFrame:
        return self.lessons.read().union(self.quarantine.read())


class DailyBookings(StreamJob):
    """Maintains lesson counts and booked hours by booking date and student country."""

    KEY = ("booking_date", "country_code")
    SCHEMA = f"booking_date date, country_code string, n_lessons bigint, hours_booked {HOURS}, batch_id bigint"

    def __init__(self, spark: SparkSession, folder: str, students: DataFrame) -> None:
        super().__init__(spark, folder)
        self.countries = self.indexed(
            "countries", project(students, "student_id", "country_code"), "student_id"
        )
        self.log = self.table("lessons", "lesson_id")
        self.totals = self.live_table("daily_bookings", *self.KEY)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        self.totals.create(self.SCHEMA)
        self.log.create(add_columns(stream_df, batch_id="0L").schema)
        return stream_df.filter("booking_ts IS NOT NULL")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_pending(self.log, batch_id):
            deduplicated_df = deduplicate_against_log(
                batch_df, self.log.read(), "lesson_id"
            )
            self.log.append(
                add_columns(deduplicated_df, batch_id=f"{batch_id}L"), batch_id=batch_id
            )
        if not is_batch_pending(self.totals, batch_id):
            return
        new_lessons = self.log.last_written().filter(f"batch_id = {batch_id}")
        # Pre-aggregate to avoid join skew: even the most active student has only one row per date.
        student_totals = aggregate_by(
            new_lessons,
            ["student_id", f"{date_of('booking_ts')} AS booking_date"],
            n="count(*)",
            hours="sum(hours_booked)",
        )
        student_totals = materialize(student_totals)
        enriched_df = student_totals.join(
            BatchKeys(student_totals, "student_id").among(self.countries),
            "student_id",
            "left",
        )
        deltas = aggregate_by(
            enriched_df, self.KEY, n_lessons="sum(n)", hours_booked=total("hours")
        )
        self.totals.put(
            _apply_deltas(self.totals.current(), deltas, self.KEY), batch_id
        )

    def result(self) -> DataFrame:
        return self.totals.current()


class CorrectedUsage(StreamJob):
    """Maintains monthly lesson counts and hours per student from the ``raw_lessons`` change feed.

    For each lesson in a batch, the version that was current before the batch is retracted from the
    totals and the latest version is added. For a stale update the two are identical and cancel out.
    """

    KEY = ("student_id", "month_start")

    def __init__(
        self, spark: SparkSession, folder: str, raw_lessons: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.raw_lessons = self.indexed("lessons", raw_lessons.distinct(), "lesson_id")
        self.log = self.table("lesson_updates", "lesson_id", "update_id")
        self.totals = self.live_table("monthly_usage", *self.KEY)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        if not self.totals.exists():
            self.totals.begin(self._monthly(add_columns(self.raw_lessons, sign="1")))
        return stream_df

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_pending(self.log, batch_id):
            self.log.append(
                add_columns(batch_df, batch_id=f"{batch_id}L"), batch_id=batch_id
            )
        if not is_batch_pending(self.totals, batch_id):
            return
        versions = BatchKeys(self.log.last_written(), "lesson_id").among(
            union_all([self.raw_lessons, self.log.read()])
        )
        # Raw rows have a null changed_ts, so any update takes precedence.
        version_sql = f"struct(changed_ts, update_id, is_deleted, {', '.join(COLUMNS['raw_lessons'])})"
        latest_versions = aggregate_by(
            versions,
            ["lesson_id"],
            earlier=f"max(IF(batch_id = {batch_id}, NULL, {version_sql}))",
            now=f"max({version_sql})",
        )
        signed_versions = project(
            project(
                latest_versions, "stack(2, -1, earlier, 1, now) AS (sign, version)"
            ),
            "sign",
            "version.*",
        )
        deltas = self._monthly(signed_versions.filter("is_deleted IS NOT TRUE"))
        deltas = materialize(deltas.filter("n_lessons <> 0 OR hours_booked <> 0"))
        self.totals.put(
            _apply_deltas(
                self.totals.current(BatchKeys(deltas, "student_id")), deltas, self.KEY
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.totals.current().filter("n_lessons > 0")

    @staticmethod
    def _monthly(lessons: DataFrame) -> DataFrame:
        return aggregate_by(
            lessons.filter("student_id IS NOT NULL AND booking_ts IS NOT NULL"),
            ["student_id", f"{trunc_to_month('booking_ts')} AS month_start"],
            n_lessons="sum(sign)",
            hours_booked=f"CAST({total('sign * hours_booked')} AS {HOURS})",
        )
