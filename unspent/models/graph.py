"""Dependency graph of all models in a pipeline run."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from unspent.models import calendar, cycles, ledger, mart, staging, students, usage
from unspent.operators.membership import join_lookup
from unspent.operators.ordered import RankedWindows, Timeline
from unspent.params import DEFAULT_PARAMS, Params
from unspent.sources.raw import RawTables, Tables

# Maps each published model name to the ``Models`` attribute that holds it.
PUBLISHED = {
    "stg_students": "staged_students",
    "stg_payments": "staged_payments",
    "stg_lessons": "staged_lessons",
    "dim_date": "calendar",
    "student_paid_hours": "cycles",
    "dim_student": "students",
    "lesson_allocations": "ledger",
    "student_breakage_daily": "mart",
}


class Models:
    """Lazy DataFrames for the models derived from one set of raw tables.

    Each model is defined on first access, so a report reads only the tables and plans only the steps
    it needs. Without hot keys, building the mart shuffles only raw rows, partitioned by student.
    """

    def __init__(self, raw: Tables, params: Params = DEFAULT_PARAMS) -> None:
        self.raw = raw
        self.params = params
        self._has_stored_ledger = False

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
    ) -> "Models":
        """Create the models from the raw tables in ``data_dir``."""
        return cls(RawTables(spark, data_dir), params)

    def published(self, name: str) -> DataFrame:
        """Return the model published to the warehouse as ``name``."""
        return getattr(self, PUBLISHED[name])

    def continue_from(self, name: str, stored_df: DataFrame) -> None:
        """Make subsequently defined models read ``stored_df`` instead of recomputing the model ``name``."""
        setattr(self, PUBLISHED[name], stored_df)
        if name == "student_paid_hours":
            self.windows = stored_df
            self.usable_cycles = cycles.filter_usable_cycles(stored_df)
        elif name == "dim_student":
            self.known_students = stored_df
        elif name == "lesson_allocations":
            self.charges = ledger.extract_charges(stored_df)
            self._has_stored_ledger = True
            vars(self).pop("cycle_usage", None)

    @cached_property
    def staged_students(self) -> DataFrame:
        """One typed row per student."""
        return staging.stage_students(self.raw["raw_students"])

    @cached_property
    def staged_payments(self) -> DataFrame:
        """One typed row per payment."""
        return staging.stage_payments(self.raw["raw_payments"])

    @cached_property
    def staged_lessons(self) -> DataFrame:
        """One typed row per lesson."""
        return staging.stage_lessons(self.raw["raw_lessons"])

    @cached_property
    def calendar(self) -> DataFrame:
        """The date dimension, with one row per calendar day."""
        return calendar.build_calendar(
            self.raw["raw_payments"].sparkSession, self.params
        )

    @cached_property
    def windows(self) -> DataFrame:
        """Payment records with their validity windows, including duplicates."""
        return cycles.build_cycle_windows(
            staging.cast_raw_payments(self.raw["raw_payments"]), self.params
        )

    @cached_property
    def payment_timeline(self) -> Timeline:
        """The ordering of each student's payments."""
        return cycles.payment_timeline(self.windows)

    @cached_property
    def ranking(self) -> RankedWindows:
        """The ordering of each student's cycles by ``payment_rk``."""
        return self.payment_timeline.ranking("payment_rk")

    @cached_property
    def cycles(self) -> DataFrame:
        """One ranked cycle per payment."""
        return cycles.rank_cycles(self.windows, self.payment_timeline)

    @cached_property
    def usable_cycles(self) -> DataFrame:
        """Cycles that can match lessons. Unusable cycles never rank before them, so they are filtered out first."""
        return cycles.rank_cycles(
            cycles.filter_usable_cycles(self.windows),
            self.payment_timeline.without_null_key(),
        )

    @cached_property
    def students(self) -> DataFrame:
        """One row per student, with their subscription status."""
        return students.build_students(self.staged_students, self.windows, self.params)

    @cached_property
    def known_students(self) -> DataFrame:
        """The students included in the mart, with their attributes."""
        return self.staged_students

    @cached_property
    def roster(self) -> DataFrame:
        """Every mart cycle with its student and latest day. Omits metrics to avoid reading lessons."""
        return mart.expand_to_days(
            self.of_known_students(
                usage.get_reportable_cycles(self.usable_cycles, self.params)
            ),
            mart.LATEST_DAY,
        )

    @cached_property
    def lessons(self) -> DataFrame:
        """Typed lesson records, including duplicates."""
        return staging.cast_raw_lessons(self.raw["raw_lessons"])

    @cached_property
    def lesson_timeline(self) -> Timeline:
        """The ordering of each student's lessons."""
        return ledger.lesson_timeline(self.lessons)

    @cached_property
    def counted_lessons(self) -> DataFrame:
        """One row per lesson, with the count and ranks of its matching cycles."""
        return ledger.count_matches(self.lessons, self.windows)

    @cached_property
    def splits(self) -> DataFrame:
        """One row per chargeable lesson, with the share allocated to the older cycle."""
        return self.lesson_timeline.apart(
            self._splits, self.lessons, self.usable_cycles
        )

    @cached_property
    def charges(self) -> DataFrame:
        """One row per lesson and charged cycle."""
        return self.lesson_timeline.apart(
            self._charges, self.lessons, self.usable_cycles
        )

    @cached_property
    def ledger(self) -> DataFrame:
        """The charges with running balances."""
        return self.lesson_timeline.apart(
            self._ledger, self.lessons, self.usable_cycles
        )

    @cached_property
    def cycle_usage(self) -> DataFrame:
        """One row per usable cycle, with its cumulative usage by day."""
        if self._has_stored_ledger:
            timeline = Timeline.measure(self.charges, "student_id", ["booked_at"])
            return timeline.apart(self._stored_usage, self.charges, self.usable_cycles)
        return self.lesson_timeline.apart(self._usage, self.lessons, self.usable_cycles)

    @cached_property
    def settled(self) -> DataFrame:
        """One row per reportable cycle, with its hours used and actual breakage."""
        return usage.settle_cycles(self.cycle_usage, self.params)

    @cached_property
    def renewals(self) -> DataFrame:
        """The settled cycles, each with the student's next payment."""
        return usage.settle_cycles(
            cycles.with_renewal(self.cycle_usage, self.ranking), self.params
        )

    @cached_property
    def paced(self) -> DataFrame:
        """The settled cycles, with the student's historic pace."""
        return usage.with_historic_pace(self.settled, self.ranking)

    @cached_property
    def student_cycles(self) -> DataFrame:
        """The cycles of known students, with all cycle-level attributes and metrics."""
        return self.of_known_students(
            usage.with_trailing_breakage(self.paced, self.ranking)
        )

    @cached_property
    def days(self) -> DataFrame:
        """Daily metrics for every cycle in the mart."""
        return mart.compute_daily_metrics(
            self.student_cycles, mart.EVERY_DAY, self.params
        )

    @cached_property
    def latest_days(self) -> DataFrame:
        """Metrics for the latest day of every cycle in the mart."""
        return mart.compute_daily_metrics(
            self.student_cycles, mart.LATEST_DAY, self.params
        )

    @cached_property
    def mart(self) -> DataFrame:
        """The daily mart."""
        return mart.build_mart(self.student_cycles, self.calendar, self.params)

    def of_known_students(self, df: DataFrame) -> DataFrame:
        """Filter to the students included in the mart and add their attributes."""
        return self.of_students(df, self.known_students)

    def of_students(self, df: DataFrame, students_df: DataFrame) -> DataFrame:
        """Join cycles to a DataFrame with one row per student."""
        if self.ranking.hot_keys:
            return join_lookup(df, students_df, "student_id", like=self.windows)
        return df.join(students_df, "student_id")

    def _splits(
        self, timeline: Timeline, lessons: DataFrame, usable_cycles: DataFrame
    ) -> DataFrame:
        return ledger.split_lessons(
            lessons, ledger.build_charge_windows(usable_cycles, self.ranking), timeline
        )

    def _charges(
        self, timeline: Timeline, lessons: DataFrame, usable_cycles: DataFrame
    ) -> DataFrame:
        return ledger.build_charges(
            self._splits(timeline, lessons, usable_cycles), timeline
        )

    def _ledger(
        self, timeline: Timeline, lessons: DataFrame, usable_cycles: DataFrame
    ) -> DataFrame:
        return ledger.build_ledger(
            self._charges(timeline, lessons, usable_cycles), timeline, self.params
        )

    def _usage(
        self, timeline: Timeline, lessons: DataFrame, usable_cycles: DataFrame
    ) -> DataFrame:
        charges = usage.get_usage_charges(
            self._charges(timeline, lessons, usable_cycles), self.params
        )
        return self._usage_of(timeline, charges, usable_cycles)

    def _stored_usage(
        self, timeline: Timeline, charges: DataFrame, usable_cycles: DataFrame
    ) -> DataFrame:
        """Compute usage from stored charges. Once partitioned by student, they need no further shuffle for the mart."""
        charges = usage.get_usage_charges(charges, self.params)
        if not timeline.hot_keys and not self.ranking.hot_keys:
            charges = timeline.spread(charges)
            usable_cycles = timeline.spread(usable_cycles)
        return self._usage_of(timeline, charges, usable_cycles)

    def _usage_of(
        self, timeline: Timeline, charges: DataFrame, usable_cycles: DataFrame
    ) -> DataFrame:
        usage_df = usage.with_usage(usable_cycles, charges, self.params)
        # Hot keys are now aggregated to a few cycles each. Repartitioning them by student avoids shuffling the other keys.
        return (
            usage_df.repartition("student_id")
            if timeline.hot_keys and not self.ranking.hot_keys
            else usage_df
        )
