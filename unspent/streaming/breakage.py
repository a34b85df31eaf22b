"""Streaming jobs that track breakage as lessons arrive. Students and payments are static inputs."""

from pyspark.sql import DataFrame, SparkSession

from unspent.functions.columns import project
from unspent.models.graph import Models
from unspent.models.mart import DAY_KEY, LATEST_DAY, compute_daily_metrics
from unspent.models.usage import (
    CYCLE_KEY,
    settle_cycles,
    with_historic_pace,
    with_empty_usage,
)
from unspent.operators.membership import restricted
from unspent.reports.forecasts import compute_breakage_alerts
from unspent.streaming.events import (
    LOG_SORT_COLUMNS,
    LoggedBatch,
    AffectedCycles,
    union_events,
)
from unspent.streaming.job import StreamJob, is_batch_pending
from unspent.streaming.lookups import BatchKeys


class BreakageEstimates(StreamJob):
    """Maintains the latest breakage estimate for each open cycle.

    An estimate depends on all of the student's closed cycles. Cycle usage is stored in a separate table,
    so each batch recomputes only the affected cycles and reads the rest from that table.
    """

    def __init__(self, spark: SparkSession, folder: str, static_models: Models) -> None:
        super().__init__(spark, folder)
        self.static = static_models
        self.payments = self.indexed(
            "payments", static_models.raw["raw_payments"], "student_id", "payment_id"
        )
        self.log = self.table("lessons", *LOG_SORT_COLUMNS)
        self.usage = self.live_table("cycle_usage", *CYCLE_KEY)
        self.estimates = self.live_table("breakage_estimates", *CYCLE_KEY)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        if not self.usage.exists():
            open_cycles = self.static.roster.filter("NOT is_cycle_closed")
            subscriber_cycles = restricted(
                self.static.usable_cycles, open_cycles, "student_id"
            )
            self.usage.begin(with_empty_usage(subscriber_cycles, self.static.params))
        if not self.estimates.exists():
            self.estimates.begin(self._estimates(self.usage.current()))
        return union_events(stream_df)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        # Only students with an open cycle have an estimate that a lesson could change.
        relevant_events = restricted(
            batch_df,
            BatchKeys(batch_df, "student_id").covering(self.estimates.read()),
            "student_id",
        )
        events = LoggedBatch(self.log, relevant_events, batch_id, self.static.params)
        if is_batch_pending(self.usage, batch_id):
            affected = AffectedCycles(
                events.new,
                events.all,
                events.students.covering(self.payments),
                self.static.params,
            )
            self.usage.put(affected.cycles_among(affected.models.cycle_usage), batch_id)
        if is_batch_pending(self.estimates, batch_id):
            usage = self.usage.current(
                events.students, placed=not self.static.ranking.hot_keys
            )
            self.estimates.put(self._estimates(usage), batch_id)

    def result(self) -> DataFrame:
        return self.estimates.current()

    def _estimates(self, usage: DataFrame) -> DataFrame:
        params = self.static.params
        cycles_with_pace = with_historic_pace(
            settle_cycles(usage, params), self.static.ranking
        )
        return project(
            compute_daily_metrics(
                cycles_with_pace.filter("NOT is_cycle_closed"), LATEST_DAY, params
            ),
            *DAY_KEY,
            "days_elapsed_in_cycle",
            "cumulative_hours_used",
            "prediction_source",
            "predicted_breakage",
            "predicted_breakage_usd",
        )


class BreakageAlerts(StreamJob):
    """Maintains an alert for each cycle projected to leave half of its hours unused.

    If late-arriving lessons invalidate an alert, it is retracted by upserting a row with a null ``alert_date``.
    """

    def __init__(self, spark: SparkSession, folder: str, static_models: Models) -> None:
        super().__init__(spark, folder)
        self.static = static_models
        self.payments = self.indexed(
            "payments", static_models.raw["raw_payments"], "student_id", "payment_id"
        )
        self.log = self.table("lessons", *LOG_SORT_COLUMNS)
        self.alerts = self.live_table("breakage_alerts", *CYCLE_KEY)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        if not self.alerts.exists():
            self.alerts.begin(
                self._alerts(
                    with_empty_usage(self.static.usable_cycles, self.static.params)
                )
            )
        return union_events(stream_df)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        events = LoggedBatch(self.log, batch_df, batch_id, self.static.params)
        if is_batch_pending(self.alerts, batch_id):
            affected = AffectedCycles(
                events.new,
                events.all,
                events.students.covering(self.payments),
                self.static.params,
            )
            self.alerts.put(
                self._alerts(affected.cycles_among(affected.models.cycle_usage)),
                batch_id,
            )

    def result(self) -> DataFrame:
        return self.alerts.current().filter("alert_date IS NOT NULL")

    def _alerts(self, usage: DataFrame) -> DataFrame:
        return compute_breakage_alerts(
            settle_cycles(usage, self.static.params), self.static.params
        )
