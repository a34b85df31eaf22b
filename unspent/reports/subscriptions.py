"""Subscription reports: status, retention, churn and renewals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag, product

from unspent.functions.columns import add_columns, project, aggregate_by, total
from unspent.functions.dates import (
    date_literal,
    date_of,
    ceil_to_date,
    midnight,
    trunc_to_month,
)
from unspent.functions.hours import HOURS, to_dollars, to_hundredths
from unspent.models.calendar import dates_between
from unspent.models.cycles import filter_usable_cycles
from unspent.models.graph import Models
from unspent.operators.markov import solve_discounted_values
from unspent.operators.ordered import Timeline
from unspent.operators.relational import materialize, union_all
from unspent.params import Params

BREAKAGE_BANDS = 10
DISCOUNT_PER_CYCLE = 0.99


def compute_status_by_day(
    students: DataFrame, cycle_windows: DataFrame, params: Params
) -> DataFrame:
    """Count inactive (never paid), active and expired students at the start of each day.

    To avoid a row per student per day, each status change emits +1 and -1 deltas. A running sum
    over the calendar converts the deltas into daily counts.
    """
    # Pre-aggregate to at most one row per student and day, so window partitions stay small even for skewed keys.
    coverage = aggregate_by(
        filter_usable_cycles(cycle_windows),
        ["student_id", f"{ceil_to_date('valid_from')} AS first_covered"],
        last_covered=f"max({date_of('valid_to')})",
    )
    student_window = "OVER (PARTITION BY student_id ORDER BY first_covered)"
    coverage = add_columns(
        coverage, covered_before=f"lag(last_covered) {student_window}"
    )
    members = project(
        students,
        "student_id",
        counted_from=f"greatest({ceil_to_date('joined_at')}, {date_literal(params.calendar_start)})",
    )
    intervals = add_columns(
        members.join(coverage, "student_id", "left"),
        is_first="IF(covered_before IS NULL, 1, 0)",
        has_paid="IF(first_covered IS NULL, 0, 1)",
        active_from="greatest(counted_from, first_covered, covered_before + 1)",
        lapsed_from="greatest(active_from, last_covered + 1)",
    )
    deltas = project(
        intervals,
        """stack(3,
            counted_from, is_first, 0, 0,
            active_from, 0, is_first * has_paid, has_paid,
            lapsed_from, 0, 0, -has_paid) AS (date_day, members, payers, actives)""",
    )
    deltas_with_calendar = union_all(
        [
            deltas,
            dates_between(
                students.sparkSession, params.calendar_start, params.last_date
            ),
        ]
    )
    daily_deltas = aggregate_by(
        deltas_with_calendar.filter(f"date_day <= {date_literal(params.last_date)}"),
        ["date_day"],
        inactive=total("members - payers"),
        active=total("actives"),
        expired=total("payers - actives"),
    )
    running_counts = {
        f"n_{status}": f"sum({status}) OVER (ORDER BY date_day)"
        for status in ("inactive", "active", "expired")
    }
    return project(daily_deltas, "date_day", **running_counts)


def compute_retention(payments: DataFrame, params: Params) -> DataFrame:
    """Compute monthly payer retention, with cohorts defined by first payment month."""
    payments_to_date = payments.filter(
        f"student_id IS NOT NULL AND {date_of('paid_at')} <= {date_literal(params.as_of)}"
    )
    paid_months = aggregate_by(
        payments_to_date,
        ["student_id", f"{trunc_to_month('paid_at')} AS paid_month"],
        n_paid="count(*)",
    )
    cohorts = aggregate_by(
        add_columns(
            paid_months, cohort_month="min(paid_month) OVER (PARTITION BY student_id)"
        ),
        [
            "cohort_month",
            "CAST(months_between(paid_month, cohort_month) AS INT) AS months_since",
        ],
        n_students="count(*)",
        n_payments="sum(n_paid)",
    )
    cohorts_with_size = add_columns(
        cohorts, cohort_size="max(n_students) OVER (PARTITION BY cohort_month)"
    )
    return add_columns(cohorts_with_size, retention="n_students / cohort_size")


def compute_spells(models: Models) -> DataFrame:
    """Merge each student's adjacent or overlapping cycles into continuous spells (gaps and islands)."""
    ranking = models.ranking
    cycles = ranking.neighbours(
        models.usable_cycles,
        reach=1,
        continues=f"valid_from <= lag(valid_to) OVER ({ranking.window()})",
    )
    return aggregate_by(
        ranking.running(cycles, spell_no="IF(continues, 0, 1)"),
        ["student_id", "spell_no"],
        spell_start="min(valid_from)",
        spell_end="max(valid_to)",
        n_payments="count(*)",
        hours_purchased=f"CAST({total('hours_purchased')} AS {HOURS})",
        has_ended=f"max(valid_to) <= {midnight(models.params.as_of)}",
    )


def estimate_survival(models: Models) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of first spells by channel and payment number.

    The estimate changes only at observed spell lengths, so the window functions run over distinct
    lengths, at most sqrt(2n) for n payments. Intermediate payment numbers are filled in last.
    """
    spell_lengths = aggregate_by(
        models.of_known_students(compute_spells(models).filter("spell_no = 1")),
        ["acquisition_channel", "n_payments"],
        n_spells="count(*)",
        n_ending="count_if(has_ended)",
    )
    channel_window = Window.partitionBy("acquisition_channel")
    length_window = channel_window.orderBy("n_payments")
    spell_lengths = spell_lengths.withColumn(
        "n_longer",
        F.sum("n_spells").over(channel_window) - F.sum("n_spells").over(length_window),
    )
    conditional_survival = expr(
        "coalesce(try_divide(n_longer, n_longer + n_ending), 1D)"
    )
    curve = spell_lengths.withColumns(
        {
            "previous_length": lag("n_payments", 1, 0).over(length_window),
            "survival_before": product(conditional_survival).over(
                length_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "survival_after": product(conditional_survival).over(length_window),
        }
    )
    return project(
        add_columns(
            curve, payment_no="explode(sequence(previous_length + 1, n_payments))"
        ),
        "acquisition_channel",
        "payment_no",
        n_at_risk="n_longer + IF(payment_no = n_payments, n_ending, n_spells)",
        n_ended="IF(payment_no = n_payments, n_ending, 0)",
        survival="IF(payment_no = n_payments, survival_after, coalesce(survival_before, 1D))",
    ).filter("n_at_risk > 0")


def compute_renewal_by_breakage(renewals: DataFrame) -> DataFrame:
    """Aggregate renewals and plan changes for closed cycles, bucketed into 10% bands of unused hours."""
    band_expr = f"{BREAKAGE_BANDS} * left_over DIV {to_hundredths('hours_purchased')}"
    return aggregate_by(
        renewals.filter("is_cycle_closed AND hours_purchased > 0"),
        [f"CAST(least({band_expr}, {BREAKAGE_BANDS}) AS INT) AS breakage_band"],
        n_cycles="count(*)",
        n_renewed="count_if(is_renewed)",
        n_upgraded="count_if(is_renewed AND next_hours_purchased > hours_purchased)",
        n_downgraded="count_if(is_renewed AND next_hours_purchased < hours_purchased)",
        renewal_rate="count_if(is_renewed) / count(*)",
    )


def compute_plan_values(
    models: Models, discount_factor: float = DISCOUNT_PER_CYCLE
) -> DataFrame:
    """Compute each plan size's revenue per cycle and its discounted expected value including renewals."""
    closed_cycles = models.renewals.filter(
        "is_cycle_closed AND hours_purchased > 0 AND price_per_hour_usd IS NOT NULL"
    )
    transitions = materialize(
        aggregate_by(
            models.of_known_students(closed_cycles),
            [
                "hours_purchased AS state",
                "IF(is_renewed, next_hours_purchased, NULL) AS next_state",
            ],
            n_moves="count(*)",
            n_renewed="count_if(is_renewed)",
            revenue="sum(actual_total_revenue_usd)",
        )
    )
    plans = aggregate_by(
        transitions,
        ["state"],
        n_cycles="sum(n_moves)",
        reward="sum(revenue) / sum(n_moves)",
        renewal_rate="sum(n_renewed) / sum(n_moves)",
    )
    markov_chain = project(
        transitions.join(plans, "state"),
        "state",
        "reward",
        "next_state",
        chance="n_moves / n_cycles",
    )
    return project(
        plans.join(solve_discounted_values(markov_chain, discount_factor), "state"),
        "state AS hours_purchased",
        "n_cycles",
        "reward AS cycle_revenue_usd",
        "renewal_rate",
        "value AS expected_value_usd",
    )


def compute_breakage_by_segment_at_payment(
    models: Models, attribute_history: DataFrame
) -> DataFrame:
    """Aggregate actual breakage by each student's country and persona at payment time.

    The as-of join unions attribute versions and cycles into one timeline per student and
    forward-fills the latest version, so no cycle is compared with more than one version.
    """
    segments = materialize(
        project(
            attribute_history,
            "student_id",
            "valid_from",
            "is_current",
            version="struct(version_no, country_code, persona)",
        )
    )
    # Version rows have a null payment_id, so they sort before payments with the same timestamp.
    order_by = ["valid_from", "payment_id"]
    timeline = Timeline.measure(
        union_all([filter_usable_cycles(models.windows), segments]),
        "student_id",
        order_by,
    )
    closed_cycles = project(
        models.settled.filter("is_cycle_closed"),
        "student_id",
        *order_by,
        "exact_breakage_usd",
    )
    forward_filled = timeline.running(
        timeline.spread(union_all([closed_cycles, segments])), how="max", held="version"
    )
    student_segment_totals = aggregate_by(
        forward_filled.filter("payment_id IS NOT NULL AND held IS NOT NULL"),
        ["student_id", "held.country_code", "held.persona"],
        n_paid="count(*)",
        usd="sum(exact_breakage_usd)",
    )
    is_current_segment = (
        "country_code <=> version.country_code AND persona <=> version.persona"
    )
    return aggregate_by(
        student_segment_totals.join(segments.filter("is_current"), "student_id"),
        ["country_code", "persona"],
        n_cycles="sum(n_paid)",
        actual_breakage_usd=to_dollars(total("usd")),
        n_moved=f"sum(IF({is_current_segment}, 0, n_paid))",
    )
