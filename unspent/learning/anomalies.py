"""Anomaly scoring of accounts based on their payment and booking behaviour.

Each account gets several *signals*, all 0 or small for a typical student. A signal's *surprisal* is
the negative base-10 logarithm of the share of accounts whose signal is about as high or higher, so
3 means one in a thousand. The score is the L2 norm of the surprisals, so one extreme
signal outweighs several mild ones. The method is unsupervised and explainable per signal.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from unspent.functions.columns import (
    add_columns,
    project,
    unpivot_expr,
    aggregate_by,
    total,
)
from unspent.functions.dates import date_of
from unspent.functions.hours import to_hundredths
from unspent.models.graph import Models
from unspent.models.ledger import MAX_CYCLES_PER_LESSON
from unspent.operators.relational import materialize, union_all

# Rates are smoothed with pseudo-counts, so one bad record out of two doesn't score as an outlier.
SIGNALS = {
    "double_charges": "n_double / (n_payments + 3)",
    "early_renewals": "n_early / (n_payments + 3)",
    "faulty_payments": "n_faulty_payments / (n_payments + 3)",
    "price_swing": "price_ratio",
    "plan_size": "largest_plan",
    "busiest_day": "most_in_a_day",
    "overdraft": "greatest(booked - bought, 0) / greatest(bought, 1)",
    "uncharged_lessons": "n_uncharged / (n_lessons + 10)",
    "faulty_lessons": "n_faulty_lessons / (n_lessons + 10)",
    "unknown_student": "1 - n_registered",
}

# Signals are binned on a log scale with this many buckets per doubling, which bounds the histogram at any data volume.
STEPS_PER_DOUBLING = 8

# Review threshold: the score produced by a single signal with a tail probability of 1 in 250.
REVIEW_SCORE = 2.4


def _aggregate_payment_stats(models: Models) -> DataFrame:
    over_clause = f"OVER ({models.ranking.window()})"
    cycles = models.ranking.neighbours(
        models.cycles.filter("student_id IS NOT NULL"),
        reach=1,
        is_double=f"valid_from = lag(valid_from) {over_clause}",
        is_early=f"valid_from < lag(valid_to) {over_clause}",
    )
    price = "IF(price_per_hour_usd > 0, CAST(price_per_hour_usd AS DOUBLE), NULL)"
    return aggregate_by(
        cycles,
        ["student_id"],
        n_payments="count(*)",
        n_double="count_if(is_double)",
        n_early="count_if(is_early AND NOT is_double)",
        n_faulty_payments=f"count_if(valid_from IS NULL OR coalesce(hours_purchased, 0) <= 0 OR {price} IS NULL)",
        price_ratio=f"max({price}) / min({price}) - 1",
        largest_plan="CAST(greatest(max(hours_purchased), 0) AS DOUBLE)",
        bought="CAST(sum(greatest(hours_purchased, 0)) AS DOUBLE)",
    )


def _aggregate_booking_stats(models: Models) -> DataFrame:
    daily_stats = aggregate_by(
        models.counted_lessons.filter("student_id IS NOT NULL"),
        ["student_id", f"{date_of('booked_at')} AS booked_on"],
        n="count(*)",
        uncharged=f"count_if(n_cycles NOT BETWEEN 1 AND {MAX_CYCLES_PER_LESSON})",
        faulty="count_if((booked_at IS NOT NULL AND hours_booked > 0) IS NOT TRUE)",
        hours=f"sum(greatest({to_hundredths('hours_booked')}, 0))",
    )
    return aggregate_by(
        daily_stats,
        ["student_id"],
        n_lessons="sum(n)",
        most_in_a_day="max(IF(booked_on IS NULL, 0, n))",
        n_uncharged="sum(uncharged)",
        n_faulty_lessons="sum(faulty)",
        booked="sum(hours) / 100",
    )


def compute_account_signals(models: Models) -> DataFrame:
    """Compute the signals for every student id with a registration, payment or booking."""
    registered = project(models.staged_students, "student_id", n_registered="1")
    stats = union_all(
        [_aggregate_payment_stats(models), _aggregate_booking_stats(models), registered]
    )
    accounts = aggregate_by(
        stats, ["student_id"], **{name: total(name) for name in stats.columns[1:]}
    )
    signals = {name: f"CAST({signal} AS DOUBLE)" for name, signal in SIGNALS.items()}
    return project(accounts, "student_id", "n_payments", "n_lessons", **signals)


def score_accounts(models: Models) -> DataFrame:
    """Return each account's ``anomaly_score``, top contributing signal, review flag and signal values."""
    accounts = materialize(compute_account_signals(models))
    bucket_exprs = {
        name: f"ceil({STEPS_PER_DOUBLING} * log2(1 + {name}))" for name in SIGNALS
    }
    signal_buckets = project(
        accounts, "student_id", unpivot_expr("signal", "step", bucket_exprs)
    )
    surprisals = project(
        aggregate_by(signal_buckets, ["signal", "step"], n="count(*)"),
        "signal",
        "step",
        surprise="log10(sum(n) OVER (PARTITION BY signal) / sum(n) OVER (PARTITION BY signal ORDER BY step DESC))",
    )
    scores = aggregate_by(
        signal_buckets.join(broadcast(surprisals), ["signal", "step"]),
        ["student_id"],
        anomaly_score="sqrt(sum(surprise * surprise))",
        top="max(struct(surprise, signal))",
    )
    scores_with_reason = add_columns(
        scores,
        main_reason="IF(top.surprise > 0, top.signal, NULL)",
        needs_review=f"anomaly_score >= {REVIEW_SCORE}",
    )
    return scores_with_reason.drop("top").join(accounts, "student_id")
