"""Tests for the statistical models: accuracy on held-out cycles, data leakage and edge-case input."""

from datetime import date, datetime, timedelta
from itertools import count

import numpy as np
import pytest
from pyspark.ml.regression import GeneralizedLinearRegressionModel

from tests.support.compare import assert_same_rows
from tests.support.tables import build_models, student, values
from unspent.catalog import QUERIES
from unspent.functions.columns import project
from unspent.learning import anomalies, outlook, predictors, regression
from unspent.learning.features import build_point_in_time_features
from unspent.learning.store import ModelStore, PriorModel

pytestmark = pytest.mark.side_by_side

KEY = ["student_id", "payment_rk"]


def test_learned_forecast_outperforms_pace_rule_on_held_out_cycles(spark, sample_dir):
    closed_cycles = (
        QUERIES["learned_breakage_forecast"](spark, sample_dir)
        .toPandas()
        .astype(float)
        .dropna()
    )
    model_error, rule_error = (
        (
            (closed_cycles[name] - closed_cycles.actual_breakage).abs()
            / closed_cycles.hours_purchased
        ).mean()
        for name in ("learned_breakage", "rule_breakage")
    )
    assert len(closed_cycles) > 1000 and model_error < 0.9 * rule_error


def test_renewal_risk_auc_and_calibration_on_held_out_cycles(spark, sample_dir):
    closed_cycles = (
        QUERIES["learned_renewal_risk"](spark, sample_dir).toPandas().dropna()
    )
    renewed = closed_cycles.renewed.astype(bool)
    n_renewed = renewed.sum()
    n_churned = (~renewed).sum()
    auc = (
        closed_cycles.renewal_probability.rank()[renewed].sum()
        - n_renewed * (n_renewed + 1) / 2
    ) / (n_renewed * n_churned)
    assert len(closed_cycles) > 1000 and auc > 0.6
    assert closed_cycles.renewal_probability.mean() == pytest.approx(
        renewed.mean(), abs=0.04
    )


def test_features_do_not_leak_future_data(spark, awkward):
    cutoff = date(2025, 9, 30)

    def build_features(predicate):
        payments, lessons = (
            [row for row in awkward[name] if predicate(row[2])]
            for name in ("raw_payments", "raw_lessons")
        )
        features_df = build_point_in_time_features(
            build_models(spark, payments, lessons, awkward["raw_students"]), 21
        )
        feature_exprs = (*predictors.BREAKAGE_FEATURES, *predictors.RENEWAL_FEATURES)
        aliased_exprs = {
            f"input_{n}": feature for n, feature in enumerate(feature_exprs)
        }
        return project(
            features_df.filter(f"date_day <= DATE '{cutoff}'"), *KEY, **aliased_exprs
        )

    assert_same_rows(
        build_features(lambda ts: ts and ts.date() <= cutoff),
        build_features(lambda _: True),
    )


@pytest.mark.parametrize("n_earlier", [0, 1, 3])
def test_models_handle_little_or_no_training_data(spark, n_earlier):
    payments = [
        (n, 1, datetime(2025, 1, 1) + timedelta(60 * n), 8, 10)
        for n in range(n_earlier)
    ]
    models = build_models(spark, [*payments, (9, 1, "2026-02-01", 8, None)])
    assert (
        0
        <= predictors.forecast_breakage(models, date(2026, 1, 1))
        .first()
        .learned_breakage
        <= 8
    )
    assert (
        0
        <= predictors.forecast_renewal(models, date(2026, 1, 1))
        .first()
        .renewal_probability
        <= 1
    )


def test_saved_model_is_not_reused_for_different_cutoff(spark, tmp_path):
    models = build_models(
        spark,
        [(n, 1, datetime(2025, 1, 1) + timedelta(60 * n), 8, 10) for n in range(7)],
    )
    predictors.forecast_renewal(models, date(2025, 12, 1), str(tmp_path))
    untrained_predictions = predictors.forecast_renewal(
        models, date(2024, 1, 1), str(tmp_path)
    )
    assert set(values(untrained_predictions, "renewal_probability")) == {(0.5,)}
    store = ModelStore(
        spark, GeneralizedLinearRegressionModel, "renewal_model", str(tmp_path)
    )
    assert store.load(
        predictors.training_settings(models.params, date(2024, 1, 1))
    ) == PriorModel("0.5D")
    with pytest.raises(LookupError):
        store.load(predictors.training_settings(models.params, date(2025, 12, 1)))


def test_outlook_extrapolates_steady_state_and_ignores_data_after_origin(spark):
    payments = [
        (day, day % 28, datetime(2025, 1, 1, 9) + timedelta(day), 8, 10)
        for day in range(290)
    ]
    lessons = [
        (day, student_id, paid_at, 6) for day, student_id, paid_at, _, _ in payments
    ]
    students = [student(n) for n in range(28)]
    origin = payments[-1][2].date()
    with_future_rows = {
        "payments": [*payments, (999, 1, "2025-10-18", 99, 9)],
        "lessons": [*lessons, (999, 2, "2025-10-18", 1)],
    }
    for tables in ({"payments": payments, "lessons": lessons}, with_future_rows):
        outlook_df = outlook.breakage_outlook(
            build_models(spark, students=students, **tables), [origin]
        )
        assert values(
            outlook_df, "month(breakage_month)", "forecast_usd", "baseline_usd"
        ) == [
            (1, 31 * 20, 30 * 20),
            (11, 30 * 20, 30 * 20),
            (12, 31 * 20, 30 * 20),
        ]


def test_outlook_is_zero_for_empty_tables(spark, empty_dir):
    rows = values(
        QUERIES["breakage_outlook"](spark, empty_dir),
        "forecast_usd",
        "baseline_usd",
        "actual_usd",
    )
    assert rows == [(0, 0, None)] * 9 + [(0, 0, 0)] * 12


@pytest.mark.parametrize(
    "name", ["usage_shape_clusters", "unusual_account_scores", "plan_expected_value"]
)
def test_empty_tables_produce_no_rows(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).count() == 0


def test_clusters_are_compact_and_converged(spark, sample_dir):
    assignments = QUERIES["usage_shape_clusters"](spark, sample_dir).toPandas()
    shares = assignments.filter(like="week_").to_numpy()
    centroids = np.array(
        [shares[assignments.cluster == cluster].mean(axis=0) for cluster in range(3)]
    )
    distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        distances[assignments.index, assignments.cluster].sum()
        < 0.65 * ((shares - shares.mean(axis=0)) ** 2).sum()
    )
    assert (distances.argmin(axis=1) == assignments.cluster).mean() > 0.98


def test_regression_handles_collinear_and_constant_terms(spark):
    coefs, _ = regression.fit_least_squares(
        spark.range(10), "1 + 6 * id", {"once": "id", "twice": "2 * id", "flat": "7"}
    )
    assert (
        coefs["intercept"],
        coefs["once"] + 2 * coefs["twice"],
        coefs["flat"],
    ) == pytest.approx((1, 6, None))
    assert regression.fit_least_squares(spark.range(1), "5", {"flat": "id"}) == (
        {"intercept": 5, "flat": None},
        1,
    )
    assert regression.fit_least_squares(spark.range(0), "id", {"any": "id"}) == (
        {"intercept": None, "any": None},
        0,
    )


def test_injected_anomalies_score_highest_with_expected_reasons(spark):
    ids, start = count(), datetime(2025, 6, 1)
    renewal_times = [start + timedelta(28 * n) for n in range(3)]
    payments = [
        (next(ids), student_id, ts, 4 + student_id % 3 * 4, 20)
        for student_id in range(300)
        for ts in renewal_times
    ]
    lessons = [
        (next(ids), student_id, start + timedelta(9 * n), 1)
        for student_id in range(300)
        for n in range(3 + student_id % 6)
    ]
    payments += [
        (next(ids), 1, start, 8, 20),
        (next(ids), 2, start + timedelta(84), 8, 2000),
    ]
    lessons += [(next(ids), 5, start + timedelta(3), 0.5) for _ in range(20)]
    lessons += [(next(ids), 3, start + timedelta(40), 30)]
    scores = anomalies.score_accounts(
        build_models(spark, payments, lessons, map(student, range(299)))
    )
    ranked = sorted(scores.collect(), key=lambda row: -row.anomaly_score)
    expected_reasons = {
        1: "double_charges",
        2: "price_swing",
        3: "overdraft",
        5: "busiest_day",
        299: "unknown_student",
    }
    assert len(ranked) == 300
    assert {
        row.student_id: row.main_reason for row in ranked[: len(expected_reasons)]
    } == expected_reasons
    assert {row.student_id for row in ranked if row.needs_review} == set(
        expected_reasons
    )
