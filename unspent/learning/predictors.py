"""Models that train on cycles ending before a cutoff and score cycles starting on or after it.

Both are generalised linear models with a few hinge and interaction features. Fitting needs only sums
over the rows, so it takes one or a few passes at any data volume. If there is no training data, a
rule-based fallback is saved as the model.
"""

import logging
from datetime import date

from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame

from unspent.functions.columns import project
from unspent.functions.dates import date_literal, date_of
from unspent.learning.features import (
    SEGMENT_INDICATORS,
    feature_array,
    hinge_features,
    build_point_in_time_features,
    with_feature_vector,
)
from unspent.learning.store import ModelStore, PriorModel
from unspent.models.graph import Models
from unspent.models.usage import CYCLE_KEY
from unspent.operators.relational import materialize
from unspent.params import Params

logger = logging.getLogger(__name__)

RENEWAL_LEAD_DAYS = 7

# A small ridge penalty keeps the fits stable when features are collinear or the training set is small.
RIDGE = 1e-4

_COMMON_FEATURES = (
    "recent_share",
    "has_past",
    "ln(purchased)",
    "payment_rk = 1",
    *SEGMENT_INDICATORS,
)
BREAKAGE_FEATURES = (
    *hinge_features("used_share", (0.25, 0.5, 0.75)),
    *hinge_features("past_share", (0.5, 0.8)),
    "used_share * past_share",
    "used_share * has_past",
    *_COMMON_FEATURES,
)
RENEWAL_FEATURES = (
    *hinge_features("used_share", (0.33, 0.66)),
    "past_share",
    "ln(payment_rk)",
    "ln(1 + greatest(price, 0))",
    f"coalesce({date_of('next_valid_from')} <= date_day, false)",
    *_COMMON_FEATURES,
)


def forecast_breakage(
    models: Models, cutoff: date, folder: str | None = None
) -> DataFrame:
    """Predict each recent cycle's unused hours at mid-cycle, alongside the pace rule's prediction."""
    examples = project(
        build_point_in_time_features(models, max(models.params.cycle_days // 2, 1)),
        *CYCLE_KEY,
        "cycle_start_date",
        "cycle_end_date",
        "hours_purchased",
        "predicted_breakage AS rule_breakage",
        "actual_breakage",
        "purchased",
        "used_share",
        label="IF(is_cycle_closed, least(unused / purchased, 1), NULL)",
        inputs=feature_array(BREAKAGE_FEATURES),
    )
    store = ModelStore(
        examples.sparkSession,
        GeneralizedLinearRegressionModel,
        "breakage_model",
        folder,
    )
    estimator = GeneralizedLinearRegression(family="gaussian", regParam=RIDGE)
    return project(
        _train_and_score(
            examples,
            models.params,
            cutoff,
            estimator,
            store,
            PriorModel("1 - 2 * used_share"),
        ),
        *CYCLE_KEY,
        "hours_purchased",
        "rule_breakage",
        "purchased * least(greatest(prediction, 0), 1 - used_share) AS learned_breakage",
        "actual_breakage",
    )


def forecast_renewal(
    models: Models, cutoff: date, folder: str | None = None
) -> DataFrame:
    """Predict, a week before each recent cycle ends, the probability that it is renewed without a gap."""
    examples = project(
        build_point_in_time_features(
            models, max(models.params.cycle_days - RENEWAL_LEAD_DAYS, 1)
        ),
        *CYCLE_KEY,
        "cycle_start_date",
        "cycle_end_date",
        renewed="IF(is_cycle_closed, is_renewed, NULL)",
        label="CAST(renewed AS DOUBLE)",
        inputs=feature_array(RENEWAL_FEATURES),
    )
    store = ModelStore(
        examples.sparkSession, GeneralizedLinearRegressionModel, "renewal_model", folder
    )
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=RIDGE, maxIter=100, tol=0.01
    )
    predictions = _train_and_score(
        examples, models.params, cutoff, estimator, store, PriorModel("0.5D")
    )
    return project(
        predictions, *CYCLE_KEY, "prediction AS renewal_probability", "renewed"
    )


def training_settings(params: Params, cutoff: date) -> dict[str, str]:
    """Return the training settings that a saved model must match to score these cycles."""
    return {**params.as_text(), "cutoff": str(cutoff)}


def _train_and_score(
    examples: DataFrame,
    params: Params,
    cutoff: date,
    estimator: GeneralizedLinearRegression,
    store: ModelStore,
    fallback_model: PriorModel,
) -> DataFrame:
    """Train and save a model on pre-cutoff examples, then reload it to add a ``prediction`` to post-cutoff ones."""
    examples = with_feature_vector(materialize(examples))
    training_set = examples.filter(
        f"cycle_end_date < {date_literal(cutoff)} AND label IS NOT NULL"
    )
    scoring_set = examples.filter(f"cycle_start_date >= {date_literal(cutoff)}")
    if training_set.isEmpty():
        logger.warning(
            "no closed cycle ended before %s, so nothing could be learned", cutoff
        )
        model = fallback_model
    else:
        model = estimator.fit(training_set)
        if model.summary.numIterations >= estimator.getMaxIter():
            logger.warning(
                "the fit has not converged after %d iterations", estimator.getMaxIter()
            )
    settings = training_settings(params, cutoff)
    store.save(model, settings)
    return store.load(settings).transform(scoring_set)
