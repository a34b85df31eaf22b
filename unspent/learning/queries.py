"""Entry points for the statistical models. Each takes a session and the folder of the raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from unspent.learning import anomalies, outlook, predictors, regression, shapes
from unspent.models.graph import Models
from unspent.params import DEFAULT_PARAMS, Params

TRAINING_CUTOFF = date(2026, 1, 1)


def learned_breakage_forecast(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULT_PARAMS,
    output: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train a mid-cycle breakage model, save it to ``output``, and score held-out cycles."""
    return predictors.forecast_breakage(
        Models.read(spark, data_dir, params), cutoff, output
    )


def learned_renewal_risk(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULT_PARAMS,
    output: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train a renewal model, save it to ``output``, and score recent cycles a week before they end."""
    return predictors.forecast_renewal(
        Models.read(spark, data_dir, params), cutoff, output
    )


def breakage_outlook(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULT_PARAMS,
    n_origins: int = 7,
) -> DataFrame:
    """Forecast three months of breakage from the as-of date, and backtest from the same day of earlier months."""
    origins = outlook.monthly_origins(params.as_of, n_origins)
    return outlook.breakage_outlook(Models.read(spark, data_dir, params), origins)


def usage_shape_clusters(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULT_PARAMS,
    n_clusters: int = 3,
) -> DataFrame:
    """Cluster closed cycles by their usage over time, which the pace rule assumes is uniform."""
    return shapes.cluster_usage_profiles(
        shapes.compute_usage_profiles(
            Models.read(spark, data_dir, params).settled, params
        ),
        n_clusters,
    )


def breakage_driver_regression(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Estimate the effects of plan, price, tenure, persona and channel, which segment averages confound."""
    return regression.fit_breakage_regression(
        Models.read(spark, data_dir, params).latest_days
    )


def unusual_account_scores(
    spark: SparkSession, data_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Compute an explainable anomaly score per account, to detect billing errors and shared accounts early."""
    return anomalies.score_accounts(Models.read(spark, data_dir, params))
