"""K-means clustering of cycles by usage profile."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame

from unspent.functions.columns import add_columns, project, aggregate_by
from unspent.learning.features import feature_array, with_feature_vector
from unspent.models.usage import CYCLE_KEY, used_through
from unspent.operators.relational import materialize
from unspent.params import Params

logger = logging.getLogger(__name__)

MAX_ITERATIONS = 300
SHARE_COLUMNS = ("week_1_share", "week_2_share", "week_3_share", "week_4_share")


def compute_usage_profiles(settled: DataFrame, params: Params) -> DataFrame:
    """Compute the share of usage in each quarter of a cycle (one week for a 28-day cycle).

    Includes only closed, fully observed cycles with positive usage and no day of net refunds.
    """
    length = params.cycle_days
    is_monotonic = "used_by_day[0] >= 0 AND used_by_day = sort_array(used_by_day)"
    eligible = settled.filter(
        f"is_cycle_closed AND first_day = 1 AND last_day = {length} AND used > 0 AND {is_monotonic}"
    )
    cumulative = [
        used_through(str(length * quarter // len(SHARE_COLUMNS)))
        for quarter in range(len(SHARE_COLUMNS) + 1)
    ]
    shares = {
        name: f"({cumulative[i + 1]} - {cumulative[i]}) / used"
        for i, name in enumerate(SHARE_COLUMNS)
    }
    return project(eligible, *CYCLE_KEY, **shares)


def cluster_usage_profiles(profiles: DataFrame, n_clusters: int) -> DataFrame:
    """Assign each profile a k-means ``cluster``, numbered from the earliest usage to the latest.

    Many cycles share a profile, so the model is fitted on distinct profiles weighted by frequency.
    """
    profiles = materialize(profiles)
    distinct_profiles = materialize(
        aggregate_by(profiles, SHARE_COLUMNS, weight="CAST(count(*) AS DOUBLE)")
    )
    if distinct_profiles.isEmpty():
        return add_columns(profiles, cluster="0")
    model = KMeans(
        k=n_clusters, weightCol="weight", maxIter=MAX_ITERATIONS, tol=1e-3, seed=0
    ).fit(with_feature_vector(distinct_profiles, feature_array(SHARE_COLUMNS)))
    if model.summary.numIter >= MAX_ITERATIONS:
        logger.warning(
            "the clusters have not settled after %d iterations", MAX_ITERATIONS
        )
    centroids = sorted(
        model.clusterCenters(),
        key=lambda centroid: centroid @ range(len(SHARE_COLUMNS)),
    )
    distances = ", ".join(
        " + ".join(
            f"pow({name} - {float(coord)}D, 2)"
            for name, coord in zip(SHARE_COLUMNS, centroid, strict=True)
        )
        for centroid in centroids
    )
    nearest = "CAST(array_position(distances, array_min(distances)) - 1 AS INT)"
    return add_columns(profiles, distances=f"array({distances})", cluster=nearest).drop(
        "distances"
    )
