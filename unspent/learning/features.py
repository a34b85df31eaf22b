"""Point-in-time feature engineering for cycles."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from unspent.functions.columns import add_columns
from unspent.models.graph import Models
from unspent.models.mart import compute_daily_metrics
from unspent.models.usage import used_through, with_historic_pace
from unspent.sources.schemas import ACCEPTED_VALUES

PAST_CYCLES = 3

# Missing and undocumented values have no indicator, so they fall into the reference category.
SEGMENT_INDICATORS = tuple(
    f"{column} <=> '{value}'"
    for column in ("persona", "acquisition_channel")
    for value in ACCEPTED_VALUES[column]
)


def _clamped_usage_share(hundredths: str) -> str:
    """Return usage as a share of purchased hours, clamped to [0, 1] so that invalid rows can't dominate a fit."""
    return f"IF(purchased > 0, least(greatest(({hundredths}) / 100 / purchased, 0), 1), NULL)"


def build_point_in_time_features(models: Models, day: int) -> DataFrame:
    """Build features as of the given cycle day, without lookahead, for the mart's cycles with positive hours.

    ``used_share`` and ``recent_share`` are the shares of purchased hours used to date and in the last
    week. ``past_share`` is the mean usage share of up to three earlier cycles, and ``has_past`` flags
    whether any exist. The mart's historic pace is not used as a feature because it would leak future
    data: it counts overlapping cycles that end after the day.
    """
    over_clause = f"OVER ({models.ranking.window()})"
    lag_exprs = {
        f"past_{offset}": f"""
            IF(lag(cycle_end_date, {offset}) {over_clause} <= date_add(cycle_start_date, {day}),
               lag({_clamped_usage_share("used")}, {offset}) {over_clause}, NULL)"""
        for offset in range(1, PAST_CYCLES + 1)
    }
    cycles = models.ranking.neighbours(
        with_historic_pace(models.renewals, models.ranking), PAST_CYCLES, **lag_exprs
    )
    eligible_cycles = cycles.filter(
        f"hours_purchased > 0 AND {day} BETWEEN first_day AND last_day"
    )
    return add_columns(
        compute_daily_metrics(
            models.of_known_students(eligible_cycles), str(day), models.params
        ),
        used_share=_clamped_usage_share("used_so_far"),
        recent_share=_clamped_usage_share(
            f"used_so_far - {used_through(str(day - 7))}"
        ),
        n_past=" + ".join(f"IF({name} IS NULL, 0, 1)" for name in lag_exprs),
        has_past="IF(n_past > 0, 1, 0)",
        past_share=f"({' + '.join(f'coalesce({name}, 0)' for name in lag_exprs)}) / greatest(n_past, 1)",
    )


def hinge_features(value: str, knots: Sequence[float]) -> list[str]:
    """Return the value plus one hinge term per knot, for a piecewise linear fit."""
    return [value, *(f"greatest({value} - {knot}, 0)" for knot in knots)]


def feature_array(features: Sequence[str]) -> str:
    """Combine the feature expressions into an array of doubles."""
    return f"array({', '.join(f'CAST({feature} AS DOUBLE)' for feature in features)})"


def with_feature_vector(df: DataFrame, array_expr: str = "inputs") -> DataFrame:
    """Convert an array to the ``features`` vector column that Spark ML expects."""
    return df.withColumn("features", array_to_vector(expr(array_expr)))
