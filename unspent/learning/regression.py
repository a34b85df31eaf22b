"""Linear regression of a cycle's unused share on its attributes."""

from collections.abc import Mapping
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from unspent.functions.columns import project, aggregate_by
from unspent.operators.relational import create_small_dataframe

# Working professionals, the Paid channel, and missing or undocumented values form the reference category.
TERMS = {
    "log_hours": "ln(purchased)",
    "log_price": "ln(price)",
    "is_new_student": "payment_rk = 1",
    **{
        persona: f"persona <=> '{persona}'"
        for persona in ("relocator", "exam_prepper", "conversationalist")
    },
    **{
        channel: f"acquisition_channel <=> '{channel}'"
        for channel in ("CRM", "Direct & Brand", "WoM", "Other")
    },
}

# Relative singular value cutoff below which the standardised terms are treated as exactly collinear.
COLLINEARITY_TOLERANCE = 1e-10


def fit_least_squares(
    df: DataFrame, target: str, terms: Mapping[str, str]
) -> tuple[dict[str, float | None], int]:
    """Fit ordinary least squares and return the coefficients, including 'intercept', and the row count.

    A single aggregation computes all sums of products, and only those are collected to the driver.
    A constant term is collinear with the intercept, so its coefficient is None.
    """
    exprs = {
        f"x{i}": f"CAST({expr} AS DOUBLE)"
        for i, expr in enumerate(["1", *terms.values(), target])
    }
    products = ", ".join(
        f"sum({left} * {right})"
        for left, right in combinations_with_replacement(exprs, 2)
    )
    varies = ", ".join(f"min({name}) < max({name})" for name in list(exprs)[1:-1])
    design = project(df, **exprs)
    stats = aggregate_by(
        design,
        [],
        n="count(*)",
        products=f"array({products})",
        varies=f"array({varies})",
    ).first()

    coefficients: dict[str, float | None] = dict.fromkeys(["intercept", *terms])
    if stats.n:
        moments = np.zeros((len(exprs), len(exprs)))
        moments[np.triu_indices(len(exprs))] = np.array(stats.products) / stats.n
        moments += np.triu(moments, 1).T
        means = moments[0]
        covariance = moments - np.outer(means, means)
        varying = np.flatnonzero(stats.varies) + 1
        std = np.sqrt(np.maximum(covariance[varying, varying], np.finfo(float).tiny))
        correlation = covariance[np.ix_(varying, varying)] / np.outer(std, std)
        slopes = (
            np.linalg.lstsq(
                correlation, covariance[varying, -1] / std, rcond=COLLINEARITY_TOLERANCE
            )[0]
            / std
        )
        names = list(coefficients)
        coefficients |= {
            names[i]: float(slope) for i, slope in zip(varying, slopes, strict=True)
        }
        coefficients["intercept"] = float(means[-1] - slopes @ means[varying])
    return coefficients, stats.n


def fit_breakage_regression(latest_days: DataFrame) -> DataFrame:
    """Regress the unused share of closed cycles on ``TERMS`` and return one row per term."""
    closed_cycles = latest_days.filter(
        "is_cycle_closed AND hours_purchased > 0 AND price_per_hour_usd > 0"
    )
    coefficients, n_cycles = fit_least_squares(
        closed_cycles, "unused / purchased", TERMS
    )
    rows = [(term, coefficient, n_cycles) for term, coefficient in coefficients.items()]
    return create_small_dataframe(
        latest_days.sparkSession,
        rows,
        "term string, coefficient double, n_cycles bigint",
    )
