"""Monthly breakage forecast, including cycles that have not been purchased yet.

Spark aggregates cycles by end date, so the collected series is no longer than the calendar.
Sales up to the forecast origin determine the value ending in the next cycle length. Beyond that, each
day's value recurs one cycle later at the recent renewal rate, plus the recent daily average from new students.
Value is converted to breakage using the median unused share of recent cycle-length periods, which is robust to holidays.
"""

from collections.abc import Sequence
from datetime import date

import pandas as pd
from pyspark.sql import DataFrame

from unspent.functions.columns import aggregate_by, total
from unspent.models.graph import Models
from unspent.operators.relational import create_small_dataframe

MONTHS_AHEAD = 3

# Lookback windows, in cycle lengths before the origin, for estimating sales and the unused share.
SALES_CYCLES = 2
SHARE_CYCLES = 12

_OUTLOOK_SCHEMA = "origin_date date, breakage_month date, forecast_usd double, baseline_usd double, actual_usd double"


def monthly_origins(last_origin: date, count: int) -> list[date]:
    """Return ``count`` forecast origins, one month apart and ending at ``last_origin``."""
    return [
        (last_origin - pd.DateOffset(months=offset)).date()
        for offset in reversed(range(count))
    ]


def breakage_outlook(models: Models, origins: Sequence[date]) -> DataFrame:
    """Forecast monthly breakage from each origin, alongside actuals and the last full month as a baseline."""
    daily = _aggregate_by_end_date(models)
    actuals = daily["breakage"].groupby(daily.index.to_period("M")).sum()
    current_month = pd.Period(models.params.as_of, "M")
    rows = []
    for origin in origins:
        origin_month = pd.Period(origin, "M")
        expected = expected_breakage(
            daily,
            origin,
            (origin_month + MONTHS_AHEAD).end_time.date(),
            models.params.cycle_days,
        )
        for month in pd.period_range(origin_month + 1, periods=MONTHS_AHEAD):
            forecast = max(expected[month.start_time : month.end_time].sum(), 0.0)
            actual = actuals.get(month, 0.0) if month < current_month else None
            rows.append(
                (
                    origin,
                    month.start_time.date(),
                    forecast,
                    actuals.get(origin_month - 1, 0.0),
                    actual,
                )
            )
    return create_small_dataframe(models.settled.sparkSession, rows, _OUTLOOK_SCHEMA)


def expected_breakage(
    daily: pd.DataFrame, origin: date, end_date: date, cycle_days: int
) -> pd.Series:
    """Forecast breakage by cycle end date, using the sales and closed cycles known at the origin."""
    origin = pd.Timestamp(origin)
    cycle = pd.Timedelta(days=cycle_days)
    day = pd.Timedelta(days=1)
    history = daily.reindex(
        pd.date_range(origin - SHARE_CYCLES * cycle, origin + cycle), fill_value=0.0
    )
    closed = history[: origin - day].resample(cycle).sum().query("value > 0")
    unused_share = (
        (closed["breakage"] / closed["value"]).median() if len(closed) else 0.0
    )

    recent_sales = history[-SALES_CYCLES * cycle_days :]
    up_for_renewal = history["value"].shift(cycle_days)[recent_sales.index].sum()
    renewed = recent_sales["value"].sum() - recent_sales["first_value"].sum()
    renewal_rate = (
        min(max(renewed / up_for_renewal, 0.0), 1.0) if up_for_renewal > 0 else 0.0
    )
    periods = [history["value"][-cycle_days:]]
    while periods[-1].index[-1].date() < end_date:
        periods.append(
            (renewal_rate * periods[-1] + recent_sales["first_value"].mean()).shift(
                freq=cycle
            )
        )
    return unused_share * pd.concat(periods)


def _aggregate_by_end_date(models: Models) -> pd.DataFrame:
    daily = aggregate_by(
        models.of_known_students(models.settled),
        ["cycle_end_date"],
        value=total("purchased * price"),
        first_value=total("IF(payment_rk = 1, purchased * price, NULL)"),
        breakage=total("actual_breakage_usd"),
    )
    pdf = daily.toArrow().to_pandas()
    return pdf.set_index(pd.DatetimeIndex(pdf.pop("cycle_end_date")))
