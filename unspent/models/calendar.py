"""Date dimension: one row per day with its calendar periods and their prior-year equivalents."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from unspent.functions.columns import add_columns, project
from unspent.functions.dates import (
    date_literal,
    iso_week_start,
    trunc_to_month,
    sunday_week_start,
)
from unspent.params import Params

# 52 weeks, so the prior-year date falls on the same weekday.
YEAR_OVER_YEAR_DAYS = 364


def dates_between(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Build a date spine with one ``date_day`` row per day from ``start_date`` to ``end_date``, inclusive."""
    offsets = spark.range(0, max((end_date - start_date).days + 1, 0), numPartitions=1)
    return project(
        offsets, date_day=f"date_add({date_literal(start_date)}, CAST(id AS INT))"
    )


def _week_of_year(date_expr: str) -> str:
    """Return a SQL expression for the week number, counted in seven-day blocks from 1 January."""
    return f"CAST((dayofyear({date_expr}) + 6) DIV 7 AS INT)"


def build_calendar(spark: SparkSession, params: Params) -> DataFrame:
    """Build the date dimension for the run's calendar range."""
    day = "date_day"
    prior_year_date = f"add_months({day}, -12)"
    prior_year_same_weekday = f"date_sub({day}, {YEAR_OVER_YEAR_DAYS})"
    return add_columns(
        dates_between(spark, params.calendar_start, params.calendar_end),
        prior_date_day=f"date_sub({day}, 1)",
        next_date_day=f"date_add({day}, 1)",
        prior_year_date_day=prior_year_date,
        prior_year_over_year_date_day=prior_year_same_weekday,
        day_of_week=f"weekday({day}) + 1",
        day_of_week_name=f"date_format({day}, 'EEEE')",
        day_of_week_name_short=f"date_format({day}, 'EEE')",
        day_of_month=f"CAST(dayofmonth({day}) AS DOUBLE)",
        day_of_year=f"CAST(dayofyear({day}) AS DOUBLE)",
        week_start_date=sunday_week_start(day),
        week_end_date=f"{sunday_week_start(day)} + 6",
        prior_year_week_start_date=sunday_week_start(prior_year_same_weekday),
        prior_year_week_end_date=f"{sunday_week_start(prior_year_same_weekday)} + 6",
        week_of_year=_week_of_year(day),
        iso_week_start_date=iso_week_start(day),
        iso_week_end_date=f"{iso_week_start(day)} + 6",
        prior_year_iso_week_start_date=iso_week_start(prior_year_same_weekday),
        prior_year_iso_week_end_date=f"{iso_week_start(prior_year_same_weekday)} + 6",
        iso_week_of_year=f"weekofyear({day})",
        prior_year_week_of_year=_week_of_year(prior_year_same_weekday),
        prior_year_iso_week_of_year=f"weekofyear({prior_year_same_weekday})",
        month_of_year=f"month({day})",
        month_name=f"date_format({day}, 'MMMM')",
        month_name_short=f"date_format({day}, 'MMM')",
        month_start_date=trunc_to_month(day),
        month_end_date=f"last_day({day})",
        prior_year_month_start_date=trunc_to_month(prior_year_date),
        prior_year_month_end_date=f"last_day({prior_year_date})",
        quarter_of_year=f"quarter({day})",
        quarter_start_date=f"trunc({day}, 'QUARTER')",
        quarter_end_date=f"add_months(trunc({day}, 'QUARTER'), 3) - 1",
        year_number=f"year({day})",
        year_start_date=f"trunc({day}, 'YEAR')",
        year_end_date=f"make_date(year({day}), 12, 31)",
    )
