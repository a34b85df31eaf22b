"""Staging: rename and cast raw columns to the schema used by downstream models.

Raw payments and lessons can contain duplicates. The ``cast_raw_*`` functions keep them because
the core models deduplicate during a sort they already need, which saves a shuffle of the largest
tables. The staged views have one row per id.
"""

from pyspark.sql import DataFrame

from unspent.functions.columns import project
from unspent.sources.schemas import STUDENT_ATTRIBUTES


def stage_students(raw_students: DataFrame) -> DataFrame:
    """Return one row per student, leaving string attributes unchanged."""
    return project(
        raw_students,
        "student_id",
        "CAST(join_ts AS TIMESTAMP_NTZ) AS joined_at",
        *STUDENT_ATTRIBUTES,
    )


def cast_raw_payments(raw_payments: DataFrame, *extra_columns: str) -> DataFrame:
    """Cast raw payments to the staging schema, keeping duplicates and any ``extra_columns``."""
    return project(
        raw_payments,
        "payment_id",
        "student_id",
        *extra_columns,
        paid_at="CAST(payment_ts AS TIMESTAMP_NTZ)",
        hours_purchased="CAST(hours AS DECIMAL(10, 2))",
        price_per_hour_usd="CAST(price_per_hour_usd AS DECIMAL(12, 4))",
    )


def find_oversized_payments(raw_payments: DataFrame) -> DataFrame:
    """Return payments whose hours or amount overflow the cycle table's types. All have ``abs(hours) >= 1000000``."""
    candidates = raw_payments.filter("hours >= 1000000 OR hours <= -1000000")
    hours = "try_cast(hours AS DECIMAL(10, 2))"
    amount = "hours * coalesce(price_per_hour_usd, 0)"
    return candidates.filter(
        f"{hours} IS NULL OR try_cast({amount} AS DECIMAL(18, 4)) IS NULL"
    )


def cast_raw_lessons(raw_lessons: DataFrame, *extra_columns: str) -> DataFrame:
    """Cast raw lessons to the staging schema, keeping duplicates and any ``extra_columns``."""
    return project(
        raw_lessons,
        "lesson_id",
        "student_id",
        *extra_columns,
        booked_at="CAST(booking_ts AS TIMESTAMP_NTZ)",
        hours_booked="CAST(hours_booked AS DECIMAL(10, 2))",
    )


def stage_payments(raw_payments: DataFrame) -> DataFrame:
    """Deduplicate raw payments and cast them to the staging schema."""
    return cast_raw_payments(raw_payments.distinct())


def stage_lessons(raw_lessons: DataFrame) -> DataFrame:
    """Deduplicate raw lessons and cast them to the staging schema."""
    return cast_raw_lessons(raw_lessons.distinct())
