"""Wrappers around ``selectExpr`` and ``agg`` that take ``alias="expression"`` keyword arguments."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def _alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [f"{expression} AS `{name}`" for name, expression in expressions.items()]


def to_named_columns(**expressions: str) -> list[Column]:
    """Convert ``name="expression"`` pairs to aliased columns."""
    return [expr(expression) for expression in _alias_expressions(expressions)]


def project(df: DataFrame, /, *kept: str, **expressions: str) -> DataFrame:
    """Select the ``kept`` columns followed by the named expressions."""
    return df.selectExpr(*kept, *_alias_expressions(expressions))


def add_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Append new columns. An expression may reference aliases defined before it."""
    return project(df, "*", **expressions)


def aggregate_by(
    df: DataFrame, group_keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Group by the given columns or expressions and compute the named aggregates."""
    return df.groupBy(*map(expr, group_keys)).agg(*to_named_columns(**aggregates))


def unpivot_expr(label_col: str, value_col: str, expressions: Mapping[str, str]) -> str:
    """Return a ``stack`` expression that emits one ``(label_col, value_col)`` row per named expression."""
    pairs = ", ".join(
        f"'{name}', {expression}" for name, expression in expressions.items()
    )
    return f"stack({len(expressions)}, {pairs}) AS ({label_col}, {value_col})"


def total(expression: str) -> str:
    """Return a sum expression that yields 0 for empty or all-null input."""
    return f"coalesce(sum({expression}), 0)"
