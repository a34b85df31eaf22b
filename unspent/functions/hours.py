"""Exact arithmetic on hours.

Input hours have two decimal places. Windows and aggregates sum them as integer hundredths, which is
as exact as a decimal sum but, unlike a decimal sum, stays in 64-bit integers.
"""

HOURS = "DECIMAL(18, 4)"
DOLLARS = "DECIMAL(28, 6)"


def to_hundredths(hours: str) -> str:
    """Convert decimal hours to integer hundredths of an hour."""
    return f"CAST(({hours}) * 100 AS BIGINT)"


def to_hours(hundredths: str) -> str:
    """Convert hundredths of an hour to exact decimal hours."""
    return f"CAST(({hundredths}) * 0.01 AS {HOURS})"


def to_dollars(amount: str) -> str:
    """Cast an amount to the decimal type shared by all exact dollar columns."""
    return f"CAST({amount} AS {DOLLARS})"


def plan_label(hours: str) -> str:
    """Format a plan size without trailing decimal zeros, such as '8' or '7.5'."""
    return f"trim(TRAILING '.' FROM trim(TRAILING '0' FROM CAST({hours} AS STRING)))"
