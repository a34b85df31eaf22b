"""Date expressions. All times are wall-clock values, so none depends on the session's time zone."""

from datetime import date


def date_literal(day: date) -> str:
    """Format a date as a SQL literal."""
    return f"DATE '{day.isoformat()}'"


def midnight(day: date) -> str:
    """Return a timestamp literal for the start of the day."""
    return f"TIMESTAMP_NTZ '{day.isoformat()} 00:00:00'"


def days(count: int) -> str:
    """Return an interval literal of ``count`` 24-hour days."""
    return f"INTERVAL {count:d} DAYS"


def date_of(timestamp: str) -> str:
    """Cast a timestamp to a date."""
    return f"CAST({timestamp} AS DATE)"


def ceil_to_date(timestamp: str) -> str:
    """Return the date of the first midnight at or after a timestamp."""
    return f"date_add({date_of(f'{timestamp} - INTERVAL 1 MICROSECOND')}, 1)"


def trunc_to_month(day: str) -> str:
    """Truncate a date or timestamp to the first day of its month."""
    return f"trunc({date_of(day)}, 'MONTH')"


def iso_week_start(day: str) -> str:
    """Truncate a date to the start of its ISO week. Used for cohorts."""
    return f"trunc({day}, 'WEEK')"


def sunday_week_start(day: str) -> str:
    """Truncate a date to the start of its Sunday-to-Saturday week. Used by the mart."""
    return f"date_sub({day}, dayofweek({day}) - 1)"
