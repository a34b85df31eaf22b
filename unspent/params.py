"""Run parameters. Results never depend on the system clock."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass, fields
from datetime import date

# The calendar is broadcast, so its length is capped at 100 years.
MAX_CALENDAR_DAYS = 36_525


@dataclass(frozen=True)
class Params:
    """The parameters that, together with the input data, fully determine a run's results.

    Attributes:
        as_of: The logical date of the run. Timestamps are compared with midnight at the start of it.
        cycle_days: Number of days before a payment's hours expire.
        pace_switch_day: First day of a cycle on which predictions use the cycle's own usage pace.
        commission_rate: Fraction of the value of used hours that is retained as revenue.
        calendar_start: First day that can appear in a daily table.
        calendar_end: Last day that can appear in a daily table.
    """

    as_of: date = date(2026, 4, 17)
    cycle_days: int = 28
    pace_switch_day: int = 15
    commission_rate: float = 0.20
    calendar_start: date = date(2024, 1, 1)
    calendar_end: date = date(2027, 12, 31)

    def __post_init__(self) -> None:
        if self.cycle_days < 1:
            raise ValueError(f"cycle_days must be at least 1, not {self.cycle_days}")
        if not 0 <= self.commission_rate <= 1:
            raise ValueError(
                f"commission_rate must lie between 0 and 1, not {self.commission_rate}"
            )
        if not 0 <= (self.calendar_end - self.calendar_start).days < MAX_CALENDAR_DAYS:
            raise ValueError(
                f"the calendar must hold between 1 and {MAX_CALENDAR_DAYS} days"
            )

    @property
    def last_date(self) -> date:
        """The last date covered by the daily tables."""
        return min(self.as_of, self.calendar_end)

    def as_text(self) -> dict[str, str]:
        """Serialize the parameters to strings for storage in table properties."""
        return {name: str(value) for name, value in asdict(self).items()}

    @classmethod
    def from_text(cls, serialized: Mapping[str, str]) -> "Params":
        """Parse the output of ``as_text``. Omitted parameters use their defaults."""
        parsers = {
            field.name: date.fromisoformat if field.type is date else field.type
            for field in fields(cls)
        }
        return cls(**{name: parsers[name](value) for name, value in serialized.items()})


DEFAULT_PARAMS = Params()
