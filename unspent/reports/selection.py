"""User-selected dashboard filters."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, last_day, lit

from unspent.sources.table import MONTH_PARTITION_COLUMN

# Maps each segment filter to the column it applies to.
FILTER_COLUMNS = {
    "countries": "country_code",
    "personas": "persona",
    "channels": "acquisition_channel",
    "plan_sizes": "hours_purchased",
}


@dataclass(frozen=True)
class Selection:
    """Dashboard filter values. An empty list or a missing date disables that filter.

    Attributes:
        month: Any day of the month in which the cycles end.
        cohort_week: Any day of the Monday-to-Sunday week in which the cycles start.
        countries: Country codes. All string filters use exact matching.
        personas: Personas.
        channels: Acquisition channels.
        plan_sizes: Hours per payment, compared numerically.
    """

    month: date | None = None
    cohort_week: date | None = None
    countries: Sequence[str] = ()
    personas: Sequence[str] = ()
    channels: Sequence[str] = ()
    plan_sizes: Sequence[float] = ()

    def of_students(self, df: DataFrame) -> DataFrame:
        """Filter student or mart rows by country, persona and channel."""
        for name in ("countries", "personas", "channels"):
            if selected_values := list(getattr(self, name)):
                df = df.filter(col(FILTER_COLUMNS[name]).isin(selected_values))
        return df

    def in_segments(self, df: DataFrame) -> DataFrame:
        """Filter mart rows by country, persona, channel and plan size."""
        if self.plan_sizes:
            # Cast to the column's type to allow predicate pushdown. Sizes the type cannot represent match nothing.
            sizes_in_range = (
                size for size in self.plan_sizes if size is not None and abs(size) < 1e8
            )
            size_literals = [
                lit(Decimal(f"{size:.2f}")).cast("decimal(10,2)")
                for size in sizes_in_range
                if round(size, 2) == size
            ]
            df = df.filter(col("hours_purchased").isin(size_literals))
        return self.of_students(df)

    def in_month(self, df: DataFrame) -> DataFrame:
        """Filter mart rows to the selected segments and cycle end month."""
        if self.month:
            month_start = lit(self.month.replace(day=1))
            has_partition_col = MONTH_PARTITION_COLUMN in df.columns
            df = df.filter(
                col(
                    MONTH_PARTITION_COLUMN if has_partition_col else "cycle_end_date"
                ).between(month_start, last_day(month_start))
            )
        return self.in_segments(df)

    def in_cohort(self, df: DataFrame) -> DataFrame:
        """Filter mart rows to the selected segments and cycle start week, regardless of end date."""
        if self.cohort_week:
            week_start = self.cohort_week - timedelta(self.cohort_week.weekday())
            df = df.filter(
                col("cycle_start_date").between(week_start, week_start + timedelta(6))
            )
        return self.in_segments(df)


NO_FILTERS = Selection()
