"""Table names and partitioning for the published models."""

from pyspark.sql import SparkSession

from unspent.sources.table import Table

CYCLES = "student_paid_hours"
STUDENTS = "dim_student"
LEDGER = "lesson_allocations"
MART = "student_breakage_daily"

# Maps each model that grows over time to the source column for its monthly partitions.
MONTH_PARTITION_SOURCES = {
    CYCLES: "valid_from",
    LEDGER: "booked_at",
    MART: "cycle_end_date",
}


def model_table(spark: SparkSession, name: str, output_dir: str | None = None) -> Table:
    """Return a model's table in ``output_dir``, or in a new temporary directory if none is given."""
    return Table.named(
        spark, name, output_dir, by_month_of=MONTH_PARTITION_SOURCES.get(name)
    )
