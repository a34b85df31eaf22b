"""Load a CSV export into the raw tables."""

from pyspark.sql import DataFrame

from unspent.functions.columns import project
from unspent.operators.changes import top_n_per_key
from unspent.operators.relational import union_all
from unspent.session import run_concurrently
from unspent.sources.csv_export import LINE_COLUMNS, parse_lines
from unspent.sources.raw import RawTables
from unspent.sources.schemas import COLUMNS, RAW_TABLES, get_id_column
from unspent.sources.table import Table

QUARANTINE_TABLE = "quarantined_lines"


def get_valid_rows(lines_df: DataFrame, table: str) -> DataFrame:
    """Return one parsed row for each well-formed line of the raw ``table``."""
    return project(
        parse_lines(lines_df, table).filter("reason IS NULL"), *COLUMNS[table]
    )


def get_deduplicated_rows(lines_df: DataFrame, table: str) -> DataFrame:
    """Return one row per non-null id, keeping the first valid line. Downstream models require unique ids."""
    valid_df = parse_lines(lines_df, table).filter(
        f"reason IS NULL AND {get_id_column(table)} IS NOT NULL"
    )
    return project(
        top_n_per_key(valid_df, [get_id_column(table)], "line_id"), *COLUMNS[table]
    )


def get_rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the malformed lines unchanged, with their rejection reason."""
    return union_all(
        project(
            parse_lines(lines_df, table).filter("reason IS NOT NULL"),
            *LINE_COLUMNS,
            "reason",
            "bad_column",
        )
        for table in RAW_TABLES
    )


def load_export(lines_df: DataFrame, output_dir: str) -> RawTables:
    """Overwrite the three raw tables and the quarantine table in ``output_dir``, ready for a build."""
    spark = lines_df.sparkSession

    def write_table(name: str) -> None:
        df = (
            get_rejected_lines(lines_df)
            if name == QUARANTINE_TABLE
            else get_deduplicated_rows(lines_df, name)
        )
        Table.named(spark, name, output_dir).replace(df)

    run_concurrently(spark, write_table, [*RAW_TABLES, QUARANTINE_TABLE])
    return RawTables(spark, output_dir)
