"""Helpers for building input tables from inline test data."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from unspent.models.graph import Models
from unspent.params import DEFAULT_PARAMS, Params
from unspent.sources.schemas import COLUMNS, get_schema_ddl

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(12,4)": pa.decimal128(12, 4),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}


def _coerce_value(value: object, dtype: str) -> object:
    if isinstance(value, str) and dtype in ("timestamp_ntz", "date"):
        return (date if dtype == "date" else datetime).fromisoformat(value)
    return (
        Decimal(str(value))
        if value is not None and dtype.startswith("decimal")
        else value
    )


def to_arrow_table(table: str, rows: Iterable[Sequence]) -> pa.Table:
    """Convert rows to Arrow using the table's schema. Accepts ISO strings for dates and timestamps, and numbers for decimals."""
    columns = COLUMNS[table].items()
    records = [
        {
            name: _coerce_value(value, dtype)
            for (name, dtype), value in zip(columns, row, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(
        records, pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in columns)
    )


def to_dataframe(
    spark: SparkSession, table: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Convert rows to a DataFrame using the table's schema."""
    return spark.createDataFrame(to_arrow_table(table, rows), get_schema_ddl(table))


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write each table as ``<name>.parquet`` and return the data directory."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(to_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def deliver(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Add a new file to each table's ``<name>.parquet`` directory and return the parent data directory."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            to_arrow_table(name, rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(data_dir)


def student(
    student_id: int, country: str | None = "ES", persona: str | None = "relocator"
) -> tuple:
    """Build a ``raw_students`` row."""
    return student_id, "2025-01-01", country, "Paid", persona, "english"


def build_models(
    spark: SparkSession,
    payments: Iterable[Sequence] = (),
    lessons: Iterable[Sequence] = (),
    students: Iterable[Sequence] = (student(1),),
    params: Params = DEFAULT_PARAMS,
) -> Models:
    """Build the models from the given raw rows."""
    tables = {
        "raw_students": students,
        "raw_payments": payments,
        "raw_lessons": lessons,
    }
    return Models(
        {name: to_dataframe(spark, name, rows) for name, rows in tables.items()}, params
    )


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the selected columns as tuples, sorted ascending with nulls first."""
    rows = [tuple(row) for row in df.selectExpr(*columns or ["*"]).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
