"""Helpers for comparing Spark results with reference SQL queries and with each other."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from unspent.sources.schemas import COLUMNS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in COLUMNS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')"
                )
        return pa.table(connection.sql(sql))


def _sort_table(table: pa.Table) -> pa.Table:
    sort_columns = sorted(
        table.schema, key=lambda column: pa.types.is_floating(column.type)
    )
    return table.sort_by([(column.name, "ascending") for column in sort_columns])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    schemas = [
        [(column.name, str(column.type)) for column in table.schema]
        for table in (actual, expected)
    ]
    assert (
        schemas[0] == schemas[1]
    ), f"columns differ: {schemas[0]} against {schemas[1]}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for column in actual.schema:
        left, right = actual[column.name], expected[column.name]
        if pa.types.is_floating(column.type):
            matches = np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9, equal_nan=True
            )
            matches &= left.is_null().to_numpy() == right.is_null().to_numpy()
        elif left.equals(right):
            continue
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(left.to_pylist(), right.to_pylist(), strict=True)
                ]
            )
        if not matches.all():
            index = int(np.argmin(matches))
            actual_row = actual.slice(index, 1).to_pylist()
            expected_row = expected.slice(index, 1).to_pylist()
            raise AssertionError(
                f"{column.name} differs in {np.sum(~matches)} rows, first {actual_row} instead of {expected_row}"
            )
