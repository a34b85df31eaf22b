"""Strict line-by-line parsing of raw table CSV exports.

Spark's CSV reader is permissive: it accepts stray quotes, padded numbers, exponents and dates
without a time. Billing records must either load exactly or be quarantined with a reason, so each
line and field is validated against regexes derived from the declared schema before casting.
"""

from pyspark.sql import DataFrame, SparkSession

from unspent.functions.columns import add_columns, project, aggregate_by
from unspent.operators.relational import materialize, union_all
from unspent.sources.files import HadoopPath
from unspent.sources.schemas import COLUMNS, RAW_TABLES

LINE_COLUMNS = tuple(COLUMNS["export_lines"])

# Matches a quoted field (quotes escaped by doubling) or an unquoted one. Possessive quantifiers prevent backtracking.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'

# Required text format for each type. Range and date validity are checked by the cast.
_TYPE_PATTERNS = {
    "bigint": r"-?[0-9]+",
    "int": r"-?[0-9]+",
    "decimal": r"-?[0-9]+(\.[0-9]+)?",
    "timestamp_ntz": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?",
}


def read_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read and materialize the lines of a directory's CSV files, using the ``export_lines`` schema.

    Each raw table is either a ``<table>.csv`` file or a ``<table>`` directory. Large files are read as
    parallel splits, so a line's number is its position in its split plus the line count of earlier splits.
    """

    def read_table_lines(table: str) -> DataFrame:
        path = f"{export_dir}/{table}"
        return project(
            spark.read.text(
                path if HadoopPath(spark, path).exists() else f"{path}.csv"
            ),
            file_name=f"'{table}/' || _metadata.file_name",
            piece="_metadata.file_block_start",
            serial="monotonically_increasing_id()",
            line_text="value",
        )

    lines = union_all(map(read_table_lines, RAW_TABLES))
    split_offsets = add_columns(
        aggregate_by(
            lines, ["file_name", "piece"], last_serial="max(serial)", n_lines="count(*)"
        ),
        last_id="sum(n_lines) OVER (ORDER BY file_name, piece)",
        last_no="sum(n_lines) OVER (PARTITION BY file_name ORDER BY piece)",
    )
    numbered_lines = project(
        lines.join(split_offsets, ["file_name", "piece"]),
        "last_id - (last_serial - serial) AS line_id",
        "file_name",
        "CAST(last_no - (last_serial - serial) AS INT) AS line_no",
        "line_text",
    )
    return materialize(numbered_lines)


def parse_lines(lines: DataFrame, table: str) -> DataFrame:
    """Parse a table's lines into typed columns, skipping headers and empty lines.

    ``reason`` is null for a valid line, 'shape' for malformed fields or a wrong field count, and
    'value' if a field is invalid for its type. ``bad_column`` names the first invalid field.
    """
    columns = COLUMNS[table]
    records = lines.filter(
        f"startswith(file_name, '{table}/') AND line_no <> 1 AND line_text <> ''"
    )
    tokenized = _with_column_evaluated_once(
        records, "texts", _split_fields_sql(len(columns))
    )
    struct_args = ", ".join(
        f"'{name}', {_cast_field_sql(f'texts[{i}]', data_type)}"
        for i, (name, data_type) in enumerate(columns.items())
    )
    invalid_field_cases = " ".join(
        f"WHEN texts[{i}] <> '' AND typed.{name} IS NULL THEN '{name}'"
        for i, name in enumerate(columns)
    )
    return project(
        _with_column_evaluated_once(tokenized, "typed", f"named_struct({struct_args})"),
        *LINE_COLUMNS,
        "typed.*",
        bad_column=f"CASE {invalid_field_cases} END",
        reason="CASE WHEN texts IS NULL THEN 'shape' WHEN bad_column IS NOT NULL THEN 'value' END",
    )


def _split_fields_sql(n_fields: int) -> str:
    """Build SQL that splits a line into unquoted fields, or returns null if the line is malformed.

    Most lines contain no quotes and take a fast path.
    """
    split_expr = "split(line_text, ',')"
    line_pattern = ",".join([f"(?:{_FIELD_PATTERN})"] * n_fields)
    unquote_expr = """IF(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    return rf"""
        CASE WHEN NOT contains(line_text, '"') THEN IF(size({split_expr}) = {n_fields}, {split_expr}, NULL)
             WHEN line_text RLIKE r'\A{line_pattern}\z'
             THEN transform(regexp_extract_all(line_text || ',', r'({_FIELD_PATTERN}),'), field -> {unquote_expr}) END
    """


def _cast_field_sql(field_expr: str, data_type: str) -> str:
    """Build SQL that casts a field to ``data_type``, or returns null if the field is empty or invalid."""
    if data_type == "string":
        return f"nullif({field_expr}, '')"
    pattern = _TYPE_PATTERNS[data_type.partition("(")[0]]
    return rf"IF({field_expr} RLIKE r'\A{pattern}\z', try_cast({field_expr} AS {data_type}), NULL)"


def _with_column_evaluated_once(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column through a generator, so downstream filters reuse it instead of re-evaluating it."""
    return add_columns(df, **{name: f"explode(array({expression}))"})
