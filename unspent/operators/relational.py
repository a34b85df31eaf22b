"""Small additions to the DataFrame API."""

import uuid
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from unspent.session import setting
from unspent.sources.files import create_scratch_folder

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, where: str = "true"
) -> DataFrame:
    """Join using null-safe equality, keeping the join key columns from ``left``."""
    aliases = {name: f"_right_{name}" for name in on}
    key_conditions = [f"{name} <=> {alias}" for name, alias in aliases.items()]
    condition = expr(" AND ".join([*key_conditions, f"({where})"]))
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def materialize(df: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back, using ``scratch_dir`` or a new shared scratch folder.

    Unlike a cache, the result survives executor loss, so upstream shuffle files are cleaned up
    immediately. Spark also gets accurate size statistics, and broadcasts the result only if it is small.
    """
    spark = df.sparkSession
    path = (
        f"{scratch_dir or create_scratch_folder(spark, 'step')}/rows-{uuid.uuid4().hex}"
    )
    with setting(spark, SHUFFLE_CLEANUP_SETTING, "true"):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Uses Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
