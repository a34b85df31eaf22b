"""Key lookups and upserts whose cost scales with the number of keys rather than the table size."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from unspent.functions.columns import add_columns, project, aggregate_by
from unspent.operators.changes import top_n_per_key
from unspent.operators.membership import prefilter_by_keys, restricted
from unspent.sources.table import Table

MAX_PUSHDOWN_KEYS = 256


class BatchKeys:
    """Lookup keys taken from an integer column of a batch.

    A small key set is pushed down to the Parquet scan, which then reads only the matching pages of a
    sorted table. A large set would touch most pages anyway, so it is joined instead. Both return the same rows.
    """

    def __init__(self, df: DataFrame, column: str) -> None:
        self._column = column
        self._with_null = project(df, column)
        self._all = self._with_null.dropna()
        self._first = [
            value for (value,) in self._all.distinct().take(MAX_PUSHDOWN_KEYS + 1)
        ]

    def among(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that match a non-null key."""
        if len(self._first) > MAX_PUSHDOWN_KEYS:
            return restricted(df, self._all, self._column)
        return df.filter(self._condition)

    def covering(self, df: DataFrame) -> DataFrame:
        """Prefilter ``df`` to rows that match a key, including null. May keep false positives to avoid a shuffle."""
        candidates_df = df.filter(f"{self._column} IS NULL OR {self._condition}")
        return (
            prefilter_by_keys(candidates_df, self._with_null, self._column)
            if len(self._first) > MAX_PUSHDOWN_KEYS
            else candidates_df
        )

    @cached_property
    def _condition(self) -> str:
        """The pushdown predicate: equality checks for a small key set, or a min/max range for a large one."""
        if len(self._first) > MAX_PUSHDOWN_KEYS:
            bounds = aggregate_by(
                self._all,
                [],
                lowest=f"min({self._column})",
                highest=f"max({self._column})",
            ).first()
            return f"{self._column} >= {bounds.lowest:d}L AND {self._column} <= {bounds.highest:d}L"
        # Parquet prunes an IN list only by its min/max range, but evaluates each branch of an OR.
        return (
            " OR ".join(f"{self._column} = {value:d}L" for value in self._first)
            or "false"
        )


class UpsertTable(Table):
    """A merge-on-read table for streaming upserts. Batches append rows, and the latest row per ``key`` is current.

    Superseded rows are dropped when appends are merged, and ``compact`` removes all of them.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]) -> None:
        super().__init__(spark, path, sorted_by=key)

    def begin(self, df: DataFrame) -> None:
        """Write the table's initial rows, before the first batch."""
        self.replace(add_columns(df, batch_id="-1L"))

    def put(self, df: DataFrame, batch_id: int) -> None:
        """Upsert the rows of a batch."""
        self.append(add_columns(df, batch_id=f"{batch_id}L"), batch_id=batch_id)

    def current(self, keys: BatchKeys | None = None, placed: bool = False) -> DataFrame:
        """Return the latest row per key, optionally filtered to ``keys``.

        If ``placed``, repartition by the first key column only, so that windows over it need no further shuffle.
        """
        df = keys.among(self.read()) if keys else self.read()
        return self._condensed(
            df.repartition(self.sorted_by[0]) if placed else df
        ).drop("batch_id")

    def _condensed(self, df: DataFrame) -> DataFrame:
        return top_n_per_key(df, self.sorted_by, "batch_id DESC")
