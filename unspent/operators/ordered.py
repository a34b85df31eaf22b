"""Ordered window functions that stay parallel under key skew.

Spark sends all rows of a window partition to one task. Here a hot key is range-partitioned into
consecutive *slices*. Each slice is windowed independently and then merged with the carry-over, the
aggregate of the preceding slices, so results match a plain window exactly. Without hot keys, a plain
window is used.

``Timeline`` finds slice boundaries by sampling and supports any ordering. ``RankedWindows`` slices by
an existing row number, so it also supports access to neighbouring rows, such as lag and lead.

The number of slices per shuffle partition is small and fixed, and the partition count is chosen to keep
tasks small. This bounds all collected or broadcast data: the sample, the boundaries and the carry-overs.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, sequence, when

from unspent.functions.columns import add_columns, project, aggregate_by
from unspent.operators.relational import join_null_safe, materialize
from unspent.operators.sizing import SkewProbe, estimate_shuffle_partitions

SLICE_COLUMN = "_slice"
NULLS_LAST = " NULLS LAST"

# SQL templates that merge a slice's partial result with the carry-over from preceding slices.
_MERGE_TEMPLATES = {
    "sum": "coalesce({own} + {carried}, {own}, {carried})",
    "min": "least({own}, {carried})",
    "max": "greatest({own}, {carried})",
}


@dataclass(frozen=True)
class _KeyedOrder:
    key: str
    order: tuple[str, ...]
    hot_keys: tuple = ()
    slice_rows: int = 1

    @property
    def groups(self) -> list[str]:
        """The partition columns, which must be preserved between steps."""
        return [self.key, SLICE_COLUMN] if self.hot_keys else [self.key]

    def window(self, within: Sequence[str] = ()) -> str:
        """Return the SQL window spec for one slice, optionally subpartitioned by the ``within`` columns."""
        return f"PARTITION BY {', '.join([*self.groups, *within])} ORDER BY {', '.join(self.order)}"

    def _running(
        self, df: DataFrame, exprs: Mapping[str, str], within: Sequence[str], how: str
    ) -> DataFrame:
        aggregates = {name: f"{how}({expr})" for name, expr in exprs.items()}
        running_window = f"OVER ({self.window(within)} ROWS UNBOUNDED PRECEDING)"
        partial_df = add_columns(
            df,
            **{
                name: f"{aggregate} {running_window}"
                for name, aggregate in aggregates.items()
            },
        )
        if not self.hot_keys:
            return partial_df

        partition_cols = [*self.groups, *within]
        carry_cols = {name: f"_carried_{name}" for name in exprs}
        preceding_window = (
            f"OVER (PARTITION BY {', '.join([self.key, *within])} ORDER BY {SLICE_COLUMN}"
            " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        )
        carry_df = project(
            aggregate_by(df.filter(self._is_hot()), partition_cols, **aggregates),
            *partition_cols,
            **{carry_cols[name]: f"{how}({name}) {preceding_window}" for name in exprs},
        ).dropna(how="all", subset=list(carry_cols.values()))
        merged_cols = {
            name: F.expr(
                _MERGE_TEMPLATES[how].format(own=name, carried=carry_cols[name])
            )
            for name in exprs
        }
        # Materialize the carry-overs, or the input would appear twice in the plan and double with each chained call.
        with_carry_df = join_null_safe(
            partial_df, broadcast(materialize(carry_df)), partition_cols, "left"
        )
        return with_carry_df.withColumns(merged_cols).drop(*carry_cols.values())

    def _is_hot(self) -> Column:
        key = col(self.key)
        in_hot_keys = key.isin([value for value in self.hot_keys if value is not None])
        return (
            key.isNull() | in_hot_keys
            if None in self.hot_keys
            else key.isNotNull() & in_hot_keys
        )


@dataclass(frozen=True)
class RankedWindows(_KeyedOrder):
    """Windows whose single ``order`` column is the row number within each key."""

    def running(
        self,
        df: DataFrame,
        *,
        within: Sequence[str] = (),
        how: str = "sum",
        **exprs: str,
    ) -> DataFrame:
        """Like ``Timeline.running``, but needs no prior call to ``spread``."""
        if not self.hot_keys:
            return self._running(df, exprs, within, how)
        return self._running(
            df.withColumn(SLICE_COLUMN, self._slice_at(0)), exprs, within, how
        ).drop(SLICE_COLUMN)

    def neighbours(self, df: DataFrame, reach: int, **exprs: str) -> DataFrame:
        """Add columns computed ``OVER (self.window())`` that read at most ``reach`` preceding or following rows.

        Row numbers must have no gaps. Rows near a slice boundary are replicated to the adjacent slice.
        """
        if not self.hot_keys:
            return add_columns(df, **exprs)
        replicated_df = df.withColumn(
            SLICE_COLUMN,
            explode(sequence(self._slice_at(-reach), self._slice_at(reach))),
        )
        return (
            add_columns(replicated_df, **exprs)
            .filter(col(SLICE_COLUMN) == self._slice_at(0))
            .drop(SLICE_COLUMN)
        )

    def _slice_at(self, offset: int) -> Column:
        slice_index = F.expr(
            f"greatest({self.order[0]} + {offset}, 0) DIV {self.slice_rows}"
        )
        return when(self._is_hot(), slice_index).otherwise(0)


@dataclass(frozen=True)
class Timeline(_KeyedOrder):
    """Windows over each key's rows, sorted by an ``order`` in which only exact duplicates may tie.

    The order is ascending, and each of its expressions may end in ``NULLS LAST``. After one call to
    ``spread``, the rows need no further shuffle for ``drop_copies``, ``running`` or ``join``. Slice
    boundaries affect only load balancing, never results, so a timeline can be reused for any DataFrame
    with the same key and order.
    """

    cuts: DataFrame | None = None
    most_cuts: int = 0
    has_hot_copies: bool = False
    n_partitions: int = 1

    @classmethod
    def measure(cls, df: DataFrame, key: str, order_by: Sequence[str]) -> "Timeline":
        """Detect hot keys and their slice boundaries. Counts and samples ``df`` unless it is small."""
        n_partitions = estimate_shuffle_partitions(df)
        unsliced = cls(key, tuple(order_by))
        probe = SkewProbe.of(df, n_partitions)
        if probe is None:
            return unsliced
        samples_df = aggregate_by(
            probe.sample, [key], points=f"sort_array(collect_list({unsliced._point()}))"
        )
        boundaries_df = project(
            samples_df.filter(f"size(points) >= {probe.hot_from}"),
            key,
            _cuts=f"array_distinct(filter(points, (point, n) -> n > 0 AND n % {probe.per_slice} = 0))",
            n_cuts="size(_cuts)",
            has_copies=f"n_cuts < (size(points) - 1) DIV {probe.per_slice}",
        )
        boundaries = boundaries_df.toArrow()
        if not boundaries.num_rows:
            return unsliced
        return replace(
            unsliced,
            hot_keys=tuple(boundaries[key].to_pylist()),
            slice_rows=probe.slice_rows,
            cuts=broadcast(
                project(
                    df.sparkSession.createDataFrame(boundaries, boundaries_df.schema),
                    key,
                    "_cuts",
                )
            ),
            most_cuts=max(boundaries["n_cuts"].to_pylist()),
            has_hot_copies=any(boundaries["has_copies"].to_pylist()),
            n_partitions=n_partitions,
        )

    def without_null_key(self) -> "Timeline":
        """Return the timeline for the same data with null keys filtered out."""
        hot_keys = tuple(value for value in self.hot_keys if value is not None)
        return (
            replace(self, hot_keys=hot_keys)
            if hot_keys
            else Timeline(self.key, self.order)
        )

    def ranking(self, rank_col: str) -> RankedWindows:
        """Return ``RankedWindows`` for the same non-null keys, ordered by the row number in ``rank_col``."""
        return RankedWindows(
            self.key, (rank_col,), self.without_null_key().hot_keys, self.slice_rows
        )

    def apart(self, transform: Callable[..., DataFrame], *dfs: DataFrame) -> DataFrame:
        """Run ``transform(timeline, *dfs)`` separately for hot and regular keys, so only hot keys incur slicing.

        Hot-key rows are materialized once, so computing their carry-overs doesn't rescan the other rows.
        """
        if not self.hot_keys:
            return transform(self, *dfs)
        regular_df = transform(
            Timeline(self.key, self.order), *(df.filter(~self._is_hot()) for df in dfs)
        )
        hot_df = transform(
            self, *(materialize(df.filter(self._is_hot())) for df in dfs)
        )
        return regular_df.unionByName(hot_df.drop(SLICE_COLUMN))

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition by key and slice.

        Exact duplicates can't be split across slices, so they are deduplicated first if they would fill one.
        """
        if not self.hot_keys:
            return df.repartition(self.key)
        sliced_df = self._with_slice(df.distinct() if self.has_hot_copies else df)
        # Set the partition count explicitly: one key's rows compress so well that AQE would coalesce the slices.
        return sliced_df.repartition(self.n_partitions, *self.groups)

    def drop_copies(
        self, df: DataFrame, identity: Sequence[str], within: Sequence[str] = ()
    ) -> DataFrame:
        """Deduplicate the output of ``spread``. Rows that share the ``identity`` columns must be exact duplicates."""
        matches_previous = " AND ".join(
            f"{name} = lag({name}) OVER ({self.window(within)})" for name in identity
        )
        return (
            add_columns(df, _is_copy=matches_previous)
            .filter("_is_copy IS NOT TRUE")
            .drop("_is_copy")
        )

    def running(
        self,
        df: DataFrame,
        *,
        within: Sequence[str] = (),
        how: str = "sum",
        **exprs: str,
    ) -> DataFrame:
        """Add the running sum, min or max of each expression per key, including the current row.

        ``df`` must be partitioned by ``spread``. ``within`` restarts the aggregate for each group of those
        columns. Each group that spans a slice boundary adds a carry-over, so only a few groups may overlap
        at any point in the sort order.
        """
        return self._running(df, exprs, within, how)

    def number(
        self, df: DataFrame, rank_col: str, identity: Sequence[str] = ()
    ) -> DataFrame:
        """Add a 1-based row number per key, deduplicating on ``identity`` first if given."""
        partitioned_df = self.spread(df)
        deduplicated_df = (
            self.drop_copies(partitioned_df, identity) if identity else partitioned_df
        )
        return self.running(deduplicated_df, **{rank_col: "1"}).drop(SLICE_COLUMN)

    def join(
        self,
        df: DataFrame,
        other_df: DataFrame,
        on: Sequence[str] = (),
        how: str = "inner",
    ) -> DataFrame:
        """Run a salted join on the key and ``on`` columns, replicating ``other_df`` to each slice of a hot key."""
        if self.hot_keys:
            df = df if SLICE_COLUMN in df.columns else self._with_slice(df)
            all_slices = F.expr("explode(sequence(0, coalesce(array_size(_cuts), 0)))")
            other_df = (
                join_null_safe(other_df, self.cuts, [self.key], "left")
                .withColumn(SLICE_COLUMN, all_slices)
                .drop("_cuts")
            )
        return df.join(other_df, [*self.groups, *on], how)

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Add the slice index: the number of the key's boundaries at or before the row, found by binary search."""
        if not self.hot_keys:
            return df
        df = add_columns(
            join_null_safe(df, self.cuts, [self.key], "left"),
            _point=self._point(),
            **{SLICE_COLUMN: "0"},
        )
        for step in (
            2**power for power in reversed(range(self.most_cuts.bit_length()))
        ):
            is_past_boundary = f"get(_cuts, {SLICE_COLUMN} + {step - 1}) <= _point"
            df = df.withColumn(
                SLICE_COLUMN,
                F.expr(f"{SLICE_COLUMN} + IF({is_past_boundary}, {step}, 0)"),
            )
        return df.drop("_cuts", "_point")

    def _point(self) -> str:
        """Return the SQL expression for a row's sort key as a single comparable struct."""
        parts = []
        for expression in self.order:
            value = expression.removesuffix(NULLS_LAST)
            parts += [value] if value == expression else [f"({value}) IS NULL", value]
        fields = ", ".join(f"'by_{i}', {part}" for i, part in enumerate(parts))
        return f"named_struct({fields})"


def add_row_number(
    df: DataFrame, key: str, order_by: Sequence[str], rank_col: str
) -> DataFrame:
    """Add a 1-based row number per key, materializing ``df`` first so an expensive input is computed only once."""
    df = materialize(df)
    return Timeline.measure(df, key, order_by).number(df, rank_col)
