"""Skew-tolerant semi, anti and lookup joins.

Small key sets are broadcast, as are large sets of integer keys that fit into few enough bitmaps.
Otherwise the join is salted: a hot key's rows are distributed across many tasks, and that key is
replicated to each of them. Rows ruled out by a Bloom filter on the keys bypass the salted join.
Key comparisons are null-safe.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from unspent.functions.columns import project, aggregate_by, total
from unspent.operators.relational import join_null_safe, materialize
from unspent.operators.sizing import (
    SLICES_PER_PARTITION,
    SkewProbe,
    estimate_size_bytes,
    is_broadcastable,
    fits_in_task,
    get_min_hot_rows,
    get_shuffle_partitions,
    get_small_bytes_threshold,
)

# Each bitmap covers 64 consecutive integers. Null gets its own bitmap, indexed after that of the largest bigint.
KEYS_PER_BITMAP = 64
BITMAP_BYTES = 16
NULL_BITMAP_INDEX = 2**63 // KEYS_PER_BITMAP

# A Bloom filter with a higher false positive rate is not worth applying.
MAX_FALSE_POSITIVE_RATE = 0.5


def restricted(rows: DataFrame, to: DataFrame, *key: str) -> DataFrame:
    """Semi join ``rows`` with ``to`` on ``key``. ``rows`` may be sampled, so it should be cheap to read."""
    return _filter_by_keys(rows, project(to, *key), key, "left_semi")


def excluding(rows: DataFrame, others: DataFrame, *key: str) -> DataFrame:
    """Anti join ``rows`` with ``others`` on ``key``. ``rows`` may be sampled, as in ``restricted``."""
    return _filter_by_keys(rows, project(others, *key), key, "left_anti")


def prefilter_by_keys(rows: DataFrame, to: DataFrame, *key: str) -> DataFrame:
    """Apply ``restricted`` if it needs no shuffle of ``rows``; otherwise return ``rows`` unchanged.

    Use this only before steps that ignore unmatched rows.
    """
    filtered_df = _try_broadcast_filter(rows, project(to, *key), key, "left_semi")
    return rows if filtered_df is None else filtered_df


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    *key: str,
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with few rows per key. ``how`` is ``inner`` or any kind of left join.

    Hot keys are detected by sampling ``rows``. If ``rows`` is expensive to compute, pass a DataFrame
    with a similar key distribution as ``like`` to sample instead.
    """
    if is_broadcastable(table):
        return join_null_safe(rows, table, key, how)
    return _join_with_salt(
        rows,
        _hint_shuffle_hash_if_small(table),
        key,
        how,
        _estimate_hot_key_slices(rows if like is None else like, key),
    )


def join_key_totals(
    rows: DataFrame, totals_df: DataFrame, *key: str, how: str = "inner"
) -> DataFrame:
    """Like ``join_lookup``, but detects hot keys from the per-key ``count`` in ``totals_df`` instead of sampling."""
    if is_broadcastable(totals_df):
        return join_null_safe(rows, totals_df, key, how)
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    min_hot_rows = get_min_hot_rows(rows.sparkSession)
    hot_keys_df = totals_df.filter(col("count") >= min_hot_rows).select(
        xxhash64(*key), "count"
    )
    top_keys = hot_keys_df.orderBy(desc("count")).take(n_partitions)
    slice_counts = {
        key_hash: min(SLICES_PER_PARTITION * n_rows // min_hot_rows, n_partitions)
        for key_hash, n_rows in top_keys
    }
    return _join_with_salt(
        rows, _hint_shuffle_hash_if_small(totals_df), key, how, slice_counts
    )


def _hint_shuffle_hash_if_small(table: DataFrame) -> DataFrame:
    """Hint a shuffle hash join, which sorts neither side, if each partition of ``table`` fits in a task.

    Assumes few rows per key, so that the partitions are evenly sized.
    """
    return (
        table.hint("shuffle_hash")
        if fits_in_task(table, get_shuffle_partitions(table.sparkSession))
        else table
    )


def _filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    if (filtered_df := _try_broadcast_filter(rows, keys_df, key, how)) is not None:
        return filtered_df
    distinct_keys_df = _hint_shuffle_hash_if_small(keys_df.distinct())
    slice_counts = _estimate_hot_key_slices(rows, key)
    if (bloom_split := _split_by_candidate_keys(rows, keys_df, key)) is None:
        return _join_with_salt(rows, distinct_keys_df, key, how, slice_counts)
    candidates_df, unmatched_df = bloom_split
    filtered_df = _join_with_salt(
        candidates_df, distinct_keys_df, key, how, slice_counts
    )
    return filtered_df if how == "left_semi" else filtered_df.unionByName(unmatched_df)


def _split_by_candidate_keys(
    rows: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame] | None:
    """Split ``rows`` into possible matches and definite non-matches using a Bloom filter on ``keys_df``.

    Returns None if the key types differ or no broadcastable filter is selective enough.
    """
    n_bitmaps = get_small_bytes_threshold(keys_df.sparkSession) // BITMAP_BYTES
    if not n_bitmaps or project(rows, *key).dtypes != keys_df.dtypes:
        return None
    key_hash = f"xxhash64({', '.join(key)})"
    bitmap_index = f"pmod(shiftright({key_hash}, 12), {n_bitmaps})"
    bitmask = f"(shiftleft(1L, {key_hash} & 63) | shiftleft(1L, shiftright({key_hash}, 6) & 63))"
    bitmaps_df = materialize(
        aggregate_by(
            keys_df, [f"{bitmap_index} AS _bitmap_no"], _bits=f"bit_or({bitmask})"
        )
    )
    false_positive_rate_df = aggregate_by(
        bitmaps_df, [], share=f"{total('pow(bit_count(_bits) / 64, 2)')} / {n_bitmaps}"
    )
    if false_positive_rate_df.first().share > MAX_FALSE_POSITIVE_RATE:
        return None
    might_match = expr(f"{bitmap_index} = _bitmap_no AND (~_bits & {bitmask}) = 0")
    return rows.join(broadcast(bitmaps_df), might_match, "left_semi"), rows.join(
        broadcast(bitmaps_df), might_match, "left_anti"
    )


def _try_broadcast_filter(
    rows: DataFrame, keys_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame | None:
    """Return a broadcast semi or anti join, or None if the keys can't be broadcast directly or as bitmaps."""
    max_bytes = get_small_bytes_threshold(keys_df.sparkSession)
    is_integer_key = len(key) == 1 and all(
        dict(df.dtypes)[key[0]] in ("int", "bigint") for df in (rows, keys_df)
    )
    if (
        is_integer_key
        and 0 < max_bytes < estimate_size_bytes(keys_df) * KEYS_PER_BITMAP
    ):
        bigint_key = f"CAST({key[0]} AS BIGINT)"
        bitmap_index = f"coalesce(shiftright({bigint_key}, 6), {NULL_BITMAP_INDEX})"
        bitmask = f"shiftleft(1L, coalesce({bigint_key} & 63, 0))"
        bitmaps_df = materialize(
            aggregate_by(
                keys_df, [f"{bitmap_index} AS _bitmap_no"], _bits=f"bit_or({bitmask})"
            )
        )
        if bitmaps_df.count() * BITMAP_BYTES <= max_bytes:
            return rows.join(
                broadcast(bitmaps_df),
                expr(f"{bitmap_index} = _bitmap_no AND (_bits & {bitmask}) != 0"),
                how,
            )
    return (
        join_null_safe(rows, broadcast(keys_df), key, how)
        if fits_in_task(keys_df)
        else None
    )


def _join_with_salt(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    how: str,
    slice_counts: dict[int, int],
) -> DataFrame:
    if not slice_counts:
        return join_null_safe(rows, table, key, how)
    is_hot = xxhash64(*key).isin(list(slice_counts))
    n_salts = max(slice_counts.values())
    # Salt by input partition id: it also distributes exact duplicates and is stable across task retries.
    salted_df = rows.withColumn(
        "_salt", when(is_hot, spark_partition_id() % n_salts).otherwise(0)
    )
    all_salts = explode(sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0)))
    return join_null_safe(
        salted_df, table.withColumn("_salt", all_salts), [*key, "_salt"], how
    ).drop("_salt")


def _estimate_hot_key_slices(rows: DataFrame, key: Sequence[str]) -> dict[int, int]:
    """Map each hot key's hash to its estimated slice count. There is at most one entry per shuffle partition."""
    probe = SkewProbe.of(rows)
    if probe is None:
        return {}
    hot_keys_df = (
        probe.sample.groupBy(xxhash64(*key))
        .count()
        .filter(col("count") >= probe.hot_from)
    )
    return {
        key_hash: n_sampled // probe.per_slice
        for key_hash, n_sampled in hot_keys_df.collect()
    }
