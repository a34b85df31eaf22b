"""A running total that is clamped to a lower and upper bound after every step.

No window function computes ``total = min(high, max(low, total + change))``, since each result depends
on the previous one. However, consecutive steps compose into a single step, which allows a parallel
prefix scan: steps are grouped into small blocks, each block is reduced to one step, and a recursive
pass over the blocks gives each block's opening total. No group ever holds more than one block,
regardless of how many steps a key has.
"""

from pyspark.sql import DataFrame

from unspent.functions.columns import add_columns, project, aggregate_by
from unspent.operators.relational import materialize

BLOCK_SIZE = 128


def _apply_step_sql(total: str, step: str) -> str:
    return f"least(greatest({total} + {step}.change, {step}.low), {step}.high)"


_COMPOSE_BLOCK_SQL = f"""
    aggregate(
        slice(steps, 2, {BLOCK_SIZE}),
        named_struct('change', steps[0].change, 'low', steps[0].low, 'high', steps[0].high),
        (run, step) -> named_struct(
            'change', run.change + step.change,
            'low', {_apply_step_sql("run.low", "step")},
            'high', {_apply_step_sql("run.high", "step")}))
"""
_BLOCK_RUNNING_TOTALS_SQL = f"""
    aggregate(steps, array(opening), (totals, step) -> array_append(totals, {_apply_step_sql("element_at(totals, -1)", "step")}))
"""


def add_clamped_running_total(
    steps_df: DataFrame, key: str, position_col: str, last_position: int
) -> DataFrame:
    """Add ``total_before`` and ``total_after`` to each step. Every key's total starts at 0.

    Args:
        steps_df: Rows with the non-null bigint columns ``change``, ``low`` and ``high``, ``low <= high``.
        key: The column to partition by; must not be null.
        position_col: The column to order by: non-negative integers, unique per key, gaps allowed.
        last_position: An upper bound on ``position_col``. Determines the recursion depth.
    """
    fields = ", ".join(
        [
            position_col,
            *(name for name in steps_df.columns if name not in (key, position_col)),
        ]
    )
    sorted_steps = f"sort_array(collect_list(struct({fields})))"
    if last_position < BLOCK_SIZE:
        blocks_df = aggregate_by(steps_df, [key], steps=sorted_steps, opening="0L")
    else:
        blocks_df = materialize(
            aggregate_by(
                steps_df,
                [key, f"{position_col} DIV {BLOCK_SIZE} AS block"],
                steps=sorted_steps,
            )
        )
        block_steps_df = project(
            blocks_df, key, "block", f"inline(array({_COMPOSE_BLOCK_SQL}))"
        )
        block_totals_df = add_clamped_running_total(
            block_steps_df, key, "block", last_position // BLOCK_SIZE
        )
        blocks_df = blocks_df.join(
            project(block_totals_df, key, "block", opening="total_before"),
            [key, "block"],
        )
    with_totals_df = add_columns(blocks_df, totals=_BLOCK_RUNNING_TOTALS_SQL)
    exploded_df = project(
        with_totals_df, key, "totals", "posexplode(steps) AS (n, step)"
    )
    return project(
        exploded_df,
        key,
        "step.*",
        total_before="totals[n]",
        total_after="totals[n + 1]",
    )
