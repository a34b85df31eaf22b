"""Discounted state values of a Markov reward process."""

import numpy as np
from pyspark.sql import DataFrame

from unspent.functions.columns import project, aggregate_by
from unspent.operators.relational import create_small_dataframe

# The dense coefficient matrix takes 200 MB at this many states.
MAX_STATES = 5000


def solve_discounted_values(
    transitions_df: DataFrame, discount: float, max_states: int = MAX_STATES
) -> DataFrame:
    """Solve ``value(state) = reward + discount * sum(chance * value(next_state))`` exactly for every ``state``.

    The system is solved on the driver, so the states must be a bounded set, such as plan sizes,
    that doesn't grow with the data volume.

    Args:
        transitions_df: One row per transition, with ``state``, its ``reward``, ``next_state`` and the
            probability ``chance``. A next state that is null or has no row of its own has value zero.
        discount: The discount factor per step, in [0, 1).
        max_states: The maximum number of states. Exceeding it raises ``ValueError``.
    """
    if not 0 <= discount < 1:
        raise ValueError(f"discount must be at least 0 and below 1, not {discount}")
    rewards = dict(
        aggregate_by(transitions_df, ["state"], reward="max(reward)").take(
            max_states + 1
        )
    )
    if len(rewards) > max_states:
        raise ValueError(f"the chain has more than {max_states} states")

    spark = transitions_df.sparkSession
    state_type = transitions_df.schema["state"].dataType.simpleString()
    state_index_df = create_small_dataframe(
        spark, enumerate(rewards), f"source int, state {state_type}"
    )
    indexed_df = transitions_df.join(state_index_df, "state").join(
        project(state_index_df, target="source", next_state="state"), "next_state"
    )
    source, target, probability = (
        column.to_numpy()
        for column in indexed_df.select("source", "target", "chance").toArrow()
    )
    coefficients = np.identity(len(rewards))
    np.subtract.at(coefficients, (source, target), discount * probability)
    values = np.linalg.solve(coefficients, np.array(list(rewards.values())))
    return create_small_dataframe(
        spark,
        zip(rewards, values.tolist(), strict=True),
        f"state {state_type}, value double",
    )
