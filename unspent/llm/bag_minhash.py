"""BagMinHash signatures of multisets (Ertl, 2018).

Each element has a Poisson process of rate 1 for every weight level 1, 2, 3 and so on, with each
point assigned to a random component. A bag includes the points of an element's levels up to its
weight, and its signature is the earliest included point in each component. Two bags then agree
in a component with a probability equal to their weighted Jaccard similarity.

There are two optimisations. First, the level ranges 1, 2, 3-4, 5-8, ... each run as one process,
with random bits assigning each point to a level, so a weight ``w`` needs ``log2(w) + 1``
processes. Second, a process stops early once it exceeds the maximum of its bag's signature, which
usually happens after one point.
"""

import numpy as np

from unspent.llm.ragged import GOLDEN_RATIO_64, Ragged, enumerate_rows, mix64

MAX_POINTS_PER_ROUND = 128


def compute_signatures(elements: Ragged, weights: np.ndarray, size: int) -> np.ndarray:
    """Return ``size`` 32-bit values for each bag of distinct ``elements`` with positive integer ``weights``."""
    element, tier = enumerate_rows(np.frexp(weights - 1)[1] + 1)
    levels_below = (1 << tier) >> 1
    n_levels = np.maximum(levels_below, 1)
    n_included = weights[element] - levels_below
    seed = mix64(
        elements.values[element].view(np.uint64) * GOLDEN_RATIO_64
        + tier.view(np.uint64)
    )
    bag = elements.owners()[element]

    min_times = np.full((len(elements), size), np.inf)
    elapsed, n_drawn = np.zeros(len(seed)), 0
    while len(seed):
        n_points = min(n_drawn + 1, MAX_POINTS_PER_ROUND)
        time_hash = mix64(
            seed
            + GOLDEN_RATIO_64
            * np.arange(n_drawn, n_drawn + n_points, dtype=np.uint64)[:, None]
        )
        position_hash = mix64(time_hash + GOLDEN_RATIO_64)
        n_drawn += n_points

        uniform = ((time_hash >> 11).view(np.int64) + 0.5) * 2.0**-53
        times = elapsed - np.cumsum(np.log(uniform), axis=0) / n_levels
        component = (((position_hash >> 32) * np.uint64(size)) >> 32).view(np.int64)
        # The low bits select a level uniformly at random within the range.
        is_included = (position_hash.view(np.int64) & (n_levels - 1)) < n_included
        np.minimum.at(
            min_times.ravel(),
            (bag * size + component).ravel(),
            np.where(is_included, times, np.inf).ravel(),
        )

        active = np.flatnonzero(times[-1] < min_times.max(axis=1)[bag])
        elapsed, seed, bag, n_levels, n_included = (
            state[active] for state in (times[-1], seed, bag, n_levels, n_included)
        )
    # Casting to single precision hides last-bit differences in logarithm results across processors.
    return min_times.astype(np.float32).view(np.uint32)
