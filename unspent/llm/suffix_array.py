"""Enhanced suffix array construction and maximal repeat search (Abouelhoda, Kurtz and Ohlebusch, 2004).

An enhanced suffix array is a pair: ``order`` lists the suffixes in sorted order, and ``lcp[i]`` is
the length of the longest common prefix (LCP) of the suffixes ``order[i - 1]`` and ``order[i]``.
"""

import numpy as np

from unspent.llm.ragged import is_run_start


def sort_by_doubling(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build an enhanced suffix array by prefix doubling. The last symbol must be a unique sentinel.

    Each round doubles the prefix length and sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    order = np.arange(size)
    tied = np.arange(size)
    rank = np.zeros(size, np.int64)
    keys, ranks_by_round = symbols, []
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = suffixes = order[tied][key_order]
        is_group_start = is_run_start(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start)
        still_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes] * size + rank[suffixes + 2 ** len(ranks_by_round)]
        ranks_by_round.append(rank.astype(np.int32))

    lcp = np.zeros(size, np.int64)
    for level, ranks in reversed(list(enumerate(ranks_by_round))):
        lcp[1:] += (
            ranks[order[:-1] + lcp[1:]] == ranks[order[1:] + lcp[1:]]
        ) * 2**level
    return order, lcp


def sort_padded(
    suffixes: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build an enhanced suffix array from short suffixes, given as rows of a byte matrix padded with 0xFF."""
    order = np.argsort(suffixes.view(f"S{suffixes.shape[1]}").ravel())
    suffixes = suffixes[order]
    lengths = lengths[order]
    is_mismatch = suffixes[1:] != suffixes[:-1]
    match_lengths = np.where(
        is_mismatch.any(axis=1), is_mismatch.argmax(axis=1), suffixes.shape[1]
    )
    lcp = np.zeros(len(order), np.int64)
    lcp[1:] = np.minimum(match_lengths, np.minimum(lengths[1:], lengths[:-1]))
    return order, lcp


def maximal_repeats(
    lcp: np.ndarray, prev_symbols: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find repeats of at least ``min_length`` that cannot be extended left or right.

    ``prev_symbols[i]`` is the symbol preceding the suffix ``order[i]``, or negative if there is none.
    Returns arrays ``start, end, length``, where ``order[start:end]`` lists a repeat's occurrences.

    A stack-based scan traverses the LCP interval tree bottom-up. Every interval is right-maximal,
    and is also left-maximal unless all its suffixes are preceded by the same symbol.
    """
    is_left_diverse = is_run_start(prev_symbols) | (prev_symbols < 0)
    meets_min_length = lcp >= min_length
    # Skip subtrees whose suffixes all have the same preceding symbol, as they contain no maximal repeat.
    subtree = np.cumsum(~meets_min_length)
    depth = np.append(
        lcp
        * (
            meets_min_length
            & np.isin(
                subtree, subtree[meets_min_length & is_left_diverse], kind="table"
            )
        ),
        0,
    )

    intervals, stack = [], [(0, 0)]
    change_points = np.flatnonzero(is_run_start(depth))[1:]
    for position, new_length in zip(
        change_points.tolist(), depth[change_points].tolist(), strict=True
    ):
        start = position - 1
        while stack[-1][1] > new_length:
            start, length = stack.pop()
            intervals.append((start, position, length))
        if stack[-1][1] < new_length:
            stack.append((start, new_length))

    start, end, length = np.array(intervals, np.int64).reshape(-1, 3).T
    n_left_diverse = np.cumsum(is_left_diverse)
    is_maximal = n_left_diverse[end - 1] > n_left_diverse[start]
    return start[is_maximal], end[is_maximal], length[is_maximal]
