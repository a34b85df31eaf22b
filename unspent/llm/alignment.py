"""Local alignment of word sequences (Smith and Waterman, 1981)."""

from dataclasses import dataclass

import numpy as np

# Each cell packs its alignment's start offset into this many low bits, and its score into the bits above.
_START_BITS = 32


@dataclass(frozen=True)
class Aligner:
    """Word-level aligner. A match scores ``match``, a substitution costs ``mismatch``, and an indel costs ``gap``."""

    match: int = 2
    mismatch: int = 1
    gap: int = 1

    def align(self, query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
        """Return the score of the best local alignment of ``query``, and its start and end offsets in ``passage``."""
        match, mismatch, gap = (
            weight << _START_BITS for weight in (self.match, self.mismatch, self.gap)
        )
        initial_row = np.arange(len(passage) + 1)
        gap_costs = gap * initial_row
        row, best = initial_row, (0, 0, 0)
        for word in query:
            cells = np.maximum(initial_row, row - gap)
            np.maximum(
                cells[1:],
                row[:-1] + np.where(passage == word, match, -mismatch),
                out=cells[1:],
            )
            # With a linear gap penalty, one running maximum handles gaps of every length along the row.
            row = np.maximum.accumulate(cells + gap_costs) - gap_costs
            end = int(row.argmax())
            score, start = divmod(int(row[end]), 2**_START_BITS)
            if score > best[0]:
                best = score, start, end
        return best
