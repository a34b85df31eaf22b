"""Ragged arrays: variable-length sequences in one flat array, so NumPy can vectorize over a block of documents."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# ``Ragged.tally`` packs a row index and a value of this many bits into one 64-bit sort key.
TALLY_BITS = 52
MAX_BLOCK_ROWS = 2 ** (63 - TALLY_BITS)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash on unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_rows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's row index and position within its row, given the row lengths."""
    row_idx = np.repeat(np.arange(len(lengths)), lengths)
    return row_idx, np.arange(len(row_idx)) - lengths_to_offsets(lengths)[row_idx]


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> "Ragged":
        """Build a ragged array from a numeric Arrow list array. Null lists become empty rows."""
        return cls(
            lists.flatten().to_numpy(),
            lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end]
            for start, end in zip(self.offsets[:-1], self.offsets[1:], strict=True)
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def with_values(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and new values."""
        return Ragged(values, self.offsets)

    def places(self, mask: np.ndarray) -> "Ragged":
        """Return the flat indices where ``mask`` is true, grouped by row."""
        indices = np.flatnonzero(mask)
        return Ragged(indices, np.searchsorted(indices, self.offsets))

    def runs(self, mask: np.ndarray) -> tuple["Ragged", np.ndarray]:
        """Return the flat start and exclusive end indices of maximal runs of true ``mask`` values within rows."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        return (
            self.places(mask & ~continues_run[:-1]),
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        )

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Return ``runs`` as lists of ``(start, end)`` relative to the start of each row."""
        starts, ends = self.runs(mask)
        row_offsets = self.offsets[starts.owners()]
        return starts.lists(
            to_struct_array(start=starts.values - row_offsets, end=ends - row_offsets)
        )

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce ``values`` per row, using this array's offsets. Empty rows reduce to 0."""
        non_empty = self.lengths > 0
        result = np.zeros(len(self), np.result_type(values, np.int64))
        result[non_empty] = ufunc.reduceat(
            values, self.offsets[:-1][non_empty], dtype=result.dtype
        )
        return result

    def ngrams(self, n: int, without: int | None = None) -> "Ragged":
        """Hash the n-grams of each row. Values and hashes are unsigned 64-bit integers.

        If given, ``without`` is the position of a value to skip in each n-gram, as an offset after the first.
        """
        hashes = self.values * GOLDEN_RATIO_64
        in_bounds = np.ones(len(self.values), bool)
        for shift in range(1, n):
            if shift != without:
                hashes[:-shift] ^= self.values[shift:]
                hashes *= GOLDEN_RATIO_64
            in_bounds[self.offsets[1:][self.lengths >= shift] - shift] = False
        return Ragged(
            hashes[in_bounds], lengths_to_offsets(np.maximum(self.lengths - n + 1, 0))
        )

    def buckets(self, bits: int) -> "Ragged":
        """Map hashes to bucket indices using their top ``bits`` bits."""
        return self.with_values((self.values >> (64 - bits)).view(np.int64))

    def tally(self, *others: "Ragged") -> tuple["Ragged", np.ndarray]:
        """Return the distinct ``buckets`` and their counts per row of a block, across this array and ``others``."""
        keys = np.concatenate(
            [array.owners() << TALLY_BITS | array.values for array in (self, *others)]
        )
        keys.sort()
        run_starts = np.flatnonzero(is_run_start(keys))
        distinct_keys = keys[run_starts]
        offsets = np.searchsorted(distinct_keys >> TALLY_BITS, np.arange(len(self) + 1))
        return Ragged(distinct_keys & (2**TALLY_BITS - 1), offsets), np.diff(
            run_starts, append=len(keys)
        )

    def blocks(self, max_values: int) -> Iterator["Ragged"]:
        """Yield blocks of consecutive rows with at most ``max_values`` values. An oversized row gets its own block."""
        start = 0
        while start < len(self):
            max_end = (
                np.searchsorted(self.offsets, self.offsets[start] + max_values, "right")
                - 1
            )
            end = min(max(max_end, start + 1), start + MAX_BLOCK_ROWS)
            offsets = self.offsets[start : end + 1]
            yield Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])
            start = end

    def lists(self, values: pa.Array | None = None) -> pa.ListArray:
        """Convert the rows, or ``values`` with the same offsets, to Arrow lists. Hashes become signed for Spark."""
        if values is None:
            values = pa.array(
                self.values.view(np.int64)
                if self.values.dtype == np.uint64
                else self.values
            )
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length columns into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
