"""Minimizer-based text segmentation, which groups all occurrences of a long substring without sorting the corpus.

A *window* is any substring of a fixed byte length. Its *key* (minimizer) is the minimum hash of its
*anchors*, the shorter substrings it contains, so equal windows have equal keys at any position. Adjacent
windows usually share a key, and each such run forms a *segment*. Each window belongs to exactly one segment.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from unspent.llm.ragged import (
    GOLDEN_RATIO_64,
    Ragged,
    enumerate_rows,
    mix64,
    to_struct_array,
    is_run_start,
)
from unspent.llm.text import uint64_windows, utf8_bytes
from unspent.llm.workers import BLOCK_BYTES

# Limit the windows per segment so that their bitmask fits in one long.
MAX_WINDOWS = 64


@dataclass(frozen=True)
class Segmenter:
    """Splits texts into segments using a window size of ``window`` bytes, which must be at least 8."""

    window: int

    def __post_init__(self) -> None:
        if self.window < 8:
            raise ValueError(f"a window needs at least 8 bytes, not {self.window}")

    def keys(self, texts: pa.Array) -> pa.Array:
        """Return the ``key`` of each text's segments in order, and whether a window may repeat ``within`` each."""
        chunks = []
        for block in utf8_bytes(texts).blocks(BLOCK_BYTES):
            keys, _, _, has_repeated_anchor = self._segments(block)
            chunks.append(
                keys.lists(
                    to_struct_array(
                        key=keys.values.view(np.int64), within=has_repeated_anchor
                    )
                )
            )
        return pa.concat_arrays(chunks)

    def extract(self, texts: pa.Array, segment_indices: pa.ListArray) -> pa.Array:
        """Return the ``key``, ``start`` and ``bytes`` of each text's segments listed in ``segment_indices``."""
        chunks, row_offset = [], 0
        for block in utf8_bytes(texts).blocks(BLOCK_BYTES):
            requested = Ragged.of_lists(segment_indices.slice(row_offset, len(block)))
            row_offset += len(block)
            keys, starts, ends, _ = self._segments(block)
            text_idx, data = requested.owners(), block.values.tobytes()
            flat_idx = keys.offsets[text_idx] + requested.values
            bounds = zip(
                starts[flat_idx].tolist(), ends[flat_idx].tolist(), strict=True
            )
            segments = to_struct_array(
                key=keys.values[flat_idx].view(np.int64),
                start=starts[flat_idx] - block.offsets[text_idx],
                bytes=pa.array([data[start:end] for start, end in bounds], pa.binary()),
            )
            chunks.append(requested.lists(segments))
        return pa.concat_arrays(chunks)

    def _segments(
        self, texts: Ragged
    ) -> tuple[Ragged, np.ndarray, np.ndarray, np.ndarray]:
        """Return segment keys grouped by text, start and end offsets in the block, and repeated-anchor flags."""
        anchors, keys = self._hashes(texts.values)
        has_window = np.ones(len(keys), bool)
        text_idx, offset_from_end = enumerate_rows(
            np.minimum(texts.lengths, self.window - 1)
        )
        has_window[texts.offsets[1:][text_idx] - offset_from_end - 1] = False
        bounds = np.append(
            np.flatnonzero(is_run_start(keys) | is_run_start(has_window)), len(keys)
        )

        # A run of equal keys extends past its first anchor, or beyond MAX_WINDOWS windows, only in periodic text.
        run_idx, split_idx = enumerate_rows(
            -(-np.diff(bounds) // MAX_WINDOWS) * has_window[bounds[:-1]]
        )
        first = bounds[run_idx] + split_idx * MAX_WINDOWS
        last = np.minimum(first + MAX_WINDOWS, bounds[run_idx + 1]) - 1
        anchor_ends = np.flatnonzero(anchors == keys)
        has_repeated_anchor = np.searchsorted(anchor_ends, last) > np.searchsorted(
            anchor_ends, first
        )
        return (
            Ragged(keys[first], np.searchsorted(first, texts.offsets)),
            first,
            last + self.window,
            has_repeated_anchor,
        )

    def _hashes(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the anchor hash and window key at every position, even where they extend past the end of a text."""
        anchor_length = max(self.window - MAX_WINDOWS + 1, self.window // 3, 8)
        n_anchors = self.window - anchor_length + 1
        chunk_hashes = mix64(
            uint64_windows(
                np.concatenate([data, np.zeros(self.window, np.uint8)])
            ).copy()
        )
        n_positions = len(data) + n_anchors - 1
        anchors = chunk_hashes[anchor_length - 8 :][:n_positions].copy()
        for shift in range(0, anchor_length - 8, 8):
            anchors *= GOLDEN_RATIO_64
            anchors += chunk_hashes[shift:][:n_positions]
        minimizers, n_covered = anchors, 1
        while n_covered < n_anchors:
            step = min(n_covered, n_anchors - n_covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            n_covered += step
        return anchors[: len(data)], minimizers
