"""Partition-local detection of maximal repeats across short pieces of text.

A piece is identified by ``piece_key`` and ``piece``. It has its content in ``bytes``, its number of copies in
the corpus in ``n``, and the position of its first copy in ``first``. Pieces that share a window have the same key.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from unspent.llm.ragged import (
    GOLDEN_RATIO_64,
    Ragged,
    enumerate_rows,
    mix64,
    lengths_to_offsets,
    to_struct_array,
    is_run_start,
)
from unspent.llm.segments import MAX_WINDOWS
from unspent.llm.suffix_array import maximal_repeats, sort_padded
from unspent.llm.text import uint64_windows, utf8_bytes

PIECES_PER_SORT = 1024

_POSITION_TYPE = "struct<doc: long, version: long, start: long>"
OCCURRENCES_SCHEMA = f"piece_key long, piece long, offset long, length long, n_occurrences long, first {_POSITION_TYPE}"
COVERAGE_SCHEMA = (
    f"piece_key long, piece long, first {_POSITION_TYPE}, at_first long, elsewhere long"
)


@dataclass(frozen=True)
class RepeatGroups:
    """All occurrences of the maximal repeats in a batch of ``pieces``, grouped by repeat.

    Parallel arrays hold each occurrence's ``repeat``, ``piece``, ``offset`` and ``length``. ``is_first`` marks
    whether its first copy is the repeat's earliest occurrence in the corpus.
    """

    pieces: pa.RecordBatch
    min_length: int
    repeat: np.ndarray
    piece: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    is_first: np.ndarray

    @classmethod
    def of(cls, pieces: pa.RecordBatch, min_length: int) -> "RepeatGroups":
        """Build an enhanced suffix array over the pieces and scan its LCP interval tree."""
        texts = utf8_bytes(pieces["bytes"])
        width = texts.lengths.max()
        padded = np.full((len(texts), width + MAX_WINDOWS), 0xFF, np.uint8)
        padded[np.arange(padded.shape[1]) < texts.lengths[:, None]] = texts.values

        # Use one suffix per window. Add a duplicated piece's first suffix twice so the whole piece counts as a repeat.
        piece_idx, offset = enumerate_rows(texts.lengths - min_length + 1)
        is_duplicated = pieces["n"].to_numpy() > 1
        may_repeat = _is_repeat_candidate(texts, piece_idx, offset, min_length) | (
            is_duplicated[piece_idx] & (offset == 0)
        )
        piece_idx = piece_idx[may_repeat]
        offset = offset[may_repeat]
        n_windows = len(piece_idx)
        duplicated_idx = np.flatnonzero(is_duplicated)
        piece_idx = np.append(piece_idx, duplicated_idx)
        offset = np.append(offset, np.zeros_like(duplicated_idx))
        suffixes = sliding_window_view(padded, width, axis=1)[piece_idx, offset]
        order, lcp = sort_padded(suffixes, texts.lengths[piece_idx] - offset)
        preceding_bytes = np.where(
            offset > 0, padded[piece_idx, offset - 1].astype(np.int16), -1
        )
        interval_starts, interval_ends, lengths = maximal_repeats(
            lcp, preceding_bytes[order], min_length
        )

        repeat_idx, occurrence_idx = enumerate_rows(interval_ends - interval_starts)
        suffix_idx = order[interval_starts[repeat_idx] + occurrence_idx]
        repeat_idx = repeat_idx[suffix_idx < n_windows]
        suffix_idx = suffix_idx[suffix_idx < n_windows]
        piece_idx = piece_idx[suffix_idx]
        offset = offset[suffix_idx]
        position = _encode_positions(pieces)[piece_idx] + offset
        is_first = (
            position
            == np.minimum.reduceat(
                position, lengths_to_offsets(np.bincount(repeat_idx))[:-1]
            )[repeat_idx]
        )
        return cls(
            pieces,
            min_length,
            repeat_idx,
            piece_idx,
            offset,
            lengths[repeat_idx],
            is_first,
        )

    def occurrences(self) -> pa.RecordBatch:
        """Return one ``OCCURRENCES_SCHEMA`` row per occurrence, with its repeat's corpus count and first position."""
        doc, version, start = (
            field.to_numpy()[self.piece] for field in self.pieces["first"].flatten()
        )
        earliest_idx = np.flatnonzero(self.is_first)[self.repeat]
        corpus_counts = np.bincount(
            self.repeat, self.pieces["n"].to_numpy()[self.piece]
        ).astype(np.int64)
        return pa.record_batch(
            {
                "piece_key": self.pieces["piece_key"].take(self.piece),
                "piece": self.pieces["piece"].take(self.piece),
                "offset": self.offset,
                "length": self.length,
                "n_occurrences": corpus_counts[self.repeat],
                "first": to_struct_array(
                    doc=doc, version=version, start=start + self.offset
                ).take(earliest_idx),
            }
        )

    def coverage(self) -> pa.RecordBatch:
        """Return one ``COVERAGE_SCHEMA`` row per piece that contains a repeat.

        Two bitmasks mark the windows covered by any occurrence after a repeat's first: ``at_first`` for the
        piece's first copy and ``elsewhere`` for its other copies.
        """
        n_unused_bits = (MAX_WINDOWS + self.min_length - 1 - self.length).view(
            np.uint64
        )
        window_masks = (np.uint64(2**MAX_WINDOWS - 1) >> n_unused_bits).view(
            np.int64
        ) << self.offset
        at_first, elsewhere = np.zeros((2, len(self.pieces)), np.int64)
        np.bitwise_or.at(at_first, self.piece, window_masks * ~self.is_first)
        np.bitwise_or.at(elsewhere, self.piece, window_masks)
        cols = {name: self.pieces[name] for name in ("piece_key", "piece", "first")}
        return pa.record_batch(
            {**cols, "at_first": at_first, "elsewhere": elsewhere}
        ).filter(pa.array(elsewhere != 0))


def iter_repeat_groups(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[RepeatGroups]:
    """Find repeats in pieces sorted by key, processing them in chunks that never split a key."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) > PIECES_PER_SORT:
            keys = buffer["piece_key"].to_numpy()
            end = np.searchsorted(keys, keys[PIECES_PER_SORT - 1], "right")
            if end == len(keys):
                break
            yield RepeatGroups.of(buffer[:end], min_length)
            buffer = buffer[end:]
    if buffer:
        yield RepeatGroups.of(buffer, min_length)


def _is_repeat_candidate(
    texts: Ragged, piece_idx: np.ndarray, offset: np.ndarray, window: int
) -> np.ndarray:
    """Flag windows whose prefix and suffix hash matches another's. The rest are in no LCP interval and skip sorting."""
    chunks = uint64_windows(texts.values)
    start = texts.offsets[piece_idx] + offset
    bits = len(piece_idx).bit_length() + 3
    buckets = (
        mix64(chunks[start] * GOLDEN_RATIO_64 + chunks[start + window - 8])
        >> (64 - bits)
    ).view(np.int64)
    return np.bincount(buckets)[buckets] > 1


def _encode_positions(pieces: pa.RecordBatch) -> np.ndarray:
    """Encode each piece's first position as an integer in corpus order. Spark strings are under 2 ** 32 bytes."""
    doc, version, start = (field.to_numpy() for field in pieces["first"].flatten())
    order = np.lexsort([version, doc])
    rank = np.empty(len(doc), np.int64)
    rank[order] = np.cumsum(is_run_start(doc[order]) | is_run_start(version[order]))
    return rank << 32 | start
