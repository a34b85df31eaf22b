"""Character and word operations on blocks of texts stored as ragged arrays of UTF-8 bytes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from unspent.llm.ragged import (
    GOLDEN_RATIO_64,
    Ragged,
    enumerate_rows,
    mix64,
    lengths_to_offsets,
)

# Mask n sets all but the first n of eight bytes to 0xFF, which never occurs in UTF-8.
_PADDING_MASKS = np.array([2**64 - 2 ** (8 * n) for n in range(9)], np.uint64)


def utf8_bytes(texts: pa.Array) -> Ragged:
    """Convert an Arrow string or binary array to a ragged byte array. Nulls become empty rows."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return Ragged(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(texts: Ragged) -> pa.LargeBinaryArray:
    """Convert a ragged byte array to an Arrow binary array without copying."""
    buffers = [None, pa.py_buffer(texts.offsets), pa.py_buffer(texts.values)]
    return pa.Array.from_buffers(pa.large_binary(), len(texts), buffers)


def to_lowercase(texts: Ragged) -> Ragged:
    """Lowercase the texts, including non-ASCII letters."""
    return utf8_bytes(pc.utf8_lower(to_binary_array(texts).view(pa.large_string())))


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_code_point_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a code point."""
    return (data & 0xC0) != 0x80


def to_code_points(texts: Ragged) -> Ragged:
    """Decode the texts into Unicode code points."""
    code_points = np.frombuffer(
        texts.values.tobytes().decode().encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    return Ragged(
        code_points,
        lengths_to_offsets(
            pc.utf8_length(to_binary_array(texts).view(pa.large_string())).to_numpy()
        ),
    )


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte sliding window at each position as a little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def hash_words(texts: Ragged, word_mask: np.ndarray | None = None) -> Ragged:
    """Compute a 64-bit hash of each word: a run of bytes selected by ``word_mask`` (non-whitespace by default)."""
    starts, ends = texts.runs(
        ~is_whitespace(texts.values) if word_mask is None else word_mask
    )
    n_parts = (ends - starts.values + 7) >> 3
    word_idx, part_idx = enumerate_rows(n_parts)
    position = starts.values[word_idx] + 8 * part_idx
    parts = (
        uint64_windows(texts.values)[position]
        | _PADDING_MASKS[np.minimum(ends[word_idx] - position, 8)]
    )
    parts = mix64(parts + GOLDEN_RATIO_64 * part_idx.view(np.uint64))
    return starts.with_values(np.add.reduceat(parts, lengths_to_offsets(n_parts)[:-1]))
