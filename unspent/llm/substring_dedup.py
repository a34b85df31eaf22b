"""Exact substring deduplication: find long repeated byte strings and keep only their first occurrence.

The corpus suffix array is built in independent partitions, because only suffixes with the same key
(see ``segments``) can share a full window:

1. Count the keys alone, and fetch text only for segments whose key occurs more than once.
2. Deduplicate the segments, so a million copies of a passage are sorted once.
3. Split skewed keys, which have too many distinct segments: each window becomes a *piece* with its
   own key. Every other segment is a single piece.
4. In each task, sort the pieces' suffixes and scan the LCP interval tree for maximal repeats.

Hashes only partition the work; repeats are confirmed by comparing bytes.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, inline, octet_length, when, xxhash64

from unspent.functions.columns import add_columns, project, aggregate_by
from unspent.llm.corpus import MAX_DOC_ID, join_results, doc_id_or_max, text_or_empty
from unspent.llm.ragged import lengths_to_offsets, to_struct_array
from unspent.llm.repeat_groups import (
    COVERAGE_SCHEMA,
    OCCURRENCES_SCHEMA,
    RepeatGroups,
    iter_repeat_groups,
)
from unspent.llm.segments import MAX_WINDOWS, Segmenter
from unspent.llm.workers import apply_arrow_udf
from unspent.operators.membership import join_key_totals, join_lookup
from unspent.operators.relational import materialize
from unspent.sources.files import scratch_space

_KEYS_TYPE = "array<struct<key: long, within: boolean>>"
_SEGMENTS_TYPE = "array<struct<key: long, start: long, bytes: binary>>"
_FIRST_POSITION_EXPR = (
    "(earliest.doc, earliest.version, earliest.start + shift AS start)"
)
_DEDUP_RESULT_TYPE = (
    "struct<removed: array<struct<start: long, end: long>>, kept: binary>"
)
_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def _document_key_columns() -> dict[str, Column]:
    """Return the columns that identify and order documents. ``version`` distinguishes texts that share an id."""
    return {
        "doc": doc_id_or_max(),
        "version": xxhash64(doc_id_or_max(), text_or_empty()),
    }


@dataclass(frozen=True)
class Repeats:
    """Candidate segments of a corpus, ready to be searched for repeats.

    Attributes:
        min_length: Minimum repeat length in bytes.
        pieces: The pieces of each distinct segment.
        placements: The document and offset of every occurrence of those segments.
    """

    min_length: int
    pieces: DataFrame
    placements: DataFrame

    def occurrences(self) -> DataFrame:
        """Return every occurrence of every maximal repeat, as ``doc_id``, ``start`` and ``length`` in bytes.

        Occurrences of the same repeat share ``first_doc_id``, ``first_start`` and ``length``, and
        ``n_occurrences`` is their count. Repeats are maximal within pieces, so a long passage appears
        as a chain of overlapping repeats. This keeps the output linear in the corpus size.
        """
        with scratch_space(self.pieces.sparkSession, "occurrences") as scratch_dir:
            segment_repeats = materialize(
                self._searched(
                    RepeatGroups.occurrences, OCCURRENCES_SCHEMA, scratch_dir
                )
            )
        return project(
            join_lookup(self.placements, segment_repeats, "key", "segment"),
            first_doc_id=f"nullif(first.doc, {MAX_DOC_ID})",
            first_start="first.start",
            length="length",
            n_occurrences="n_occurrences",
            doc_id=f"nullif(doc, {MAX_DOC_ID})",
            start="start + shift + offset",
        )

    def remove_from(self, docs: DataFrame) -> DataFrame:
        """Remove all but the first occurrence of each repeat from the corpus in which they were found.

        Occurrences are ordered by ``doc_id``, then start offset. Adds ``removed``, the merged byte spans
        that were deleted, and ``kept``, the remaining bytes; a span may split a character. Rows with the
        same id and text count as one document. Different texts that share an id are ordered by hash.
        """
        with scratch_space(docs.sparkSession, "cuts") as scratch_dir:
            segment_masks = aggregate_by(
                self._searched(RepeatGroups.coverage, COVERAGE_SCHEMA, scratch_dir),
                ["key", "segment", "earliest"],
                at_earliest=f"bit_or(shiftleft(if(first = {_FIRST_POSITION_EXPR}, at_first, elsewhere), shift))",
                elsewhere="bit_or(shiftleft(elsewhere, shift))",
                count="max(n)",
            )
            placements = join_key_totals(
                self.placements,
                materialize(segment_masks, scratch_dir),
                "key",
                "segment",
            )
            placements = add_columns(
                placements,
                windows="if(earliest = (doc, version, start), at_earliest, elsewhere)",
            )
            doc_masks = aggregate_by(
                placements.filter("windows != 0"),
                ["doc", "version"],
                removed="collect_set((start, windows))",
            )
            joined = join_results(
                docs, materialize(doc_masks), **_document_key_columns()
            )

        text_bytes = text_or_empty().cast("binary")
        has_removals = col("removed").isNotNull()
        min_length = self.min_length
        result = apply_arrow_udf(
            lambda texts, masks: _remove_marked_windows(texts, masks, min_length),
            _DEDUP_RESULT_TYPE,
            when(has_removals, text_bytes),
            "removed",
        )
        return joined.withColumns(
            {
                "removed": result.removed,
                "kept": when(has_removals, result.kept).otherwise(text_bytes),
            }
        )

    def _searched(
        self,
        report_fn: Callable[[RepeatGroups], pa.RecordBatch],
        schema: str,
        scratch_dir: str,
    ) -> DataFrame:
        """Search the distinct pieces for repeats and join the output of ``report_fn`` back to the pieces."""
        pieces = add_columns(self.pieces, first=_FIRST_POSITION_EXPR)
        windows = aggregate_by(
            pieces.filter("is_split"),
            ["piece_key", "piece", "bytes"],
            n="sum(n)",
            first="min(first)",
        )
        distinct = pieces.filter("NOT is_split").select(windows.columns).union(windows)
        partitioned = distinct.repartition("piece_key").sortWithinPartitions(
            "piece_key"
        )
        min_length = self.min_length
        results = partitioned.mapInArrow(
            lambda batches: map(report_fn, iter_repeat_groups(batches, min_length)),
            schema,
        )
        return join_lookup(
            self.pieces.drop("bytes"),
            materialize(results, scratch_dir),
            "piece_key",
            "piece",
        )


@dataclass(frozen=True)
class RepeatFinder:
    """Finds ``Repeats`` of at least ``min_length`` bytes, within and across documents.

    A key with more than ``max_segments`` distinct segments is split. This bounds the size of each
    sort and does not affect what is removed.
    """

    min_length: int = 100
    max_segments: int = 2048

    def find(self, docs: DataFrame) -> Repeats:
        """Find candidate repeats in ``docs``. Null texts and those shorter than ``min_length`` have none."""
        candidates = self._candidate_segments(docs)
        with scratch_space(docs.sparkSession, "repeats") as scratch_dir:
            segments = aggregate_by(
                candidates,
                ["key", "bytes"],
                n="count(*)",
                earliest="min((doc, version, start))",
            )
            pieces = materialize(
                self._pieces(materialize(segments, scratch_dir), scratch_dir)
            )
        return Repeats(self.min_length, pieces, candidates.drop("bytes"))

    def _candidate_segments(self, docs: DataFrame) -> DataFrame:
        """Return the segments whose key occurs more than once, with their positions."""
        segmenter = Segmenter(self.min_length)
        texts = docs.filter(octet_length("text") >= self.min_length).select(
            *(column.alias(name) for name, column in _document_key_columns().items()),
            col("text").cast("binary"),
        )
        with scratch_space(docs.sparkSession, "keys") as scratch_dir:
            keys = texts.select(
                "doc",
                "version",
                apply_arrow_udf(segmenter.keys, _KEYS_TYPE, "text").alias("keys"),
            )
            keys = materialize(keys, scratch_dir).selectExpr(
                "doc", "version", "posexplode(keys) AS (number, segment)"
            )
            keys = keys.select("doc", "version", "number", "segment.*")
            key_counts = aggregate_by(keys, ["key"], count="sum(if(within, 2, 1))")
            duplicate_keys = join_key_totals(
                keys, materialize(key_counts.filter("count > 1"), scratch_dir), "key"
            )
            segment_indices = aggregate_by(
                duplicate_keys, ["doc", "version"], numbers="collect_set(number)"
            )
            joined = join_lookup(
                texts, materialize(segment_indices, scratch_dir), "doc", "version"
            )
            segments = inline(
                apply_arrow_udf(segmenter.extract, _SEGMENTS_TYPE, "text", "numbers")
            )
            return materialize(
                add_columns(
                    joined.select("doc", "version", segments), segment="xxhash64(bytes)"
                )
            )

    def _pieces(self, segments: DataFrame, scratch_dir: str) -> DataFrame:
        """Convert distinct segments to pieces, splitting skewed keys. ``shift`` is the byte offset in the segment."""
        skewed_keys = materialize(
            segments.groupBy("key").count().filter(col("count") > self.max_segments),
            scratch_dir,
        )
        segments = join_key_totals(segments, skewed_keys, "key", how="left")
        exploded = add_columns(
            add_columns(
                segments, segment="xxhash64(bytes)", is_split="count IS NOT NULL"
            ).drop("count"),
            shift=f"explode(sequence(0, if(is_split, length(bytes) - {self.min_length}, 0)))",
        )
        window_expr = f"substr(bytes, shift + 1, {self.min_length})"
        pieces = exploded.withColumn(
            "bytes", expr(f"if(is_split, {window_expr}, bytes)")
        )
        return add_columns(
            pieces, piece="xxhash64(bytes)", piece_key="if(is_split, piece, key)"
        )


def _remove_marked_windows(
    texts: pa.Array, segment_masks: pa.ListArray, window_size: int
) -> pa.Array:
    """Remove windows from texts, given each segment's start offset and a bitmask of its windows to remove."""
    starts, masks = (field.to_numpy() for field in segment_masks.flatten().flatten())
    offsets = lengths_to_offsets(segment_masks.value_lengths().fill_null(0).to_numpy())
    removed_spans = [[] for _ in range(len(texts))]
    deduped_texts = [None] * len(texts)
    for row in np.flatnonzero(np.diff(offsets)):
        row_slice = slice(offsets[row], offsets[row + 1])
        set_bits = np.flatnonzero(
            np.unpackbits(masks[row_slice].view(np.uint8), bitorder="little")
        )
        window_starts = np.sort(
            starts[row_slice][set_bits // MAX_WINDOWS] + set_bits % MAX_WINDOWS
        )
        has_gap = np.diff(window_starts) > window_size
        span_starts = window_starts[np.append(True, has_gap)].tolist()
        span_ends = (window_starts[np.append(has_gap, True)] + window_size).tolist()
        text = texts[row].as_py()
        removed_spans[row] = list(zip(span_starts, span_ends, strict=True))
        deduped_texts[row] = b"".join(
            text[start:end]
            for start, end in zip([0, *span_ends], [*span_starts, None], strict=True)
        )
    return to_struct_array(
        removed=pa.array(removed_spans, _SPANS_ARROW_TYPE),
        kept=pa.array(deduped_texts, pa.binary()),
    )
