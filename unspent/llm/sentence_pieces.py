"""SentencePiece encoding and decoding, using a lookup table of distinct chunks to speed up encoding.

A model replaces spaces with the marker ``▁``. Usually none of its pieces has a marker after another
character. A *chunk* (a run of markers plus the following word) then encodes to the same token ids
in any context, so each distinct chunk is tokenized once and its ids are gathered by position.
"""

import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, floor, length, log2
from sentencepiece import SentencePieceProcessor

from unspent.llm.ragged import Ragged, to_struct_array
from unspent.llm.text import to_binary_array, utf8_bytes
from unspent.llm.workers import apply_arrow_udf, apply_text_udf, map_text_partitions
from unspent.operators.relational import materialize
from unspent.sources.files import scratch_space

MARKER = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"

# Larger blocks have a smaller proportion of distinct chunks.
CHUNK_BLOCK_BYTES = 2**21

# Size limits for the chunk table, since it is copied to every task.
MAX_TABLE_ROWS = 2**19
MAX_TABLE_CHUNK_BYTES = 32

# Protobuf fields appended to a model to disable its normaliser: no character map, no leading
# marker and no whitespace collapsing. Chunks are already normalised.
_WITHOUT_NORMALISER = bytes.fromhex("1a06 1200 1800 2000")
_TOKEN_IDS_TYPE = pa.list_(pa.int32())

EMPTY_CHUNK_TABLE = pa.schema(
    {"chunk": pa.binary(), "ids": _TOKEN_IDS_TYPE}
).empty_table()


class PieceTokenizer:
    """Tokenizer that matches the sentencepiece library exactly, without sampling or BOS/EOS ids."""

    def __init__(self, model_proto: bytes) -> None:
        self._model = SentencePieceProcessor(model_proto=model_proto)
        self._segmenter = SentencePieceProcessor(
            model_proto=model_proto + _WITHOUT_NORMALISER
        )
        pieces = self._model.id_to_piece(list(range(self._model.vocab_size())))
        if cross_word_pieces := [
            piece for piece in pieces if MARKER in piece.lstrip(MARKER)
        ]:
            raise ValueError(
                f"the model's pieces must not span words, as {cross_word_pieces[0]!r} does"
            )

    @classmethod
    def load(cls, path: str | Path | None = None) -> "PieceTokenizer":
        """Load a model file, by default ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``. Executors don't need the file."""
        return cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
        )

    def chunk_table(self, docs: DataFrame, max_rows: int = MAX_TABLE_ROWS) -> pa.Table:
        """Build a lookup table of token ``ids`` for each ``chunk`` that occurs in multiple blocks of the corpus.

        If more than ``max_rows`` chunks qualify, keep those that occur in the most blocks.
        """

        def iter_distinct_chunks(blocks: Iterator[Ragged]) -> Iterator[pa.RecordBatch]:
            for block in blocks:
                yield pa.record_batch(
                    {"chunk": self._chunks(block)[0].unique().cast(pa.binary())}
                )

        chunks = map_text_partitions(
            docs, iter_distinct_chunks, "chunk binary", CHUNK_BLOCK_BYTES
        )
        counts = (
            chunks.filter(length("chunk") <= MAX_TABLE_CHUNK_BYTES)
            .groupBy("chunk")
            .agg(expr("count(*) AS n"))
        )
        with scratch_space(docs.sparkSession, "chunks") as scratch_dir:
            shared_chunks = materialize(counts.filter("n > 1"), scratch_dir)
            # Bucket the counts on a log scale so the histogram has a few hundred rows at most.
            bucketed = shared_chunks.withColumn("grade", floor(8 * log2("n")))
            histogram = sorted(
                bucketed.groupBy("grade").count().collect(), reverse=True
            )
            cumulative_sizes = np.cumsum([n_chunks for _, n_chunks in histogram])
            buckets = [
                bucket
                for (bucket, _), size in zip(histogram, cumulative_sizes, strict=True)
                if size <= max_rows
            ]
            ids = apply_arrow_udf(self._segment, "array<int>", "chunk").alias("ids")
            return (
                bucketed.filter(col("grade").isin(buckets))
                .select("chunk", ids)
                .toArrow()
                .combine_chunks()
            )

    def encode(
        self, text: Column | str = "text", table: pa.Table = EMPTY_CHUNK_TABLE
    ) -> Column:
        """Encode text as token ids. Null or empty text gives an empty array.

        Chunks are looked up in ``table``, built by ``chunk_table``. Missing chunks are tokenized once
        per block of texts, so the table only saves time and never changes the result.
        """
        return apply_text_udf(
            partial(self._encode, table=table), "array<int>", text, CHUNK_BLOCK_BYTES
        )

    def decode(self, ids: Column | str = "ids") -> Column:
        """Decode token ids to text. A null array gives an empty string; an out-of-vocabulary id raises an error."""
        return apply_arrow_udf(self._decode, "string", ids)

    def round_trip(
        self, text: Column | str = "text", table: pa.Table = EMPTY_CHUNK_TABLE
    ) -> Column:
        """Return a struct of token ``ids`` and ``decoded`` text. With separate columns, Spark would encode twice."""

        def encode_and_decode(texts: Ragged) -> pa.Array:
            ids = self._encode(texts, table)
            return to_struct_array(ids=ids, decoded=self._decode(ids))

        return apply_text_udf(
            encode_and_decode,
            "struct<ids: array<int>, decoded: string>",
            text,
            CHUNK_BLOCK_BYTES,
        )

    def _encode(self, texts: Ragged, table: pa.Table) -> pa.ListArray:
        chunks, offsets = self._chunks(texts)
        dict_encoded = chunks.dictionary_encode()
        distinct_chunks = dict_encoded.dictionary.cast(pa.binary())
        code_in_block = pc.index_in(table["chunk"], distinct_chunks)
        cached_codes = code_in_block.drop_null().to_numpy()
        missing_codes = np.delete(np.arange(len(distinct_chunks)), cached_codes)
        cached_ids = table["ids"].filter(code_in_block.is_valid()).cast(_TOKEN_IDS_TYPE)
        ids = pa.concat_arrays(
            [*cached_ids.chunks, self._segment(distinct_chunks.take(missing_codes))]
        )
        row_by_code = np.argsort(np.concatenate([cached_codes, missing_codes]))
        ordered_ids = ids.take(row_by_code[dict_encoded.indices.to_numpy()])
        return pa.ListArray.from_arrays(
            ordered_ids.offsets.take(offsets), ordered_ids.values
        )

    def _decode(self, ids: pa.ListArray) -> pa.Array:
        return pa.array(
            [self._model.decode(row) for row in Ragged.of_lists(ids)], pa.string()
        )

    def _chunks(self, texts: Ragged) -> tuple[pa.Array, np.ndarray]:
        """Normalise and split the texts. Return the chunks in order and the index of each text's first chunk."""
        normalised = utf8_bytes(
            pa.array(
                [self._model.normalize(text.tobytes()) for text in texts],
                pa.large_binary(),
            )
        )
        data = np.append(normalised.values, np.zeros(3, np.uint8))
        marker = MARKER.encode()
        is_marker = (
            (data[:-2] == marker[0])
            & (data[1:-1] == marker[1])
            & (data[2:] == marker[2])
        )
        is_boundary = is_marker.copy()
        is_boundary[3:] &= ~is_marker[:-3]
        is_boundary[normalised.offsets] = True
        boundaries = normalised.places(is_boundary)
        return (
            to_binary_array(Ragged(normalised.values, boundaries.values)),
            boundaries.offsets,
        )

    def _segment(self, chunks: pa.Array) -> pa.Array:
        return pa.array(
            self._segmenter.encode(
                chunks.to_numpy(zero_copy_only=False).tolist(), num_threads=1
            ),
            _TOKEN_IDS_TYPE,
        )
