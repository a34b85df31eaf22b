"""Benchmark decontamination: detect test items in training documents, including edited copies.

1. Each item's rare word n-grams become its *seeds*. The rarest also tolerate a one-word edit.
2. A Bloom filter of the seeds selects candidate *passages*, so the corpus is never shuffled.
3. Passages are joined to items on seed, and each pair is scored by Smith-Waterman alignment.
4. Text shared by many items is a *template* if it is a minority of the item. A template alone is not a match.

Words are runs of letters and digits, compared in lower case.
"""

import string
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline

from unspent.functions.columns import add_columns, project, aggregate_by
from unspent.llm.alignment import Aligner
from unspent.llm.corpus import join_results, pack_rows, text_digest
from unspent.llm.ragged import Ragged, to_struct_array, is_run_start
from unspent.llm.text import to_lowercase, hash_words
from unspent.llm.workers import bucket_counts, apply_arrow_udf, apply_text_udf
from unspent.operators.membership import join_lookup
from unspent.operators.relational import materialize
from unspent.sources.files import scratch_space

# Words are counted in 2 ** WORD_BITS hash buckets. Collisions can only overestimate a word's frequency.
WORD_BITS = 16

# The Bloom filter has four 64-bit blocks per seed, capped at 64 MB. Hitting the cap only adds false positives.
MAX_FILTER_BLOCKS = 2**23
_BIT_SHIFTS = (40, 46, 52, 58)

# Items that share a seed are salted into slices of about this size, so a hot seed doesn't skew the join.
ITEMS_PER_SLICE = 32

_IS_WORD_BYTE = np.array(
    [
        byte >= 0x80 or chr(byte) in string.ascii_letters + string.digits
        for byte in range(256)
    ]
)
_ITEM_TYPE = "struct<words: array<long>, ngrams: array<long>, seeds: array<long>>"
_PASSAGES_TYPE = (
    "array<struct<first_word: long, words: array<long>, seeds: array<long>>>"
)
_ALIGNMENT_TYPE = "struct<score: long, start: long, end: long>"
_PASSAGES_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "first_word": pa.int64(),
            "words": pa.list_(pa.int64()),
            "seeds": pa.list_(pa.int64()),
        }
    )
)


@dataclass(frozen=True)
class Decontaminator:
    """Detects benchmark items in a corpus. The benchmark is a DataFrame of ``item_id`` and ``text``.

    Items and documents that are null or have fewer than ``seed_words`` words never match.

    Attributes:
        seed_words: Seed length in words.
        rare_bits: An n-gram is rare if the product of its words' corpus frequencies is at most ``2 ** -rare_bits``.
        bridging_bits: Rarity at which a seed tolerates one insertion, deletion or substitution before its last word.
        seed_spacing: The rarest n-gram in each window of this size is always a seed, so an item is still
            detected when it is duplicated so often that its words become common.
        template_items: An n-gram is shared text if it occurs in at least this many more items than the item's
            least shared n-gram. Shared text covering less than ``min_similarity`` of the item is a template.
        min_similarity: Score threshold for a match, as a fraction of the exact-match score.
        min_words: Lower bound on that threshold, in matching words. Shorter items must match in full.
        sure_words: Upper bound on that threshold, in matching words. If a passage contains only the item's
            template seeds, this bound is raised by the template's word count.
    """

    aligner: Aligner = Aligner()
    seed_words: int = 3
    rare_bits: float = 28.0
    bridging_bits: float = 32.0
    seed_spacing: int = 4
    template_items: int = 32
    min_similarity: float = 0.5
    min_words: int = 8
    sure_words: int = 13

    def matches(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the best alignment for each matching ``doc_id`` and ``item_id``. Ties go to the earliest position.

        ``similarity`` is ``score`` divided by the exact-match score. ``start`` and ``end`` are word offsets.
        """
        digests = docs.select("doc_id", text_digest().alias("digest"))
        return (
            join_lookup(digests, self._matches_by_text(docs, benchmark), "digest")
            .drop("digest")
            .distinct()
        )

    def flag(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Add ``contaminated``, ``n_items``, the highest ``similarity`` and the lowest ``item_id`` that reaches it."""
        match_stats = aggregate_by(
            self._matches_by_text(docs, benchmark),
            ["digest"],
            n_items="count(*)",
            similarity="max(similarity)",
            item_id="min((-similarity, item_id)).item_id",
        )
        flagged = join_results(
            docs, materialize(match_stats), digest=text_digest()
        ).fillna({"n_items": 0, "similarity": 0.0})
        return flagged.withColumn("contaminated", col("n_items") > 0)

    def keep_clean(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the documents that match no benchmark item."""
        matched = materialize(
            self._matches_by_text(docs, benchmark).select("digest").distinct()
        )
        return join_lookup(
            pack_rows(docs, digest=text_digest()), matched, "digest", how="left_anti"
        ).select("row.*")

    def _matches_by_text(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return ``matches`` keyed by the document's text ``digest``. Duplicate texts and items are aligned once."""
        keyed_items = benchmark.select("item_id", text_digest().alias("item"), "text")
        with scratch_space(docs.sparkSession, "decontamination") as scratch:
            items = materialize(
                self._items(keyed_items.dropDuplicates(["item"]), docs), scratch
            )
            seeds = materialize(
                self._with_sharing(project(items, "item", seed="explode(seeds)")),
                scratch,
            )
            max_item_words = items.selectExpr("coalesce(max(size(words)), 1)").first()[
                0
            ]
            passages = materialize(
                self._passages(
                    docs, _SeedFilter.of(seeds), reach=2 * max_item_words + 1
                ),
                scratch,
            )

            pairs = materialize(_pairs(passages, seeds, scratch), scratch)
            pairs = join_lookup(
                pairs, materialize(self._with_templates(items), scratch), "item"
            )
            pairs = pairs.join(passages.drop("seeds"), ["digest", "first_word"])
            aligned = pairs.withColumn(
                "found",
                apply_arrow_udf(self._align, _ALIGNMENT_TYPE, "item_words", "words"),
            )
            size_exprs = {
                "n_words": "size(item_words)",
                "n_discounted": "IF(is_shared, n_template_words, 0)",
            }
            aligned = project(
                aligned, "digest", "item", "first_word", "found.*", **size_exprs
            )
            best = materialize(self._best(materialize(aligned, scratch)), scratch)
            return materialize(
                join_lookup(
                    best, keyed_items.select("item", "item_id").distinct(), "item"
                ).drop("item")
            )

    def _items(self, items: DataFrame, docs: DataFrame) -> DataFrame:
        """Extract each item's ``words``, ``ngrams`` and ``seeds``, using word frequencies from all of ``docs``."""
        counts = (
            bucket_counts(
                docs,
                lambda texts: _hash_words(texts).buckets(WORD_BITS).values,
                2**WORD_BITS,
            )
            + 1
        )
        surprisal_by_bucket = np.log2(counts.sum() / counts)

        def featurize(texts: Ragged) -> pa.Array:
            words = _hash_words(texts)
            word_bits = words.with_values(
                surprisal_by_bucket[words.buckets(WORD_BITS).values]
            )
            ngrams, gapped = self._ngrams(words)
            seeds = [
                self._rare(*item)
                for item in zip(ngrams, gapped, word_bits, strict=True)
            ]
            return to_struct_array(
                words=words.lists(),
                ngrams=ngrams.lists(),
                seeds=pa.array(seeds, pa.list_(pa.int64())),
            )

        return items.select(
            "item", apply_text_udf(featurize, _ITEM_TYPE, "text").alias("described")
        ).select("item", "described.*")

    def _ngrams(self, words: Ragged) -> tuple[Ragged, Ragged]:
        """Return contiguous n-grams and gapped ones that skip a word before the last. Gapped hashes are inverted."""
        gapped = words.ngrams(self.seed_words + 1, without=self.seed_words - 1)
        return words.ngrams(self.seed_words), gapped.with_values(~gapped.values)

    def _rare(
        self, ngrams: np.ndarray, gapped: np.ndarray, word_bits: np.ndarray
    ) -> np.ndarray:
        """Select an item's seeds, hashed as they would appear in a document."""
        if not len(ngrams):
            return np.zeros(0, np.int64)
        ngram_bits = sliding_window_view(word_bits, self.seed_words).sum(axis=1)
        is_seed = ngram_bits >= self.rare_bits
        windows = sliding_window_view(
            ngram_bits, min(self.seed_spacing, len(ngram_bits))
        )
        is_seed[np.arange(len(windows)) + windows.argmax(axis=1)] = True

        gapped_bits = ngram_bits[:-1] + np.diff(word_bits[self.seed_words - 1 :])
        substitutions = gapped[gapped_bits >= self.bridging_bits]
        insertions = ~ngrams[ngram_bits >= self.bridging_bits]
        deletions = ~substitutions
        return np.unique(
            np.concatenate([ngrams[is_seed], insertions, deletions, substitutions])
        ).view(np.int64)

    def _with_sharing(self, seeds: DataFrame) -> DataFrame:
        """Add ``n_items``, the item count per ``seed``, and ``is_shared``, which flags shared text in an ``item``."""
        with_counts = join_lookup(
            seeds, aggregate_by(seeds, ["seed"], n_items="count(DISTINCT item)"), "seed"
        )
        excess_expr = "n_items - min(n_items) OVER (PARTITION BY item)"
        return add_columns(
            with_counts, is_shared=f"{excess_expr} >= {self.template_items}"
        )

    def _with_templates(self, items: DataFrame) -> DataFrame:
        """Return each item's words and its template word count."""
        ngrams = self._with_sharing(
            project(items, "item", "posexplode(ngrams) AS (place, seed)")
        )
        positions_expr = f"explode(sequence(place, place + {self.seed_words - 1}))"
        shared_words = project(ngrams.filter("is_shared"), "item", word=positions_expr)
        items = items.join(
            aggregate_by(shared_words, ["item"], n_shared="count(DISTINCT word)"),
            "item",
            "left",
        )
        is_template = f"n_shared < {self.min_similarity} * size(words)"
        return project(
            items,
            "item",
            item_words="words",
            n_template_words=f"IF({is_template}, n_shared, 0)",
        )

    def _passages(
        self, docs: DataFrame, seed_filter: "_SeedFilter", reach: int
    ) -> DataFrame:
        """Extract the words within ``reach`` of Bloom filter hits. Hits in one ``reach``-word block share a passage."""

        def extract_passages(
            words: np.ndarray, positions: np.ndarray, hashes: np.ndarray
        ) -> list[dict]:
            passages = []
            for first, end in pairwise(
                [*np.flatnonzero(is_run_start(positions // reach)), len(positions)]
            ):
                start = max(positions[first] - reach, 0)
                passage = words[start : positions[end - 1] + reach].view(np.int64)
                passages.append(
                    {
                        "first_word": start,
                        "words": passage,
                        "seeds": np.unique(hashes[first:end]),
                    }
                )
            return passages

        def scan_texts(texts: Ragged) -> pa.Array:
            words = _hash_words(texts)
            rows = zip(
                words, *seed_filter.hits(words, self._ngrams(words)), strict=True
            )
            return pa.array(
                [extract_passages(*row) if len(row[-1]) else [] for row in rows],
                _PASSAGES_ARROW_TYPE,
            )

        candidates = docs.select(
            text_digest().alias("digest"),
            inline(apply_text_udf(scan_texts, _PASSAGES_TYPE, "text")),
        )
        return candidates.distinct()

    def _align(self, items: pa.ListArray, passages: pa.ListArray) -> pa.Array:
        pairs = zip(Ragged.of_lists(items), Ragged.of_lists(passages), strict=True)
        score, start, end = (
            np.array([self.aligner.align(*pair) for pair in pairs], np.int64)
            .reshape(-1, 3)
            .T
        )
        return to_struct_array(score=score, start=start, end=end)

    def _best(self, aligned: DataFrame) -> DataFrame:
        """Return the best alignment for each text and item, if it meets the score threshold."""
        required_words = f"greatest({self.min_similarity} * n_words, least(n_words, {self.min_words}))"
        accepted = aligned.filter(
            f"score >= {self.aligner.match} * least({required_words}, {self.sure_words} + n_discounted)"
        )
        best = aggregate_by(
            accepted,
            ["digest", "item", "n_words"],
            score="max(score)",
            place="min((-score, first_word + start AS start, first_word + end AS end))",
        )
        similarity = f"score / ({self.aligner.match} * n_words)"
        return project(
            best,
            "digest",
            "item",
            "score",
            "place.start",
            "place.end",
            similarity=similarity,
        )


@dataclass(frozen=True)
class _SeedFilter:
    """A blocked Bloom filter in which each seed sets four bits of one 64-bit block."""

    blocks: np.ndarray

    @classmethod
    def of(cls, seeds: DataFrame) -> "_SeedFilter":
        blocks = np.zeros(
            min(4 << seeds.count().bit_length(), MAX_FILTER_BLOCKS), np.int64
        )
        mask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
        block_masks = aggregate_by(
            seeds, [f"seed & {len(blocks) - 1}"], bits=f"bit_or({mask_expr})"
        ).toArrow()
        blocks[block_masks[0].to_numpy()] = block_masks[1].to_numpy()
        return cls(blocks)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        seeds = hashes.view(np.int64)
        masks = np.bitwise_or.reduce(
            [1 << (seeds >> shift & 63) for shift in _BIT_SHIFTS]
        )
        return self.blocks[seeds & (len(self.blocks) - 1)] & masks == masks

    def hits(
        self, words: Ragged, ngram_variants: Iterable[Ragged]
    ) -> tuple[Ragged, Ragged]:
        """Return the word offsets and hashes of the candidate seeds in each text, ordered by position.

        ``ngram_variants`` holds the hashes for each type of n-gram built from ``words``.
        """
        positions, hashes = [], []
        for ngrams in ngram_variants:
            hit_indices = ngrams.places(self.may_hold(ngrams.values))
            positions.append(
                hit_indices.values
                + (words.offsets - ngrams.offsets)[hit_indices.owners()]
            )
            hashes.append(ngrams.values[hit_indices.values].view(np.int64))
        positions = np.concatenate(positions)
        hashes = np.concatenate(hashes)
        order = np.argsort(positions)
        seeds = Ragged(hashes[order], np.searchsorted(positions[order], words.offsets))
        return (
            seeds.with_values(positions[order] - words.offsets[seeds.owners()]),
            seeds,
        )


def _pairs(passages: DataFrame, seeds: DataFrame, scratch: str) -> DataFrame:
    """Return passage-item pairs with a seed in common. ``is_shared`` is true if all such seeds are shared text."""
    seeds = add_columns(
        seeds,
        n_slices=f"ceil(n_items / {ITEMS_PER_SLICE})",
        slice="pmod(xxhash64(item), n_slices)",
    )
    slice_counts = materialize(seeds.select("seed", "n_slices").distinct(), scratch)
    hits = join_lookup(
        project(passages, "digest", "first_word", seed="explode(seeds)"),
        slice_counts,
        "seed",
    )
    hits = project(
        hits,
        "digest",
        "first_word",
        "seed",
        slice="explode(sequence(0L, n_slices - 1))",
    )
    hits = join_lookup(
        materialize(hits, scratch),
        seeds.select("seed", "slice", "item", "is_shared"),
        "seed",
        "slice",
    )
    return aggregate_by(
        hits, ["digest", "first_word", "item"], is_shared="every(is_shared)"
    )


def _hash_words(texts: Ragged) -> Ragged:
    """Tokenize and hash words. Non-ASCII characters count as letters, except Latin-1, general and CJK punctuation."""
    texts = to_lowercase(texts)
    data = texts.values
    in_word = _IS_WORD_BYTE.take(texts.values)
    latin_punct = np.flatnonzero(data == 0xC2)
    other_punct = np.flatnonzero(
        ((data[:-1] == 0xE2) | (data[:-1] == 0xE3)) & (data[1:] == 0x80)
    )
    in_word[
        np.concatenate(
            [
                latin_punct,
                latin_punct + 1,
                other_punct,
                other_punct + 1,
                other_punct + 2,
            ]
        )
    ] = False
    return hash_words(texts, in_word)
