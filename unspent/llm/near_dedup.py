"""Near-deduplication: cluster similar documents and keep one per cluster.

Each text is represented as a bag (multiset) of *shingles*, or word n-grams, weighted by frequency.
Two texts *match* if the weighted Jaccard similarity of their bags meets the threshold. A *cluster*
(``class`` in column names) is a connected component of the match graph.

1. Exact duplicates are merged, and each distinct text gets a BagMinHash signature, split into LSH bands.
2. Texts with an identical band share a *bucket*. Each is verified against its buckets' leaders only,
   which resolves a group of near-duplicates of any size in linear time.
3. Texts in buckets that still span several clusters go through an exact prefix filter, which
   finds all remaining matches among them without enumerating every pair in a bucket.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from unspent.functions.columns import add_columns, project, aggregate_by
from unspent.llm.bag_minhash import compute_signatures
from unspent.llm.components import connected_components
from unspent.llm.corpus import (
    MAX_DOC_ID,
    join_results,
    doc_id_or_max,
    pack_rows,
    text_digest,
)
from unspent.llm.ragged import (
    GOLDEN_RATIO_64,
    TALLY_BITS,
    Ragged,
    enumerate_rows,
    mix64,
    lengths_to_offsets,
)
from unspent.llm.text import hash_words
from unspent.llm.workers import apply_text_udf
from unspent.operators.membership import join_key_totals, join_lookup
from unspent.operators.relational import materialize
from unspent.sources.files import scratch_space

# Floating-point tolerance, so that rounding doesn't drop pairs exactly at the threshold.
_EPSILON = 1e-6


@dataclass(frozen=True)
class NearDuplicates:
    """Finds clusters of near-duplicate documents.

    Words are split on ASCII whitespace. A text with fewer than ``shingle_words`` words is one shingle,
    so null, empty and blank texts form one cluster. There are no false positives. A match of similarity ``s``
    is missed with probability at most ``(1 - s ** band_rows) ** n_bands``, by default 3 in a million.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_rows: int = 5

    def classify(self, docs: DataFrame) -> DataFrame:
        """Add ``class_id``, the minimum ``doc_id`` in the document's cluster, and ``class_size``, its row count."""
        clusters = project(
            self._classes(docs),
            "digest",
            class_id=f"nullif(first.doc, {MAX_DOC_ID})",
            class_size="size",
        )
        return join_results(docs, clusters, digest=text_digest())

    def keep_one(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the minimum ``doc_id`` in each cluster. Ties on both id and text are broken arbitrarily."""
        duplicates = project(self._classes(docs).filter("size > 1"), "digest", "first")
        rows = join_lookup(
            pack_rows(docs, doc=doc_id_or_max(), digest=text_digest()),
            duplicates,
            "digest",
            how="left",
        )
        representatives = rows.filter("first <=> (doc, digest)").dropDuplicates(
            ["first"]
        )
        return rows.filter("first IS NULL").unionByName(representatives).select("row.*")

    def _classes(self, docs: DataFrame) -> DataFrame:
        """Map each text ``digest`` to its cluster's ``first`` document and ``size``."""
        bands = apply_text_udf(self._band_keys, "array<long>", "text")
        sketches = docs.select(
            doc_id_or_max().alias("doc"),
            text_digest().alias("digest"),
            bands.alias("bands"),
        )
        with scratch_space(docs.sparkSession, "near-copies") as scratch:
            texts = aggregate_by(
                sketches, ["digest"], doc="min(doc)", n="count(*)", bands="first(bands)"
            )
            texts = materialize(texts, scratch)
            roots = project(
                self._roots(docs, texts, scratch),
                digest="node.digest",
                root="root.digest",
            )
            texts = project(
                texts.join(roots, "digest", "left"),
                "digest",
                "doc",
                "n",
                root="coalesce(root, digest)",
            )
            texts = materialize(texts, scratch)
            clusters = aggregate_by(
                texts,
                ["root"],
                first="min((doc, digest))",
                size="sum(n)",
                count="count(*)",
            )
            clustered = join_key_totals(texts, materialize(clusters, scratch), "root")
            return materialize(clustered.select("digest", "first", "size"))

    def _roots(self, docs: DataFrame, texts: DataFrame, scratch: str) -> DataFrame:
        """Return a ``node`` for each text that shares an LSH bucket, with the ``root`` of its cluster."""
        nodes = _find_lsh_candidates(texts, scratch)
        bags = materialize(self._bags(docs, nodes), scratch)
        members = project(nodes, "node", band="explode(bands)")
        leaders = materialize(
            aggregate_by(members, ["band"], leader="min(node)", count="count(*)"),
            scratch,
        )
        pairs = project(
            join_key_totals(members, leaders, "band"), a="leader", b="node"
        ).filter("a != b")
        components = connected_components(self._verified(pairs, bags, scratch), scratch)
        nodes = project(
            nodes.join(components, "node", "left"),
            "node",
            "bands",
            root="coalesce(root, node)",
        )
        nodes = materialize(nodes, scratch)

        # Skip buckets of size two, whose only pair has already been verified.
        members = project(nodes, "node", "root", band="explode(bands)")
        buckets = aggregate_by(
            members, ["band"], count="count(*)", is_mixed="min(root) != max(root)"
        )
        mixed_buckets = materialize(buckets.filter("is_mixed AND count > 2"), scratch)
        if mixed_buckets.isEmpty():
            return nodes
        unresolved = (
            join_key_totals(members, mixed_buckets, "band")
            .select("node", "root")
            .distinct()
            .join(bags, "node")
        )
        pairs = self._pairs_across_classes(materialize(unresolved, scratch), scratch)
        merged = connected_components(
            project(self._verified(pairs, bags, scratch), a="root_a", b="root_b"),
            scratch,
        )
        nodes = join_lookup(
            nodes, project(merged, new_root="root", root="node"), "root", how="left"
        )
        return project(nodes, "node", root="coalesce(new_root, root)")

    def _bags(self, docs: DataFrame, nodes: DataFrame) -> DataFrame:
        """Compute each node's ``tokens`` from the first document with its text."""
        texts = docs.select(
            doc_id_or_max().alias("doc"), text_digest().alias("digest"), "text"
        )
        node_texts = join_lookup(
            texts, project(nodes, "node", "doc", digest="node.digest"), "doc", "digest"
        )
        tokens = apply_text_udf(self._tokens, "array<long>", "text")
        return node_texts.select("node", tokens.alias("tokens")).dropDuplicates(
            ["node"]
        )

    def _verified(self, pairs: DataFrame, bags: DataFrame, scratch: str) -> DataFrame:
        """Return the candidate pairs of nodes ``a`` and ``b`` that meet the similarity threshold."""
        pairs = materialize(pairs.distinct(), scratch)
        with_tokens_a = join_lookup(
            pairs, project(bags, a="node", tokens_a="tokens"), "a"
        )
        with_tokens = join_lookup(
            with_tokens_a, project(bags, b="node", tokens_b="tokens"), "b", like=pairs
        )
        max_combined_size = self._combined_size(
            "size(array_intersect(tokens_a, tokens_b))"
        )
        return with_tokens.filter(
            f"size(tokens_a) + size(tokens_b) <= {max_combined_size}"
        ).select(pairs.columns)

    def _pairs_across_classes(self, bags: DataFrame, scratch: str) -> DataFrame:
        """Return the cross-cluster pairs of bags that pass the prefix and positional filters (Xiao et al., 2008).

        Tokens are ordered rarest first. The overlap of two bags is bounded by their suffix lengths from
        the first common token. This gives each bag a ``reach`` at each token: the maximum size of a match
        whose first common token is that one. Common boilerplate sorts too late to produce candidates.
        Bags are compared with cluster-level bounds before individual members, so pairs within a cluster
        are never generated.
        """
        tokens = project(
            bags, "node", "root", size="size(tokens)", token="explode(tokens)"
        )
        shared_tokens = materialize(
            tokens.groupBy("token").count().filter("count > 1"), scratch
        )
        by_frequency_desc = aggregate_by(
            join_key_totals(tokens, shared_tokens, "token"),
            ["node", "root", "size"],
            tokens="sort_array(collect_list((count, token)), false).token",
        )
        postings = by_frequency_desc.selectExpr(
            "node", "root", "size", "posexplode(tokens) AS (n_after, token)"
        )
        postings = add_columns(
            postings, reach=f"{self._combined_size('(n_after + 1)')} - size"
        ).drop("n_after")
        prefixes = materialize(
            postings.filter(f"reach >= {self.threshold}D * size"), scratch
        )

        prefix_index = project(
            prefixes, "token", a="node", root_a="root", size_a="size", reach_a="reach"
        )
        prefix_index = prefix_index.filter("reach_a >= size_a")
        bounds = aggregate_by(
            prefix_index,
            ["token", "root_a"],
            least_size="min(size_a)",
            most_reach="max(reach_a)",
        )
        candidates = join_lookup(prefixes, materialize(bounds, scratch), "token")
        candidates = candidates.filter(
            "root != root_a AND least_size <= least(size, reach) AND size <= most_reach"
        )
        pairs = candidates.join(prefix_index, ["token", "root_a"]).filter(
            "(size_a, a) < (size, node)"
        )
        return project(
            pairs.filter("size_a <= reach AND size <= reach_a"),
            "a",
            "root_a",
            b="node",
            root_b="root",
        )

    def _combined_size(self, overlap: str) -> str:
        """Return a SQL expression for the maximum combined size at which two bags with this overlap still match."""
        return f"{overlap} * {(1 + self.threshold) / self.threshold!r}D + {_EPSILON}D"

    def _shingles(self, texts: Ragged) -> tuple[Ragged, np.ndarray]:
        words = hash_words(texts)
        n_missing = np.maximum(self.shingle_words - words.lengths, 0)
        padded = np.insert(words.values, np.repeat(words.offsets[1:], n_missing), 0)
        shingles = Ragged(padded, lengths_to_offsets(words.lengths + n_missing)).ngrams(
            self.shingle_words
        )
        return shingles.buckets(TALLY_BITS).tally()

    def _band_keys(self, texts: Ragged) -> pa.Array:
        n_hashes = self.n_bands * self.band_rows
        indexed_hashes = compute_signatures(*self._shingles(texts), n_hashes) + (
            np.arange(n_hashes, dtype=np.uint64) << 32
        )
        keys = mix64(indexed_hashes).reshape(-1, self.band_rows).sum(axis=1)
        return Ragged(keys, np.arange(len(texts) + 1) * self.n_bands).lists()

    def _tokens(self, texts: Ragged) -> pa.Array:
        """Emit a distinct token per shingle occurrence, so that multiset overlap reduces to set intersection."""
        shingles, counts = self._shingles(texts)
        shingle_index, occurrence = enumerate_rows(counts)
        tokens = shingles.values[shingle_index].view(
            np.uint64
        ) + GOLDEN_RATIO_64 * occurrence.view(np.uint64)
        return Ragged(tokens, lengths_to_offsets(counts)[shingles.offsets]).lists()


def _find_lsh_candidates(texts: DataFrame, scratch: str) -> DataFrame:
    """Return the texts that share an LSH bucket, with their colliding ``bands``.

    ``node`` sorts by descending collision count. In a group of edited copies, the text with the most
    collisions is the closest to the original, which makes it the best bucket leader.
    """
    members = project(texts, "digest", "doc", band="explode(bands)")
    shared_buckets = materialize(
        members.groupBy("band").count().filter("count > 1"), scratch
    )
    candidates = aggregate_by(
        join_key_totals(members, shared_buckets, "band"),
        ["digest", "doc"],
        company="sum(count)",
        bands="collect_list(band)",
    )
    return materialize(
        project(candidates, "doc", "bands", node="(-company AS rank, digest)"), scratch
    )
