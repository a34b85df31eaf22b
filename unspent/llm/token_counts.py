"""Exact statistics of document lengths in tokens, computed from a single histogram.

A corpus of ``T`` tokens has fewer than ``sqrt(2 * T) + 1`` distinct lengths, so after one
aggregation no query needs to rescan the documents.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, coalesce, inline, lit

from unspent.functions.columns import add_columns, project, aggregate_by, total
from unspent.operators.relational import materialize
from unspent.sources.files import scratch_space

# Suffix sums are computed in parallel over length ranges of this width, then offset by the totals of later ranges.
LENGTHS_PER_RANGE = 256


@dataclass(frozen=True)
class LengthHistogram:
    """Histogram of document lengths. ``table`` has one row per distinct length ``n_tokens``.

    - ``n_documents``: the number of documents of exactly that length.
    - ``documents_from``, ``tokens_from``: document and token counts for documents of at least that length.
    - ``total_documents``, ``total_tokens``: document and token counts for the whole corpus.
    - ``cumulative_share``: the fraction of documents of at most that length.
    - ``truncated_tokens``: the token count after truncating all documents to that length. Down to the next
      shorter length in the table, lowering the limit by one removes ``documents_from`` tokens.
    """

    table: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, ids: Column) -> "LengthHistogram":
        """Count ``docs`` by the size of the array ``ids``. Null arrays have length 0, and duplicate rows all count."""
        lengths = docs.select(
            coalesce(array_size(ids), lit(0)).cast("long").alias("n_tokens")
        )
        with scratch_space(docs.sparkSession, "lengths") as scratch_dir:
            counts = materialize(
                aggregate_by(lengths, ["n_tokens"], n_documents="count(*)"), scratch_dir
            )
            counts = add_columns(
                counts,
                tokens="n_tokens * n_documents",
                part=f"n_tokens DIV {LENGTHS_PER_RANGE}",
            )
            range_offsets = project(
                aggregate_by(
                    counts, ["part"], documents="sum(n_documents)", tokens="sum(tokens)"
                ),
                "part",
                later_documents="sum(documents) OVER (ORDER BY part DESC) - documents",
                later_tokens="sum(tokens) OVER (ORDER BY part DESC) - tokens",
                total_documents="sum(documents) OVER ()",
                total_tokens="sum(tokens) OVER ()",
            )
            suffix_window = "OVER (PARTITION BY part ORDER BY n_tokens DESC)"
            suffix_sums = project(
                counts.join(range_offsets, "part"),
                "n_tokens",
                "n_documents",
                documents_from=f"later_documents + sum(n_documents) {suffix_window}",
                tokens_from=f"later_tokens + sum(tokens) {suffix_window}",
                total_documents="total_documents",
                total_tokens="total_tokens",
            )
            table = add_columns(
                suffix_sums,
                cumulative_share="(total_documents - documents_from + n_documents) / total_documents",
                truncated_tokens="total_tokens - tokens_from + n_tokens * documents_from",
            )
            return cls(materialize(table))

    def totals(self) -> DataFrame:
        """Return one row with ``n_documents``, ``n_tokens`` and the ``longest`` length (null for an empty corpus)."""
        return aggregate_by(
            self.table,
            [],
            n_documents=total("n_documents"),
            n_tokens="coalesce(max(tokens_from), 0)",
            longest="max(n_tokens)",
        )

    def quantiles(self, shares: Iterable[float]) -> DataFrame:
        """Return the smallest length ``n_tokens`` covering each ``share`` of the documents, or null if none does."""
        cumulative_docs = "total_documents - documents_from + n_documents"
        agg_exprs = {
            f"{share}D": f"min(n_tokens) FILTER (WHERE {cumulative_docs} >= {Decimal(str(share)):f} * total_documents)"
            for share in shares
        }
        return self._answers("share", "n_tokens", agg_exprs)

    def truncated_totals(self, limits: Iterable[int]) -> DataFrame:
        """Return the total ``n_tokens`` after truncating the documents to each ``context_limit``."""

        def build_total_expr(limit: int) -> str:
            excess = f"min_by(tokens_from - {limit} * documents_from, n_tokens) FILTER (WHERE n_tokens > {limit})"
            return f"coalesce(max(total_tokens), 0) - coalesce({excess}, 0)"

        return self._answers(
            "context_limit",
            "n_tokens",
            {f"{limit}L": build_total_expr(limit) for limit in limits},
        )

    def _answers(
        self, key_col: str, value_col: str, agg_exprs: dict[str, str]
    ) -> DataFrame:
        pairs = ", ".join(
            f"({key} AS {key_col}, {expr} AS {value_col})"
            for key, expr in agg_exprs.items()
        )
        return self.table.selectExpr(f"array({pairs}) AS pairs").select(inline("pairs"))
