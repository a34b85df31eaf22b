"""Rule-based quality filters that reject short or repetitive texts.

Texts are split into words on ASCII whitespace. Repeated passages within a text are found from the
longest common prefix (LCP) intervals of a word-level suffix array.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, lit, regexp_count, size, split

from unspent.llm.corpus import text_or_empty
from unspent.llm.ragged import Ragged, lengths_to_offsets, to_struct_array
from unspent.llm.suffix_array import maximal_repeats, sort_by_doubling
from unspent.llm.text import to_binary_array, is_whitespace, is_code_point_start
from unspent.llm.workers import apply_text_udf

SYMBOL = r"[#*$%&|<>]"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"

_METRIC_TYPES = {
    "n_words": "long",
    "word_chars": "long",
    "n_repeats": "long",
    "longest_repeat": "long",
    "n_repeat_words": "long",
    "repeat_chars": "long",
    "repeat_spans": "array<struct<start: long, end: long>>",
}


@dataclass(frozen=True)
class QualityRules:
    """Length and repetition thresholds that a text must satisfy.

    Attributes:
        repeat_words: Minimum word count of a *repeat*, a passage that occurs at least twice, overlaps included.
        min_words, max_repeat_percent: The base rules: minimum word count and maximum percentage of words in repeats.
        max_covered: Maximum fraction of word characters covered by repeats.
        max_longest_repeat: Maximum length of the longest repeat, in words.
    """

    repeat_words: int = 8
    min_words: int = 20
    max_repeat_percent: int = 30
    max_covered: float = 0.3
    max_longest_repeat: int = 200

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add quality metrics and a ``kept`` flag. Null or empty text gets zero metrics and is rejected.

        - ``n_words``, ``word_chars``: number of words and of code points in them.
        - ``n_symbols``, ``n_dup_lines``: number of markup characters and of non-blank duplicates of earlier lines.
        - ``n_repeats``, ``longest_repeat``: number of distinct maximal repeats and word count of the longest.
        - ``repeat_spans``: union of all occurrences, including the first, as word index ranges.
        - ``n_repeat_words``, ``repeat_chars``: number of words in those spans and of code points in those words.
        - ``base_failed``: whether the text fails a base rule.
        """
        fields_ddl = ", ".join(
            f"{name}: {data_type}" for name, data_type in _METRIC_TYPES.items()
        )
        metrics = apply_text_udf(self._measure, f"struct<{fields_ddl}>", "text")
        lines = F.filter(
            split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_CHARACTER)
        )
        is_repetitive = (
            100 * metrics.n_repeat_words > self.max_repeat_percent * metrics.n_words
        )
        base_failed = (metrics.n_words < self.min_words) | is_repetitive
        exceeds_coverage = metrics.repeat_chars > self.max_covered * metrics.word_chars
        return docs.withColumns(
            {
                **{name: metrics[name] for name in _METRIC_TYPES},
                "n_symbols": regexp_count(text_or_empty(), lit(SYMBOL)).cast("long"),
                "n_dup_lines": (size(lines) - size(array_distinct(lines))).cast("long"),
                "base_failed": base_failed,
                "kept": ~(
                    base_failed
                    | exceeds_coverage
                    | (metrics.longest_repeat > self.max_longest_repeat)
                ),
            }
        )

    def _measure(self, texts: Ragged) -> pa.Array:
        in_word = ~is_whitespace(texts.values)
        words, ends = texts.runs(in_word)
        word_bytes = Ragged(
            texts.values[in_word], lengths_to_offsets(ends - words.values)
        )
        n_chars = word_bytes.reduce(np.add, is_code_point_start(word_bytes.values))

        # Build one suffix array per block: texts use disjoint symbols, and each ends with a negative sentinel.
        word_ids = to_binary_array(word_bytes).dictionary_encode().indices.to_numpy()
        symbols = np.insert(
            words.owners() * len(word_ids) + word_ids,
            words.offsets[1:],
            -1 - np.arange(len(texts)),
        )
        order, lcp = sort_by_doubling(symbols)
        interval_starts, _, lengths = maximal_repeats(
            lcp, symbols[order - 1], self.repeat_words
        )
        repeat_text_idx = symbols[order[interval_starts]] // max(len(word_ids), 1)
        longest_repeat = np.zeros(len(texts), np.int64)
        np.maximum.at(longest_repeat, repeat_text_idx, lengths)

        # The innermost LCP interval containing a suffix has the longest match, so the union needs only that one.
        match_len = np.empty(len(symbols), np.int64)
        match_len[order] = np.maximum(lcp, np.append(lcp[1:], 0))
        match_len = match_len[symbols >= 0]
        positions = np.arange(len(word_ids))
        is_covered = (
            np.maximum.accumulate(
                positions + match_len * (match_len >= self.repeat_words)
            )
            > positions
        )
        return to_struct_array(
            n_words=words.lengths,
            word_chars=words.reduce(np.add, n_chars),
            n_repeats=np.bincount(repeat_text_idx, minlength=len(texts)),
            longest_repeat=longest_repeat,
            n_repeat_words=words.reduce(np.add, is_covered),
            repeat_chars=words.reduce(np.add, n_chars * is_covered),
            repeat_spans=words.spans(is_covered),
        )
