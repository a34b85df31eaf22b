"""Secret detection and redaction using only built-in Spark functions.

Known secret formats are detected by regex and unknown ones by entropy. A window slides over each
long run of hexadecimal or Base64 characters, and the run is flagged if any window's Shannon
entropy reaches the threshold for its character class and the run doesn't match the allow list.
"""

import math
import re
import string
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_join,
    array_max,
    array_prepend,
    array_repeat,
    ceil,
    coalesce,
    col,
    concat,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    position,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_add,
    when,
    zip_with,
)

from unspent.llm.corpus import text_or_empty

ENTROPY_KIND = "entropy"
REDACTED = "[REDACTED]"


@dataclass(frozen=True)
class Pattern:
    """A known secret format. A match is reported if its capture ``group`` has at least ``min_length`` characters."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An ``alphabet`` whose runs are flagged when ``window`` consecutive characters reach ``min_bits`` of entropy."""

    alphabet: str
    window: int
    min_bits: float


PATTERNS = (
    Pattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    Pattern("access", "AKIA[A-Z0-9]{14,}"),
    Pattern("hex", "[0-9a-f]{16,}"),
)

# Twenty random characters average 3.4 bits of entropy per character in hexadecimal and 4.0 in Base64.
CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, 20, 3.0),
    CharacterClass(string.ascii_letters + string.digits + "+/_-", 20, 3.7),
)

# High-entropy false positives: UUIDs, placeholders, sequential characters, and identifiers or paths
# made of words (no digits between letters and no rapidly alternating case).
ALLOW_LIST = (
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"(?i)example|placeholder|changeme",
    r"(?i)abcdefgh|01234567",
    r"^(?!.*(?:[A-Za-z][0-9]++[A-Za-z]|[a-z][A-Z][a-z]?[A-Z]))",
)


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets by ``patterns`` and by entropy. The ``allow_list`` regexes suppress only entropy matches."""

    patterns: tuple[Pattern, ...] = PATTERNS
    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allow_list: tuple[str, ...] = ALLOW_LIST

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add ``secrets``, an array of ``(kind, start, end)`` spans with code point offsets and an exclusive end.

        Spans are sorted by start, then by kind in pattern order, with ``entropy`` last.
        Spans of different kinds may overlap. Null or empty text yields an empty array.
        """
        return docs.withColumn("secrets", self._spans(text_or_empty()))

    def redact(self, docs: DataFrame, replacement: str = REDACTED) -> DataFrame:
        """Replace each secret with ``replacement``, merging overlapping or adjacent spans. Null text stays null."""
        text = col("text")

        def redact_spans(spans: Column) -> Column:
            return when(
                size(spans) > 0, _replace_spans(text, spans, replacement)
            ).otherwise(text)

        return docs.withColumn("text", _let(self._spans(text_or_empty()), redact_spans))

    def _spans(self, text: Column) -> Column:
        matches = [
            _find_match_spans(text, pattern.regex, _min_length_predicate(pattern))
            for pattern in self.patterns
        ]
        if self.classes:
            matches.append(
                concat(
                    *(
                        self._random_runs(text, char_class)
                        for char_class in self.classes
                    )
                )
            )
        kinds = lit([*(pattern.kind for pattern in self.patterns), ENTROPY_KIND])

        def add_rank(rank: int, spans: Column) -> Column:
            return transform(
                spans,
                lambda span: _named_struct(
                    start=span.start, rank=lit(rank), end=span.end
                ),
            )

        # Two character classes can match the same run. Avoid array_distinct, which is quadratic on structs.
        def dedup(spans: Column) -> Column:
            return F.filter(spans, lambda span, i: ~span.eqNullSafe(get(spans, i - 1)))

        ordered = _let(
            sort_array(
                concat(*(add_rank(rank, spans) for rank, spans in enumerate(matches)))
            ),
            dedup,
        )
        return transform(
            ordered,
            lambda span: _named_struct(
                kind=kinds[span.rank], start=span.start, end=span.end
            ),
        )

    def _random_runs(self, text: Column, char_class: CharacterClass) -> Column:
        allow_regex = "|".join(f"(?:{regex})" for regex in self.allow_list) or "(?!)"

        def is_secret(run: Column) -> Column:
            return ~run.rlike(allow_regex) & (
                max_window_entropy(run, char_class.alphabet, char_class.window)
                >= char_class.min_bits
            )

        return _find_match_spans(
            text,
            f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}",
            is_secret,
        )


def max_window_entropy(run: Column, alphabet: str, window: int) -> Column:
    """Return the maximum sliding-window entropy, in bits per character, of a run of at least ``window`` characters.

    Given character counts ``c``, the entropy is ``log2(window) - sum(c * log2(c)) / window``. Each step
    decrements one count, increments another and updates the sum by those two terms. The window is
    initialized with padding (code 0) and is only scored once it contains no padding.
    """
    terms = [0.0, *(count * math.log2(count) for count in range(1, window + 1))]
    term_deltas = lit([after - before for before, after in pairwise(terms)])

    def build_steps(codes: Column) -> Column:
        return transform(
            codes,
            lambda code, i: _named_struct(
                enters=code, leaves=_element_or_zero(codes, i - window)
            ),
        )

    def slide_window(state: Column, step: Column) -> Column:
        def update_count(count: Column, code: Column) -> Column:
            return (
                when(code == step.enters, count + 1)
                .when(code == step.leaves, count - 1)
                .otherwise(count)
            )

        next_state = _named_struct(
            counts=transform(state.counts, update_count),
            total=state.total
            + term_deltas[state.counts[step.enters]]
            - term_deltas[state.counts[step.leaves] - 1],
            lowest=least(state.lowest, when(state.counts[0] == 0, state.total)),
        )
        return when(step.enters == step.leaves, state).otherwise(next_state)

    codes = transform(split(run, ""), lambda char: position(char, lit(alphabet)))
    initial_counts = array_prepend(array_repeat(lit(0), len(alphabet)), window)
    initial_state = _named_struct(
        counts=initial_counts, total=lit(terms[-1]), lowest=lit(terms[-1])
    )
    return aggregate(
        _let(codes, build_steps),
        initial_state,
        slide_window,
        lambda acc: math.log2(window) - least(acc.lowest, acc.total) / window,
    )


def _min_length_predicate(pattern: Pattern) -> Callable[[Column], Column]:
    if not pattern.group:
        return lambda match: length(match) >= pattern.min_length
    return (
        lambda match: length(regexp_extract(match, pattern.regex, pattern.group))
        >= pattern.min_length
    )


def _find_match_spans(
    text: Column, regex: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return the ``(start, end)`` spans of the leftmost non-overlapping matches that satisfy ``predicate``.

    Spark returns matches without their offsets. Splitting on the same regex gives the gaps between
    matches, and the cumulative gap and match lengths give the offsets.
    """

    def to_spans(matches: Column) -> Column:
        gaps = when(
            size(matches) > 0, F.slice(split(text, regex), 1, size(matches))
        ).otherwise(matches)
        ends = _running(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match)),
            try_add,
        )
        return zip_with(
            matches,
            ends,
            lambda match, end: when(
                predicate(match), _named_struct(start=end - length(match), end=end)
            ),
        )

    return array_compact(_let(regexp_extract_all(text, lit(regex), 0), to_spans))


def _replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each contiguous range covered by the sorted ``spans`` with ``replacement``."""

    def rebuild_text(context: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(
                transform(sequence(start, end - 1), lambda i: context.letters[i]), ""
            )

        def get_preceding_gap(span: Column, i: Column) -> Column:
            prev_end = _element_or_zero(context.covered_to, i - 1)
            return when(span.start > prev_end, slice_text(prev_end, span.start)).when(
                i == 0, ""
            )

        last_end = array_max(context.covered_to)
        text_length = size(context.letters)
        tail = when(
            last_end < text_length, slice_text(last_end, text_length)
        ).otherwise("")
        return array_join(
            array_append(transform(spans, get_preceding_gap), tail), replacement
        )

    return _let(
        _named_struct(
            letters=split(text, ""), covered_to=_running(spans.end, greatest)
        ),
        rebuild_text,
    )


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a prefix scan of non-negative integers. Doubling the stride avoids copying the array per element."""

    def apply_stride(totals: Column, stride: Column) -> Column:
        return transform(
            totals,
            lambda total, i: combine(total, _element_or_zero(totals, i - stride)),
        )

    def scan_array(array: Column) -> Column:
        exponents = sequence(lit(0), ceil(log2(size(array) + 1)).cast("int"))
        return aggregate(
            transform(exponents, lambda exponent: F.pow(2, exponent).cast("int")),
            array,
            apply_stride,
        )

    return _let(values, scan_array)


def _element_or_zero(values: Column, index: Column) -> Column:
    """Return the element of an integer array at ``index``, or 0 if the index is out of bounds."""
    return coalesce(get(values, index), lit(0))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how often ``body`` references it."""
    return transform(F.array(value), body)[0]


def _named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))
