"""Brute-force reference implementations of the corpus operators."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations, groupby

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def flags_to_spans(flags: Sequence) -> list[tuple[int, int]]:
    runs = (
        list(run)
        for flag, run in groupby(range(len(flags)), key=lambda i: flags[i])
        if flag
    )
    return [(run[0], run[-1] + 1) for run in runs]


def remove_repeats(
    texts: dict[int, str | None], min_length: int
) -> dict[int, tuple[list, bytes]]:
    """Deduplicate substrings and return each document's removed spans and remaining bytes."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removed = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            window = data[start : start + min_length]
            if window in seen:
                removed[start : start + min_length] = b"\1" * min_length
            seen.add(window)
        result[doc_id] = flags_to_spans(removed), bytes(
            byte for byte, flag in zip(data, removed, strict=True) if not flag
        )
    return result


def find_maximal_repeats(symbols: Sequence, min_length: int) -> dict[tuple, list[int]]:
    """Map each maximal repeat to the start offsets of its occurrences."""
    starts = defaultdict(list)
    for start in range(len(symbols)):
        for end in range(start + min_length, len(symbols) + 1):
            starts[tuple(symbols[start:end])].append(start)
    padded = ["start", *symbols, "end"]
    return {
        repeat: offsets
        for repeat, offsets in starts.items()
        if len({padded[i] for i in offsets}) > 1
        and len({padded[i + len(repeat) + 1] for i in offsets}) > 1
    }


def compute_rule_metrics(text: str | None) -> dict[str, int]:
    words = words_of(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum((text or "").count(symbol) for symbol in "#*$%&|<>"),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + k
                for i, window in enumerate(windows)
                if counts[window] > 1
                for k in range(8)
            }
        ),
    }


def entropy(text: str) -> float:
    return -sum(
        n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()
    )


def known_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assign_regex = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    patterns = (
        ("assign", assign_regex, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    )
    spans = [
        (kind, *match.span())
        for kind, regex, group, min_length in patterns
        for match in re.finditer(regex, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def count_shingles(text: str | None) -> Counter:
    words = words_of(text)
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def weighted_jaccard(left: Counter, right: Counter) -> Fraction:
    overlap = sum(min(left[key], right[key]) for key in left.keys() & right.keys())
    return Fraction(overlap, left.total() + right.total() - overlap)


def find_component_roots(
    nodes: Sequence[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def cluster_near_duplicates(texts: dict[int, str | None]) -> dict[int, int]:
    """Map each document to its near-duplicate cluster by comparing all pairs."""
    bags = {doc_id: count_shingles(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(bags, 2)
        if weighted_jaccard(bags[a], bags[b]) >= Fraction(4, 5)
    ]
    return find_component_roots(list(texts), edges)


def alignment_score(item: Sequence, passage: Sequence) -> int:
    scores = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for i, item_word in enumerate(item, 1):
        for j, passage_word in enumerate(passage, 1):
            diagonal = scores[i - 1][j - 1] + (2 if item_word == passage_word else -1)
            scores[i][j] = max(0, diagonal, scores[i - 1][j] - 1, scores[i][j - 1] - 1)
    return max(map(max, scores))
