import random
import string
from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, make_edge_case_corpus
from unspent.llm import queries
from unspent.llm.secret_scan import SecretScanner, max_window_entropy

pytestmark = pytest.mark.side_by_side

# All credentials in this module are fake test values.
RANDOM_KEY = "q7Zx9LmT2vRw8KpY4sNc6HgB"
HEX_KEY = "9f8e7d6c5b4a39281706"
ACCESS_KEY = "AKIA" + "Q" * 14
FRAGMENTS = [
    *(
        "password",
        "Token",
        "API_key",
        "apikey",
        "ſecret",
        "secret",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
        "😀",
        "AKIA",
    ),
    *(
        "short",
        "twelve.chars",
        HEX_KEY[:15],
        HEX_KEY,
        ACCESS_KEY,
        ACCESS_KEY[:-1],
        "token=",
        "passwd = ",
    ),
]


def scan_secrets(spark, texts):
    rows = (
        SecretScanner()
        .scan(make_corpus(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    return [row.secrets for row in rows]


def by_pattern(spans):
    return [span for span in spans if span.kind != "entropy"]


def test_pattern_detection_and_redaction_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(300)
    ] + [f"é {HEX_KEY[:16]}" * 5000]
    detected = scan_secrets(spark, texts)
    assert list(map(by_pattern, detected)) == list(
        map(brute_force.known_secrets, texts)
    )

    redacted = (
        SecretScanner()
        .redact(make_corpus(spark, enumerate(texts)), "<>")
        .orderBy("doc_id")
        .collect()
    )
    for text, spans, row in zip(texts, detected, redacted, strict=True):
        masked = {i for span in spans for i in range(span.start, span.end)}
        assert row.text == "".join(
            c if i not in masked else "<>" * (i - 1 not in masked)
            for i, c in enumerate(text)
        )


def test_max_window_entropy_matches_brute_force(spark):
    rng = random.Random(0)
    texts = [
        "".join(
            rng.choices(string.hexdigits[: rng.randint(1, 22)], k=rng.randint(12, 60))
        )
        for _ in range(100)
    ]
    entropies = make_corpus(spark, enumerate(texts)).select(
        "text", max_window_entropy(col("text"), string.hexdigits, 12)
    )
    for text, bits in entropies.collect():
        assert bits == pytest.approx(
            max(brute_force.entropy(text[i : i + 12]) for i in range(len(text) - 11)),
            abs=1e-9,
        )


def test_high_entropy_window_flags_entire_low_entropy_token(spark):
    padded = "z" * 200 + RANDOM_KEY + "z" * 200
    assert scan_secrets(
        spark, [f"😀 {RANDOM_KEY}.", padded, HEX_KEY.upper(), "z1z" * 20]
    ) == [
        [("entropy", 2, 26)],
        [("entropy", 0, 424)],
        [("entropy", 0, 20)],
        [],
    ]


def test_allow_list_suppresses_entropy_matches_but_not_pattern_matches(spark):
    non_secrets = [
        "3b241101-e2bb-4255-8caf-4136c566a962",
        f"{RANDOM_KEY}EXAMPLE",
        "org/licenses/LICENSE-2",
        "theQuickBrownFoxJumpsOver",
        string.ascii_letters + "1z",
    ]
    assert scan_secrets(spark, [*non_secrets, f"token={RANDOM_KEY}EXAMPLE"]) == [
        []
    ] * 5 + [[("assign", 0, 37)]]
    unsuppressed = SecretScanner(allow_list=()).scan(
        make_corpus(spark, enumerate(non_secrets[1:]))
    )
    assert all(row.secrets for row in unsuppressed.collect())


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_corpus(spark)
    rows = SecretScanner().scan(docs).collect()
    assert [by_pattern(row.secrets) for row in rows] == [
        brute_force.known_secrets(text) for _, text in EDGE_CASE_ROWS
    ]
    assert SecretScanner().redact(docs).exceptAll(docs).select(
        "doc_id", "text"
    ).collect() == [(5, "[REDACTED]")]
    assert scan_secrets(spark, []) == []


def test_scans_sample_data_without_python_udfs(spark, sample_dir):
    scanned = queries.secret_scan(spark, sample_dir)
    assert "Python" not in scanned._jdf.queryExecution().executedPlan().toString()
    for row in scanned.join(
        queries.read_table(spark, sample_dir, "documents"), "doc_id"
    ).collect():
        spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in brute_force.known_secrets(row.text)
        ]
        assert row.base_sha256 == sha256(",".join(spans).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans) and set(
            spans
        ) <= set(row.spans.split(","))
