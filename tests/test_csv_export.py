"""Tests for strict parsing of CSV exports. The edge-case and malformed lines are synthetic."""

import csv
import io
import random
from datetime import datetime
from decimal import Decimal

import pytest

from tests.support.tables import to_dataframe, values
from unspent.sources.csv_export import parse_lines, read_export

TIMESTAMP_TEXT = "2025-06-02 17:40:05"
PARSED_TIMESTAMP = datetime.fromisoformat(TIMESTAMP_TEXT)
VALID_LINES = {
    f"1,2,{TIMESTAMP_TEXT}.120,8,22.5": (
        1,
        2,
        PARSED_TIMESTAMP.replace(microsecond=120_000),
        8,
        Decimal("22.5"),
    ),
    f'"1","","{TIMESTAMP_TEXT}","-4","0"': (1, None, PARSED_TIMESTAMP, -4, 0),
    ",,,,": (None,) * 5,
    f"007,-9223372036854775808,{TIMESTAMP_TEXT}.000001,0,1.33335": (
        7,
        -(2**63),
        PARSED_TIMESTAMP.replace(microsecond=1),
        0,
        Decimal("1.3334"),
    ),
    "1,2,2024-02-29 23:59:59,8,-1.33335": (
        1,
        2,
        datetime(2024, 2, 29, 23, 59, 59),
        8,
        Decimal("-1.3334"),
    ),
    f"1,2,{TIMESTAMP_TEXT},8,99999999.99994": (
        1,
        2,
        PARSED_TIMESTAMP,
        8,
        Decimal("99999999.9999"),
    ),
}
MALFORMED_LINES = [
    f"1,2,{TIMESTAMP_TEXT},8",
    f"1,2,{TIMESTAMP_TEXT},8,1,",
    f"1;2;{TIMESTAMP_TEXT};8;1",
    f'1,2,"{TIMESTAMP_TEXT},8,1',
    f'1,2",{TIMESTAMP_TEXT},8,1',
    f'"1" ,2,{TIMESTAMP_TEXT},8,1',
    " ",
]
INVALID_VALUES = {
    "payment_id": [
        "+1",
        " 1",
        "1.0",
        "2.6E+10",
        "١",
        "9223372036854775808",
        "1\n",
        "payment_id",
    ],
    "payment_ts": [
        "2025-06-02",
        "2025-06-02T17:40:05",
        "2025-02-29 00:00:00",
        "2025-06-02 24:00:00",
        "2025-06-02 23:59:60",
        "0000-01-01 00:00:00",
        f"{TIMESTAMP_TEXT}.",
        f"{TIMESTAMP_TEXT}.1234567",
        f"{TIMESTAMP_TEXT}Z",
    ],
    "hours": ["2147483648", "8.5"],
    "price_per_hour_usd": [".5", "5.", "NaN", "$18", '"1,5"', "1e2", "99999999.99995"],
}


def make_line_with_field(column: str, text: str) -> str:
    fields = {
        "payment_id": "1",
        "student_id": "2",
        "payment_ts": TIMESTAMP_TEXT,
        "hours": "8",
        "price_per_hour_usd": "x",
    }
    return ",".join((fields | {column: text}).values())


def parse_test_lines(spark, table: str, texts: list[str]):
    lines = [
        (n, f"{table}/0.csv", n, text)
        for n, text in enumerate(["the header", "", *texts], 1)
    ]
    return parse_lines(to_dataframe(spark, "export_lines", lines), table)


@pytest.fixture(scope="module")
def outcomes(spark):
    invalid_lines = [
        make_line_with_field(column, text)
        for column, texts in INVALID_VALUES.items()
        for text in texts
    ]
    return {
        row.line_text: row
        for row in parse_test_lines(
            spark, "raw_payments", [*VALID_LINES, *MALFORMED_LINES, *invalid_lines]
        ).collect()
    }


def test_headers_and_empty_lines_are_skipped(outcomes):
    assert not {"the header", ""} & set(outcomes)


@pytest.mark.parametrize("line", VALID_LINES)
def test_valid_line_parses_to_expected_values(outcomes, line):
    assert tuple(outcomes[line])[4:] == (*VALID_LINES[line], None, None)


@pytest.mark.parametrize("line", MALFORMED_LINES)
def test_malformed_line_is_rejected(outcomes, line):
    assert (outcomes[line].reason, outcomes[line].bad_column) == ("shape", None)


@pytest.mark.parametrize(
    ("column", "text"),
    [(column, text) for column, texts in INVALID_VALUES.items() for text in texts],
)
def test_first_invalid_column_is_reported(outcomes, column, text):
    outcome = outcomes[make_line_with_field(column, text)]
    assert (outcome.reason, outcome.bad_column) == ("value", column)


def test_round_trip_preserves_arbitrary_text(spark):
    rng = random.Random(3)
    alphabet = ',""\\ a#\t\0\'é￿\U0001f4da'
    texts = [
        ["".join(rng.choices(alphabet, k=rng.randint(0, 6))) for _ in range(4)]
        for _ in range(500)
    ]
    texts.append(['",' * 50_000, "x" * 100_000, "", " "])
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(
        [n, "", *fields] for n, fields in enumerate(texts)
    )
    parsed_df = parse_test_lines(spark, "raw_students", buffer.getvalue().split("\n"))
    actual = values(
        parsed_df,
        "student_id",
        "country_code",
        "acquisition_channel",
        "persona",
        "first_subject",
    )
    assert actual == [
        (n, *(field or None for field in fields)) for n, fields in enumerate(texts)
    ]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    (tmp_path / "raw_lessons").mkdir()
    line_counts = {
        "raw_students.csv": 3,
        "raw_payments.csv": 2000,
        "raw_lessons/a.csv": 700,
        "raw_lessons/b.csv": 1,
    }
    for name, line_count in line_counts.items():
        (tmp_path / name).write_bytes(
            b"".join(b"%d\r\n" % n for n in range(1, line_count + 1))
        )
    lines = values(read_export(session, str(tmp_path)))
    assert [line_id for line_id, *_ in lines] == list(
        range(1, sum(line_counts.values()) + 1)
    )
    assert all(str(line_no) == text for _, _, line_no, text in lines)
    assert {name.split("/")[0] for _, name, *_ in lines} == {
        "raw_students",
        "raw_payments",
        "raw_lessons",
    }
