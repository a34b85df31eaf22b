"""Tests for warehouse builds, data quality gates, restarts, the database and the CLI."""

from datetime import date

import pytest
from tests.support.tables import to_dataframe, student, values, write_tables
from unspent.catalog import QUERIES
from unspent.cli import main
from unspent.operators.checks import DataTestFailure
from unspent.quality.suite import MODEL_TESTS, check_model
from unspent.sources.table import Table

VALID_TABLES = {
    "raw_students": [student(1)],
    "raw_payments": [(1, 1, "2026-01-01 08:00", 8, 10)],
    "raw_lessons": [(1, 1, "2026-01-02", 6)],
}
OVERDRAWN_TABLES = {**VALID_TABLES, "raw_lessons": [(1, 1, "2026-01-02", 9)]}


@pytest.mark.side_by_side
def test_data_tests_report_failures_for_invalid_ledger(spark):
    ledger = spark.sql(
        """VALUES (1, 1, 1, 0), (1, 1, 1, 0), (1, 1, 2, 0), (2, NULL, NULL, NULL), (3, 9, 1, -1), (4, 9, 1, 0)
           AS ledger(lesson_id, student_id, payment_rk, remaining_cycle_hours)"""
    )
    report = check_model(
        "lesson_allocations", ledger, to_dataframe(spark, "raw_students", [student(1)])
    )
    assert {
        (outcome.test_name, outcome.column_name): outcome.failures
        for outcome in report.outcomes
    } == {
        ("not_null", "student_id"): 1,
        ("not_null", "payment_rk"): 1,
        ("balance_not_negative", "remaining_cycle_hours"): 1,
        ("unique_combination", "lesson_id,payment_rk"): 1,
        ("max_occurrences", "lesson_id"): 1,
        ("relationships", "student_id"): 2,
    }


@pytest.mark.side_by_side
def test_strict_test_suite_raises(spark, tmp_path):
    with pytest.raises(DataTestFailure):
        QUERIES["data_test_suite"](
            spark, write_tables(tmp_path, OVERDRAWN_TABLES), strict=True
        )


@pytest.mark.side_by_side
def test_staging_registers_view_and_rejects_conflicting_duplicates(spark, tmp_path):
    session = spark.newSession()
    folder = write_tables(
        tmp_path,
        {
            **VALID_TABLES,
            "raw_lessons": [(1, 1, "2026-01-02", 1), (1, 1, "2026-01-02", 2)],
        },
    )
    QUERIES["stg_payments"](session, folder)
    assert values(session.sql("SELECT hours_purchased FROM stg_payments")) == [(8,)]
    with pytest.raises(DataTestFailure, match="lesson_id"):
        QUERIES["stg_lessons"](session, folder)


@pytest.mark.side_by_side
def test_cli_runs_end_to_end_from_csv_to_dashboard(spark, tmp_path):
    csv_lines_by_table = {
        "raw_students": ["1,2025-01-01 00:00:00,ES,Paid,relocator,english"],
        "raw_payments": ["1,1,2026-01-01 08:00:00,8,10", "2,1,yesterday,8,10"],
        "raw_lessons": ["1,1,2026-01-02 10:00:00.250,6"],
    }
    for name, lines in csv_lines_by_table.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(["header", *lines]))
    folder = str(tmp_path / "warehouse")
    assert main(["load-csv", str(tmp_path), folder]) == 0
    assert main(["build", folder, folder, "--as-of", "2026-01-10"]) == 0
    assert main(["advance", folder, folder, "--to", "2026-02-01"]) == 0
    assert main(["dashboard", folder]) == 0
    assert (
        main(
            [
                "show",
                folder,
                "segment_breakdown",
                "--month",
                "2026-01-01",
                "--plan-sizes",
                "8",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "fill-month-ends",
                folder,
                folder,
                "--since",
                "2025-12-01",
                "--as-of",
                "2026-02-01",
            ]
        )
        == 0
    )
    assert values(
        Table.named(spark, "month_end_breakage", folder).read(), "actual_breakage_usd"
    ) == [(0,), (20,)]
    quarantine = Table.named(spark, "quarantined_lines", folder).read()
    assert values(quarantine, "line_no", "bad_column") == [(3, "payment_ts")]
    kpis = Table.named(spark, "overview_kpis", folder).read()
    assert values(
        kpis, "cycle_end_month", "actual_breakage_usd", "total_revenue_usd"
    ) == [(date(2026, 1, 1), 20, 32)]


@pytest.mark.side_by_side
def test_cli_exits_nonzero_when_data_tests_fail(spark, awkward_dir, tmp_path):
    assert main(["build", awkward_dir, str(tmp_path), "--gated"]) == 1


def test_cli_lists_every_query(capsys):
    assert main(["list"]) == 0
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)
