"""Tests that table writes are atomic and preserve unrelated files and files still in use."""

from datetime import date
from pathlib import Path

import pytest

from tests.support.tables import values
from unspent.operators.relational import materialize, create_small_dataframe
from unspent.sources import files
from unspent.sources.table import Table


@pytest.fixture
def rows(spark):
    return lambda *records: create_small_dataframe(
        spark, records, "owner int, part int, text string"
    )


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, tmp_path / "a table")


def test_replace_preserves_unrelated_files_and_earlier_snapshots(table, rows):
    old_snapshot = table.replace(rows((1, 1, "old")), note="first").read()
    unrelated_file = Path(table.path, "keep.txt")
    unrelated_file.write_text("not the table's")
    table.replace(rows((2, 1, "new")))
    assert (values(table.read(), "text"), table.properties) == ([("new",)], {})
    assert values(old_snapshot, "text") == [("old",)]
    assert unrelated_file.exists()
    assert len(table.unused_folders()) == 1


def test_failed_write_leaves_table_unchanged(spark, table, rows):
    table.replace(rows((1, 1, "old")))
    failing = spark.range(100).selectExpr(
        "1 AS owner", "1 AS part", "IF(id = 99, raise_error('lost'), 'new') AS text"
    )
    with pytest.raises(Exception, match="lost"):
        table.upsert(failing, ["owner"])
    assert values(table.read()) == [(1, 1, "old")]


def test_uncommitted_first_write_does_not_create_table(table, rows):
    table.stage(rows((1, 1, "half")))
    with pytest.raises(FileNotFoundError):
        table.read()


def test_upserts_by_different_keys_apply_in_order(table, rows):
    table.replace(rows((1, 1, "a"), (1, 2, "b"), (2, 1, "c"), (None, 1, "d")))
    table.upsert(rows((1, 2, "B"), (None, 1, "D")), ["owner", "part"])
    table.exchange(rows(), [rows((2, 0, "")).select("owner")])
    table.append(rows((2, 5, "e")))
    expected = [(None, 1, "D"), (1, 1, "a"), (1, 2, "B"), (2, 5, "e")]
    assert values(table.read()) == expected
    assert values(table.last_written()) == [(2, 5, "e")]
    assert values(table.spark.read.parquet(*table.folders())) == expected
    assert values(table.spark.sql(table.as_sql())) == expected


def test_appends_are_compacted_without_losing_properties(table, rows, monkeypatch):
    monkeypatch.setattr("unspent.sources.table.WRITES_PER_MERGE", 2)
    (base_folder,) = table.replace(rows((0, 0, "kept")), origin="first").folders()
    for n in range(5):
        table.append(rows((1, n, "added")), last=n)
    assert values(table.read(), "part") == [(0,), (0,), (1,), (2,), (3,), (4,)]
    assert (table.folders()[0], len(table.folders()), table.properties) == (
        base_folder,
        3,
        {"origin": "first", "last": 4},
    )


def test_upsert_rewrites_only_affected_partitions_and_expire_is_scoped_to_current_run(
    spark, tmp_path
):
    def make_df(*records):
        return create_small_dataframe(spark, records, "id int, day date")

    january, february, march = (date(2026, month, 9) for month in (1, 2, 3))
    Table(spark, tmp_path, by_month_of="day").replace(
        make_df((1, january), (2, february), (3, february), (4, None))
    )
    table = Table(spark, tmp_path)
    untracked_folders = [tmp_path / "notes", tmp_path / "write=of-an-earlier-run"]
    original_folders = set(table.folders())
    for untracked_folder in untracked_folders:
        untracked_folder.mkdir()
    table.upsert(make_df((2, march), (4, march)), ["id"]).expire()
    (retained_folder,) = [
        folder for folder in original_folders if Path(folder).exists()
    ]
    assert retained_folder.endswith("2026-01-01") and retained_folder in table.folders()
    assert values(spark.sql(table.as_sql())) == [
        (1, january),
        (2, march),
        (3, february),
        (4, march),
    ]
    assert (
        table.unused_folders() == [str(untracked_folders[1])]
        and untracked_folders[0].exists()
    )


def test_companion_table_is_kept_on_compact_and_dropped_on_replace(table, rows):
    table.replace(rows()).companion("log").create("entry int")
    assert table.compact().companion("log").exists()
    assert not table.replace(rows()).companion("log").exists()


def test_version_log_returns_latest_entry_and_rejects_overwrites(spark, tmp_path):
    version_log = files.VersionLog(spark, str(tmp_path))
    assert version_log.latest() is None
    for version in range(1, 20):
        version_log.add(version, {"says": version})
        assert (version_log.count(), version_log.latest()) == (
            version,
            {"says": version},
        )
    with pytest.raises(FileExistsError):
        version_log.add(19, {"says": "a second writer"})


def test_append_rejects_schema_mismatch(table, rows):
    with pytest.raises(ValueError, match="holds struct"):
        table.create("owner bigint, part int, text string").append(rows())


def test_materialize_writes_to_shared_folder(spark):
    shared_folder = files.get_shared_folder(spark).removeprefix("file:")
    assert all(shared_folder in uri for uri in materialize(spark.range(3)).inputFiles())


def test_shared_folder_must_be_configured_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(files, "SHARED_FOLDER_SETTING", "spark.unspent.neverSet")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every executor"):
        files.create_scratch_folder(spark, "step")
