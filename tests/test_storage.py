"""Tests for table storage: commit visibility, concurrent writes and file cleanup."""

from __future__ import annotations

from datetime import datetime

import pyarrow.parquet
import pytest

from tests.support import (
    list_data_files,
    physical_plan,
    rows_of,
    stopping_before_publication,
    collect_column,
)
from wattshed.maintenance.inventory import unused_folders
from wattshed.session import create_literal_df
from wattshed.storage import Batch, Layout, Warehouse
from wattshed.storage.catalog import register
from wattshed.storage.files import ConcurrentWriteError
from wattshed.storage.table import MissingTableError

JANUARY = datetime(2025, 1, 31, 23, 59, 59)
FEBRUARY = datetime(2025, 2, 1)


@pytest.fixture
def events(spark):
    return lambda *rows: create_literal_df(
        spark, rows, "id int, at timestamp_ntz"
    ).coalesce(1)


@pytest.fixture
def table(warehouse, events):
    df = events((2, JANUARY), (1, JANUARY), (3, FEBRUARY), (4, None))
    return warehouse.table("raw", "events", Layout.monthly("at", "id")).replace(df)


def reopen_table(warehouse: Warehouse):
    return Warehouse(warehouse.spark, warehouse.root).table("raw", "events")


def test_rows_are_partitioned_by_month_and_sorted(warehouse, table):
    reopened = reopen_table(warehouse)
    assert reopened.read().columns == ["id", "at"]
    assert rows_of(reopened.read(with_period=True), "id", "month") == [
        (1, 202501),
        (2, 202501),
        (3, 202502),
        (4, None),
    ]
    (january_file,) = list_data_files(reopened.partitions()[202501][0])
    assert pyarrow.parquet.ParquetFile(january_file).read()["id"].to_pylist() == [1, 2]


def test_read_between_prunes_partitions(table):
    january_df = table.read_between(datetime(2025, 1, 1), FEBRUARY)
    assert "PartitionFilters: [isnotnull(month" in physical_plan(january_df)
    assert collect_column(january_df, "id") == [1, 2]


def test_replace_can_read_from_target_table(table):
    assert collect_column(table.replace(table.read().where("id > 2")).read(), "id") == [
        3,
        4,
    ]


def test_failed_write_preserves_existing_rows(spark, table):
    fail_on_last_row_expr = "int(IF(id = 99, raise_error('lost'), id)) AS id"
    failing_df = spark.range(0, 100, 1, 4).selectExpr(
        fail_on_last_row_expr, "localtimestamp() AS at"
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    assert collect_column(table.read(), "id") == [1, 2, 3, 4]


def test_uncommitted_files_are_invisible_and_reported_as_orphans(
    warehouse, table, events
):
    with stopping_before_publication("raw.events"):
        table.append(events((5, JANUARY)))
    assert collect_column(table.read(), "id") == [1, 2, 3, 4]
    (orphan_dir,) = unused_folders(warehouse)
    assert len(list_data_files(orphan_dir)) == 1


def test_append_is_idempotent_per_writer_and_batch(warehouse, table, events):
    table.append(events((5, None)), Batch("stream", 0))
    reopen_table(warehouse).append(events((5, None)), Batch("stream", 0)).append(
        events((6, None)), Batch("other", 0)
    )
    assert collect_column(table.read(), "id") == [1, 2, 3, 4, 5, 6]


def test_replace_partitions_leaves_other_partitions_unchanged(table, events):
    partitions_before = table.partitions()
    table.replace_partitions(events((9, FEBRUARY)), [202502, None])
    assert collect_column(table.read(), "id") == [1, 2, 9]
    assert table.partitions()[202501] == partitions_before[202501]


def test_rewrite_preserves_concurrently_appended_rows(warehouse, table, events):
    def transform(df):
        reopen_table(warehouse).append(events((7, JANUARY)), Batch("stream", 3))
        return df.where("id <> 1")

    table.rewrite([202501], transform)
    assert collect_column(table.read(), "id") == [2, 3, 4, 7]
    assert table.has_taken(Batch("stream", 3))


def test_conflicting_rewrites_reject_second_commit(warehouse, table):
    def transform(df):
        reopen_table(warehouse).rewrite(
            [202501], lambda other_df: other_df.where("id <> 2")
        )
        return df.where("id <> 1")

    with pytest.raises(ConcurrentWriteError):
        table.rewrite([202501], transform)
    assert collect_column(table.read(), "id") == [1, 3, 4]


def run_after_next_call(monkeypatch, target, method_name: str, action) -> None:
    """Simulate a concurrent job by running ``action`` immediately after the next call to the method."""
    original = getattr(target, method_name)

    def wrapper(*args):
        monkeypatch.undo()
        result = original(*args)
        action()
        return result

    monkeypatch.setattr(target, method_name, wrapper)


def test_replace_fails_on_concurrent_append_without_data_loss(
    warehouse, table, events, monkeypatch
):
    run_after_next_call(
        monkeypatch,
        Layout,
        "write",
        lambda: reopen_table(warehouse).append(events((7, None))),
    )
    with pytest.raises(ConcurrentWriteError):
        table.replace(table.read().where("id > 2"))
    assert collect_column(table.read(), "id") == [1, 2, 3, 4, 7]


def test_concurrent_appends_both_commit(warehouse, table, events, monkeypatch):
    run_after_next_call(
        monkeypatch,
        table,
        "version",
        lambda: reopen_table(warehouse).append(events((7, None))),
    )
    assert collect_column(table.append(events((6, None))).read(), "id") == [
        1,
        2,
        3,
        4,
        6,
        7,
    ]


def test_schema_evolution_is_opt_in_and_rejects_type_changes(spark, table, events):
    new_column_df = events((5, None)).selectExpr("'note' AS note", "at")
    with pytest.raises(ValueError, match="new rows have"):
        table.append(new_column_df)
    with pytest.raises(ValueError, match="new rows have"):
        table.append(events((5, None)).selectExpr("string(id) AS id", "at"), widen=True)
    assert rows_of(table.append(new_column_df, widen=True).read([None])) == [
        (4, None, None),
        (None, None, "note"),
    ]


def test_truncate_preserves_schema_and_drop_removes_table(table):
    table.truncate()
    assert table.read().dtypes == [("id", "int"), ("at", "timestamp_ntz")]
    assert table.read().isEmpty()
    table.drop()
    assert not table.exists()
    with pytest.raises(MissingTableError):
        table.read()


def test_rename_does_not_copy_data_files(warehouse, table):
    files = list_data_files(warehouse.root)
    table.rename(warehouse.table("ods", "renamed"))
    assert list(map(str, warehouse.tables())) == ["ods.renamed"]
    assert warehouse.find("ods.renamed").read().count() == 4
    assert list_data_files(warehouse.root) == files
    assert unused_folders(warehouse) == []


def test_cleanup_removes_superseded_files_from_current_run(warehouse, table, events):
    files = list_data_files(warehouse.root)
    assert table.replace(events((5, None))).sweep() == []
    assert not files & list_data_files(warehouse.root)


def test_cleanup_preserves_files_from_previous_runs(warehouse, table, events):
    files = list_data_files(warehouse.root)
    retained_dirs = reopen_table(warehouse).replace(events((5, None))).sweep()
    assert retained_dirs == unused_folders(warehouse) != []
    assert files < list_data_files(warehouse.root)


def test_views_and_queries_read_latest_table_version(warehouse, table, events):
    warehouse.create_view(
        "dds", "late_events", "SELECT id FROM {events} WHERE id > 3", events=table
    )
    table.append(events((5, FEBRUARY)))
    assert rows_of(
        warehouse.sql(
            "SELECT id, month FROM {dds.late_events} JOIN {raw.events} USING (id)"
        )
    ) == [
        (4, None),
        (5, 202502),
    ]


@pytest.mark.parametrize("source", ["{raw.events}", "range(1)"])
def test_sql_preserves_non_placeholder_braces(warehouse, table, source):
    assert (
        warehouse.sql("SELECT '[0-9]{3} {}' FROM " + source).first()[0] == "[0-9]{3} {}"
    )


def test_catalog_matches_committed_data(spark, warehouse, table, events):
    reopen_table(warehouse).replace_partitions(events((9, FEBRUARY)), [202502])
    table.append(events((10, JANUARY)).selectExpr("*", "'note' AS note"), widen=True)
    warehouse.table("raw", "undated", Layout.monthly("at")).replace(events((1, None)))
    warehouse.table("dds", "plain").replace(events((1, JANUARY)))
    warehouse.table("dds", "empty").replace(events((1, JANUARY))).truncate()
    warehouse.define_view(
        "cdm", "late", "SELECT id FROM {events} WHERE id > 3", events=table
    )

    assert len(register(warehouse, "shown_")) == 5
    for layer, name in warehouse.entries():
        catalog_df = spark.newSession().table(f"shown_{layer}.{name}")
        stored_df = warehouse.read(layer, name)
        assert (catalog_df.dtypes, rows_of(catalog_df)) == (
            stored_df.dtypes,
            rows_of(stored_df),
        )


@pytest.mark.parametrize("name", ["..", "a/b", "_hidden", ""])
def test_rejects_unsafe_table_names(warehouse, name):
    with pytest.raises(ValueError, match="must start with a letter"):
        warehouse.table("raw", name)


def test_document_save_rejects_stale_version(warehouse):
    document = warehouse.document("notes")
    for number in range(12):
        document.save({"number": number})
    with pytest.raises(ConcurrentWriteError):
        document.save({"number": "stale"}, after=11)
    with pytest.raises(ConcurrentWriteError):
        document.save({"number": "very stale"}, after=1)
    assert document.load() == {"number": 11}
