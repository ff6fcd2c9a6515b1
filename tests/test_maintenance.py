"""Tests for maintenance jobs: affected files, recovery from interruptions, and backup/restore round trips."""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet
import pytest

from tests import synthetic
from tests.awkward_data import generate_edge_case_sources
from tests.support import (
    assert_same_rows,
    list_data_files,
    query_duckdb,
    make_source_df,
    rows_of,
    stopping_before_publication,
    collect_column,
    write_sources,
)
from wattshed.defaults import AS_OF
from wattshed.maintenance import migration
from wattshed.maintenance.backup import (
    BackupError,
    BackupStore,
    snapshot_warehouse_tables,
)
from wattshed.maintenance.compaction import compact
from wattshed.maintenance.corrections import delete_where, update_where
from wattshed.maintenance.inventory import get_largest_tables, table_inventory
from wattshed.maintenance.retention import drop_expired_months
from wattshed.maintenance.sharding import compute_shard_id, shard_routing
from wattshed.sources.history import get_landing_table
from wattshed.sources.tables import LANDING_LAYERS, READINGS, RIVER_FLOW, SCHEMAS
from wattshed.storage import Batch, Layout

NOVEMBER = datetime(2024, 11, 30)
DECEMBER = datetime(2024, 12, 1)
MARCH = datetime(2025, 3, 1)


@pytest.fixture
def readings(spark, warehouse):
    rows = [
        {"device_id": 1, "timestamp": NOVEMBER, "voltage": 100.0, "humidity": 127.9},
        {"device_id": 2, "timestamp": DECEMBER, "voltage": None, "humidity": 128.0},
        {"device_id": 3, "timestamp": MARCH, "humidity": -0.9},
        {"device_id": 4, "timestamp": None, "voltage": 100.0, "humidity": None},
    ]
    return get_landing_table(warehouse, READINGS).append(
        make_source_df(spark, READINGS, *rows), Batch("loads", 1)
    )


@pytest.fixture
def store(spark, tmp_path) -> BackupStore:
    return BackupStore(spark, str(tmp_path / "backups"))


def test_retention_drops_only_fully_expired_partitions(readings):
    partitions_before = readings.partitions()
    assert drop_expired_months(readings, AS_OF) == [202411]
    assert readings.partitions() == partitions_before

    assert drop_expired_months(readings, AS_OF, dry_run=False) == [202411]
    assert not Path(partitions_before.pop(202411)[0]).exists()
    assert readings.partitions() == partitions_before
    assert drop_expired_months(readings, AS_OF, dry_run=False) == []


def test_delete_preserves_null_predicate_rows_and_unaffected_partitions(readings):
    partitions_before = readings.partitions()
    assert delete_where(readings, "voltage < 180") == {202411, 0}
    assert collect_column(readings.read(), "device_id") == [2, 3]
    assert readings.partitions() == {
        month: partitions_before[month] for month in (202412, 202503)
    }
    assert delete_where(readings, "voltage < 180") == set()


def test_update_uses_original_values_and_moves_rows_across_partitions(readings):
    assignments = {
        "voltage": "humidity",
        "humidity": "voltage",
        "timestamp": "TIMESTAMP_NTZ '2025-03-02'",
    }
    with stopping_before_publication(str(readings)):
        update_where(readings, "voltage < 180", assignments)
    update_where(readings, "voltage < 180", assignments)
    assert rows_of(readings.read([202503]), "device_id", "voltage", "humidity") == [
        (1, 127.9, 100.0),
        (3, 220.0, -0.9),
        (4, None, 100.0),
    ]
    assert readings.read().count() == 4
    with pytest.raises(ValueError, match="colour"):
        update_where(readings, "true", {"colour": "'red'"})


def test_compaction_preserves_rows_and_writes_sorted_non_overlapping_files(
    spark, warehouse
):
    table = get_landing_table(warehouse, RIVER_FLOW)
    table.replace(
        synthetic.river_flow(spark, 4_000, MARCH + timedelta(days=2)).repartition(12)
    )
    original_rows = rows_of(table.read())
    february_dirs = table.partitions()[202502]

    target_file_bytes = table.footprints()[202503].bytes // 3 + 1
    assert rows_of(compact(table, [202503], target_file_bytes)) == [(202503, 12, 3)]
    assert table.partitions()[202502] == february_dirs
    files = list_data_files(table.partitions()[202503][0])
    file_timestamps = sorted(
        pyarrow.parquet.ParquetFile(file).read()["timestamp"].to_pylist()
        for file in files
    )
    assert all(
        earlier <= later for earlier, later in pairwise(sum(file_timestamps, []))
    )

    with stopping_before_publication(str(table)):
        compact(table)
    assert rows_of(table.read()) == original_rows
    assert collect_column(compact(table), "files_after") == [1, 1]
    assert rows_of(table.read()) == original_rows


@pytest.mark.parametrize(
    "stopped_at", ["raw.energy_readings", "raw.energy_consumption_raw"]
)
def test_interrupted_migration_preserves_source_table_and_completes_on_rerun(
    warehouse, readings, stopped_at
):
    with stopping_before_publication(stopped_at):
        migration.migrate(warehouse, readings, migration.READINGS_MIGRATION)
    assert readings.read().count() == 4

    migrated = migration.migrate(warehouse, readings, migration.READINGS_MIGRATION)
    assert list(map(str, warehouse.tables())) == ["raw.energy_readings"]
    assert rows_of(migrated.read(), "device_id", "humidity") == [
        (1, 127),
        (2, None),
        (3, 0),
        (4, None),
    ]


def test_migration_updates_layout_for_renamed_and_dropped_columns(warehouse, readings):
    changes = [
        migration.parse_change(text)
        for text in ("rename_column timestamp taken_at", "drop_column device_id")
    ]
    layout = migration.migrate(warehouse, readings, changes).layout
    assert (layout.time_column, list(layout.sort_by)) == ("taken_at", ["taken_at"])


@pytest.mark.parametrize(
    "change",
    [
        "drop_column timestamp",
        "drop_column colour",
        "add_column voltage int",
        "paint red",
    ],
)
def test_invalid_schema_change_leaves_table_unchanged(warehouse, readings, change):
    with pytest.raises(ValueError):
        migration.migrate(
            warehouse,
            readings,
            [migration.DropColumn("raw_data"), migration.parse_change(change)],
        )
    assert readings.version() == 1


def test_each_key_routes_to_one_stable_shard(spark, tmp_path):
    rows = generate_edge_case_sources(seed=1)[READINGS]
    data_dir = write_sources(tmp_path / "all", energy_consumption_raw=rows)
    routing_df = shard_routing(spark, data_dir)
    expected = query_duckdb(
        data_dir,
        "SELECT device_id, location_id, count(*) FROM energy_consumption_raw GROUP BY ALL",
    )
    assert_same_rows(routing_df.drop("shard").collect(), expected.fetchall())

    subset_df = shard_routing(
        spark, write_sources(tmp_path / "fewer", energy_consumption_raw=rows[:50:-9])
    )
    assert set(rows_of(subset_df.drop("row_count"))) <= set(
        rows_of(routing_df.drop("row_count"))
    )


@pytest.mark.parametrize("shards", [2, 5])
def test_even_ids_are_distributed_uniformly_across_shards(spark, shards):
    keys_df = spark.range(5_000).selectExpr("10 * id AS a", "10 * id AS b")
    shard_sizes = dict(
        rows_of(keys_df.groupBy(compute_shard_id(["a", "b"], shards)).count())
    )
    assert shard_sizes == pytest.approx(
        dict.fromkeys(range(shards), 5_000 / shards), rel=0.1
    )


def test_inventory_matches_source_counts_and_file_sizes(spark, warehouse, small_data):
    def compute_stats(name: str) -> tuple:
        month_count_sql = (
            "count(DISTINCT strftime(timestamp, '%Y%m'))"
            if "timestamp " in SCHEMAS[name]
            else "0"
        )
        size = sum(
            file.stat().st_size
            for file in list_data_files(
                f"{warehouse.root}/{LANDING_LAYERS[name]}/{name}"
            )
        )
        (counts,) = query_duckdb(
            small_data, f"SELECT count(*), {month_count_sql} FROM {name}"
        ).fetchall()
        return LANDING_LAYERS[name], name, *counts, size

    inventory = (
        table_inventory(spark, small_data, warehouse=warehouse)
        .orderBy("size_rank")
        .collect()
    )
    assert [row[:5] for row in inventory] == sorted(
        map(compute_stats, LANDING_LAYERS), key=lambda row: -row[-1]
    )
    assert get_largest_tables(warehouse, 2).collect() == inventory[:2]


def test_backup_retention_keeps_only_latest_backups(
    warehouse, readings, store, tmp_path
):
    for day in (1, 2, 3):
        report_df = store.back_up(
            snapshot_warehouse_tables(warehouse), datetime(2025, 3, day, 3), keep=2
        )
    assert store.names() == [
        "backup_local_20250302_030000",
        "backup_local_20250303_030000",
    ]
    assert rows_of(report_df) == [
        (READINGS, store.names()[1], 4, 4, True, 2, store.names()[0])
    ]
    assert len(list((tmp_path / "backups").glob("backup_*"))) == 2


def test_failed_verification_does_not_register_or_expire_backups(
    warehouse, readings, store, monkeypatch
):
    store.back_up(snapshot_warehouse_tables(warehouse), MARCH, keep=1)
    original_write = Layout.write
    monkeypatch.setattr(
        Layout,
        "write",
        lambda layout, df, path: original_write(layout, df.fillna(0), path),
    )
    with pytest.raises(BackupError, match="but its source is"):
        store.back_up(snapshot_warehouse_tables(warehouse), AS_OF, keep=1)
    assert store.names() == ["backup_local_20250301_000000"]
    assert len(store.unused_folders()) == 1


def test_restore_recovers_rows_schema_and_last_batch(spark, warehouse, readings, store):
    unchanged = warehouse.table("dds", "same").replace(spark.range(2))
    retyped = warehouse.table("dds", "retyped").replace(spark.range(3))
    original_rows = {str(table): rows_of(table.read()) for table in warehouse.tables()}
    december_dirs = readings.partitions()[202412]
    store.back_up(snapshot_warehouse_tables(warehouse), MARCH)

    delete_where(readings, "device_id = 1")
    readings.append(readings.read().where("device_id > 2"), Batch("loads", 2))
    retyped.replace(spark.range(3).selectExpr("string(id) AS id"))
    assert rows_of(store.restore(warehouse)) == [
        (READINGS, 4, 5, 1, 2, True, 4),
        ("retyped", 3, 3, 3, 3, True, 3),
        ("same", 2, 2, 0, 0, False, 2),
    ]
    assert {
        str(table): rows_of(table.read()) for table in warehouse.tables()
    } == original_rows
    assert (
        readings.last_batch("loads").number,
        unchanged.version(),
        readings.partitions()[202412],
    ) == (1, 1, december_dirs)
    assert not any(collect_column(store.restore(warehouse), "restored"))
    assert all(collect_column(store.restore(warehouse, force=True), "restored"))


def test_restore_repairs_missing_directories_and_corrupt_files(
    warehouse, readings, store, tmp_path
):
    original_rows = rows_of(readings.read())
    partition_dirs = readings.partitions()
    store.back_up(snapshot_warehouse_tables(warehouse), MARCH)

    # Simulate a missing partition directory and a corrupt data file.
    Path(partition_dirs[202411][0]).rename(tmp_path / "lost")
    list_data_files(partition_dirs[202412][0]).pop().write_bytes(
        b"not Parquet any more"
    )
    assert rows_of(store.restore(warehouse)) == [(READINGS, 4, 2, 2, 0, True, 4)]
    assert rows_of(readings.read()) == original_rows


def test_restore_uses_latest_or_named_backup_and_fails_if_none_exist(
    warehouse, readings, store
):
    with pytest.raises(BackupError, match="holds no backup"):
        store.restore(warehouse)
    store.back_up(snapshot_warehouse_tables(warehouse), MARCH)
    readings.truncate()
    store.back_up(snapshot_warehouse_tables(warehouse), AS_OF)
    readings.drop()

    assert collect_column(store.restore(warehouse), "live_rows_after") == [0]
    assert collect_column(
        store.restore(warehouse, store.names()[0]), "live_rows_after"
    ) == [4]
