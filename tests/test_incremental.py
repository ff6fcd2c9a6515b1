"""Tests for load strategies and incremental jobs: failure recovery, idempotency and newly arrived data."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from tests.support import (
    assert_matches_sql,
    append_source_file,
    make_source_df,
    rows_of,
    stopping_before_publication,
    collect_column,
)
from wattshed import trials
from wattshed.incremental import strategies
from wattshed.incremental.devices import device_table_diff, device_upsert
from wattshed.incremental.facts import (
    fact_energy_daily_incremental,
    hourly_energy_partition_overwrite,
)
from wattshed.incremental.loads import Load, get_pending_loads
from wattshed.session import create_literal_df
from wattshed.sources.tables import DEVICES, DEVICE_UPDATES, READINGS
from wattshed.storage import Layout, Warehouse

JANUARY, FEBRUARY, MARCH, APRIL = (datetime(2025, month, 10) for month in (1, 2, 3, 4))
TICK = timedelta(microseconds=1)

TARGET_TABLES = {
    "weather_insert_absent": "ods.weather_observations",
    "river_incremental_append": "ods.river_flow_incremental",
    "market_clean_incremental_merge": "dds.market_data_merged",
    "fact_energy_daily_incremental": "dds.fact_energy_daily",
    "hourly_energy_partition_overwrite": "dds.hourly_energy",
    "device_upsert": "dds.devices_current",
    "device_snapshot_history": "snapshots.devices_history",
}


@pytest.fixture
def rows(spark):
    return lambda *values: create_literal_df(
        spark, values, "id int, at timestamp_ntz, note string"
    )


@pytest.fixture
def target(warehouse, rows):
    initial_df = rows(
        (1, JANUARY, "old"), (2, FEBRUARY, "old"), (3, MARCH, "old"), (4, None, "old")
    )
    return warehouse.table("dds", "target", Layout.monthly("at")).replace(initial_df)


@pytest.mark.parametrize("name", TARGET_TABLES)
def test_job_recovers_from_interruption_and_is_idempotent(
    spark, warehouse, small_data, name
):
    def run_job():
        return getattr(trials, name)(
            spark, small_data, warehouse=Warehouse(spark, warehouse.root)
        )

    table = warehouse.find(TARGET_TABLES[name])
    with stopping_before_publication(TARGET_TABLES[name], 2):
        run_job()
    assert not table.read().isEmpty()

    assert_matches_sql(run_job(), small_data, name)
    final_version = table.version()
    run_job()
    assert table.version() == final_version


def test_pending_loads_resume_from_last_committed_load(spark, warehouse):
    table = warehouse.table("dds", "target")
    source_df = make_source_df(
        spark, READINGS, {"received_at": JANUARY}, {"received_at": MARCH}
    )
    first_load, second_load = get_pending_loads(warehouse, table, source_df, [FEBRUARY])
    assert (first_load, second_load) == (
        Load(1, None, FEBRUARY - TICK),
        Load(2, FEBRUARY - TICK, MARCH),
    )

    table.append(first_load.delivered(source_df), first_load.batch)
    assert get_pending_loads(warehouse, table, source_df, [FEBRUARY]) == [second_load]
    table.append(second_load.delivered(source_df), second_load.batch)
    assert get_pending_loads(warehouse, table, source_df, [FEBRUARY]) == []
    assert rows_of(table.read()) == rows_of(source_df)

    extended_df = source_df.union(
        make_source_df(spark, READINGS, {"received_at": datetime.max})
    )
    assert get_pending_loads(warehouse, table, extended_df, [FEBRUARY]) == [
        Load(3, MARCH, datetime.max)
    ]


def test_late_reading_recomputes_only_affected_key(spark, warehouse, tmp_path):
    on_time_reading = {"timestamp": JANUARY, "received_at": JANUARY}
    append_source_file(
        tmp_path,
        READINGS,
        on_time_reading,
        {**on_time_reading, "device_id": 2},
        {"timestamp": MARCH, "received_at": MARCH},
    )
    fact_energy_daily_incremental(spark, str(tmp_path), warehouse=warehouse)
    march_partition = warehouse.find("dds.fact_energy_daily").partitions()[202503]

    append_source_file(
        tmp_path,
        READINGS,
        {"timestamp": JANUARY, "received_at": APRIL, "energy_kwh": -80.0},
    )
    fact_df = fact_energy_daily_incremental(spark, str(tmp_path), warehouse=warehouse)
    assert rows_of(
        fact_df, "date_key", "device_id", "daily_energy_kwh", "load_run"
    ) == [
        (date(2025, 1, 10), 1, -30, 2),
        (date(2025, 1, 10), 2, 50, 1),
        (date(2025, 3, 10), 1, 50, 1),
    ]
    assert (
        warehouse.find("dds.fact_energy_daily").partitions()[202503] == march_partition
    )
    assert (
        warehouse.find("dq_checks.fact_energy_daily_test_failures").read().count() == 1
    )


def test_hourly_overwrite_does_not_rewrite_closed_months(spark, warehouse, tmp_path):
    append_source_file(
        tmp_path,
        READINGS,
        *({"timestamp": ts, "received_at": ts} for ts in (JANUARY, FEBRUARY)),
    )
    hourly_energy_partition_overwrite(spark, str(tmp_path), warehouse=warehouse)
    january_partition = warehouse.find("dds.hourly_energy").partitions()[202501]

    append_source_file(
        tmp_path,
        READINGS,
        *({"timestamp": ts, "received_at": APRIL} for ts in (JANUARY, FEBRUARY)),
    )
    hourly_df = hourly_energy_partition_overwrite(
        spark, str(tmp_path), warehouse=warehouse
    )
    assert rows_of(hourly_df, "month", "readings_count", "load_run") == [
        (202501, 1, 1),
        (202502, 2, 2),
    ]
    assert warehouse.find("dds.hourly_energy").partitions()[202501] == january_partition


def test_high_watermark_is_exclusive_unless_lookback_is_set(target, rows):
    source_df = rows(
        (5, FEBRUARY, ""), (6, MARCH, ""), (7, MARCH + TICK, ""), (8, None, "")
    )
    assert collect_column(
        strategies.filter_newer_than_target(source_df, target, "at"), "id"
    ) == [7]
    assert collect_column(
        strategies.filter_newer_than_target(source_df, target, "at", timedelta(days=1)),
        "id",
    ) == [6, 7]


def test_upsert_handles_key_moving_between_partitions(target, rows):
    february_partition = target.partitions()[202502]
    strategies.delete_and_insert(
        target, rows((1, APRIL, "new"), (5, None, "new")), ["id"]
    )
    assert rows_of(target.read(), "id", "note") == [
        (1, "new"),
        (2, "old"),
        (3, "old"),
        (4, "old"),
        (5, "new"),
    ]
    assert target.partitions()[202502] == february_partition


def test_insert_absent_checks_keys_across_all_partitions(target, rows):
    strategies.insert_absent(target, rows((1, APRIL, "new"), (5, APRIL, "new")), ["id"])
    assert collect_column(target.read().where("note = 'new'"), "id") == [5]


def test_overwrite_replaces_only_partitions_with_incoming_rows(target, rows):
    strategies.overwrite_partitions(target, rows((5, JANUARY, "new"), (6, None, "new")))
    assert collect_column(target.read(), "id") == [2, 3, 5, 6]


def test_range_overwrite_clears_partitions_without_incoming_rows(target, rows):
    strategies.overwrite_partitions_from(
        target, rows((5, MARCH, "new"), (6, JANUARY, "closed")), 202502
    )
    assert collect_column(target.read(), "id") == [1, 4, 5]


def test_scd2_opens_new_version_only_for_newer_updates(warehouse, rows):
    history_table = warehouse.table(
        "snapshots", "history", strategies.scd2_layout(["id"])
    )
    for snapshot_df in (
        rows((1, JANUARY, "a"), (2, FEBRUARY, "a"), (3, JANUARY, "a")),
        rows((1, MARCH, "a"), (2, FEBRUARY, "same time")),
        rows((1, FEBRUARY, "older"), (4, APRIL, None)),
    ):
        strategies.merge_scd2(history_table, snapshot_df, ["id"], "at")
    assert rows_of(history_table.read(), "id", "valid_from", "valid_to", "note") == [
        (1, JANUARY, MARCH, "a"),
        (1, MARCH, None, "a"),
        (2, FEBRUARY, None, "a"),
        (3, JANUARY, None, "a"),
        (4, APRIL, None, None),
    ]


def test_device_upsert_writes_audit_columns(spark, warehouse, tmp_path):
    append_source_file(
        tmp_path, DEVICE_UPDATES, {"created_at": JANUARY, "updated_at": MARCH}
    )
    device_upsert(spark, str(tmp_path), warehouse=warehouse)
    stored_df = (
        warehouse.find("dds.devices_current")
        .read()
        .select("created_at", "updated_at", "load_run", "model_name")
    )
    assert rows_of(stored_df) == [(JANUARY, MARCH, 1, "devices_current")]


def test_missing_audit_timestamps_default_to_run_time(spark):
    df = create_literal_df(spark, [(None,)], "created_at timestamp_ntz")
    assert rows_of(strategies.with_audit_columns(df, 7, "model", APRIL)) == [
        (APRIL, APRIL, 7, "model")
    ]


def test_diff_counts_devices_by_change_type(spark, warehouse, tmp_path):
    append_source_file(
        tmp_path, DEVICES, *({"device_id": device_id} for device_id in (1, 2, 3, 4))
    )
    append_source_file(
        tmp_path,
        DEVICE_UPDATES,
        {"device_id": 1},
        {"device_id": 2, "status": None},
        {"device_id": 5},
    )
    device_table_diff(spark, str(tmp_path), warehouse=warehouse)
    totals = dict(rows_of(warehouse.find("audit.device_diff_totals").read()))
    assert totals == {"unchanged": 1, "changed": 1, "removed": 2, "added": 1}
