"""Tests for successive runs on a persistent warehouse. Like a scheduled job, each run gets a new Warehouse instance."""

from __future__ import annotations

import logging
from datetime import date, datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet
import pytest

from tests.support import (
    NOON,
    assert_matches_sql,
    list_data_files,
    append_source_file,
    make_source_df,
    physical_plan,
    rows_of,
    session_setting,
    stopping_before_publication,
    collect_column,
    write_sources,
)
from wattshed import commands
from wattshed.analytics.estimates import approx_device_active_days
from wattshed.defaults import AS_OF
from wattshed.incremental.facts import (
    fact_energy_daily_incremental,
    get_readings_for_affected_keys,
)
from wattshed.incremental.loads import get_pending_loads
from wattshed.incremental.marts import PUBLISHED_TABLES, bi_marts_refresh
from wattshed.incremental.strategies import read_matching_days
from wattshed.incremental.telemetry import (
    river_incremental_append,
    weather_insert_absent,
)
from wattshed.maintenance.compaction import compact
from wattshed.maintenance.retention import retention_drop_partitions
from wattshed.plans.build import warehouse_build
from wattshed.plans.deduplication import deduplication_run
from wattshed.plans.detail import dds_energy_consumption
from wattshed.plans.feeds import dds_river_flow_clean
from wattshed.plans.star import fact_energy_consumption
from wattshed.sources.tables import (
    DEVICES,
    LOCATIONS,
    MARKET_DATA,
    MESSAGES,
    READINGS,
    RIVER_FLOW,
    WEATHER,
    read_source,
)
from wattshed.storage import Layout, Warehouse, catalog
from wattshed.streaming.dedup import stream_river_dedup
from wattshed.streaming.ingest import market_data_stream_ingest
from wattshed.streaming.monitoring import stream_message_quality
from wattshed.streaming.river import stream_river_daily_totals
from wattshed.streaming.runner import StreamOptions
from wattshed.streaming.topics import MARKET_TOPIC

JANUARY = datetime(2025, 1, 13, 12)
APRIL = datetime(2025, 4, 10)


@pytest.fixture
def run(spark, warehouse):
    def run_job(job, data_dir, **options):
        return job(
            spark, str(data_dir), warehouse=Warehouse(spark, warehouse.root), **options
        )

    return run_job


@pytest.fixture
def sources(tmp_path) -> Path:
    """Write one device, one location, and a January and a March row for each measurement table."""
    for lookup_table in (DEVICES, LOCATIONS):
        append_source_file(tmp_path / "sources", lookup_table, {})
    for measurement_table in (READINGS, RIVER_FLOW, MARKET_DATA):
        append_source_file(
            tmp_path / "sources",
            measurement_table,
            {},
            {"timestamp": JANUARY, "received_at": JANUARY},
        )
    return tmp_path / "sources"


def test_stream_ingests_only_new_rows_when_single_file_source_changes(run, tmp_path):
    for folder, levels, expected_count in [
        ("a", [1.0], 1),
        ("a", [1.0, 1.0, 2.0], 3),
        ("b", [3.0], 4),
    ]:
        data_dir = write_sources(
            tmp_path / folder, river_flow=[{"water_level_m": level} for level in levels]
        )
        assert collect_column(
            run(stream_river_daily_totals, data_dir), "record_count"
        ) == [expected_count]


def test_streams_split_single_file_into_batches_independently(
    run, warehouse, small_data
):
    run(market_data_stream_ingest, small_data)
    assert_matches_sql(
        run(stream_message_quality, small_data), small_data, "stream_message_quality"
    )
    assert (
        len(
            list(
                Path(warehouse.stream_checkpoint("message_quality"), "commits").glob(
                    "[0-9]*"
                )
            )
        )
        == 3
    )


def test_initial_load_includes_all_rows_by_default(spark, run, small_data):
    assert (
        run(river_incremental_append, small_data).count()
        == read_source(spark, small_data, RIVER_FLOW).count()
    )


def test_new_id_arriving_at_high_watermark_is_inserted(run, tmp_path):
    for expected_count, weather_id in enumerate(["WX-1", "WX-2"], 1):
        append_source_file(tmp_path, WEATHER, {"weather_id": weather_id})
        assert run(weather_insert_absent, tmp_path).count() == expected_count


def test_duplicates_arriving_at_high_watermark_are_each_counted_exactly_once(
    run, sources
):
    for new_records, expected_count in [
        ([], 2),
        ([{}, {}], 4),
        ([], 4),
        ([{}, {"received_at": APRIL}], 6),
    ]:
        append_source_file(sources, READINGS, *new_records)
        if expected_count == 6:
            with stopping_before_publication("cdm.device_day_summaries"):
                run(approx_device_active_days, sources)
        assert collect_column(
            run(approx_device_active_days, sources), "total_measurements"
        ) == [expected_count]


def test_reading_sixty_days_late_reaggregates_only_affected_key(
    spark, run, warehouse, sources
):
    timestamps = [NOON - timedelta(days=days_ago) for days_ago in range(1, 70)]
    append_source_file(
        sources,
        READINGS,
        *(
            {"device_id": n, "timestamp": ts, "received_at": ts}
            for n in (2, 3)
            for ts in timestamps
        ),
    )
    run(fact_energy_daily_incremental, sources)
    append_source_file(sources, READINGS, {"device_id": 2, "timestamp": JANUARY})

    readings_df = read_source(spark, str(sources), READINGS)
    (load,) = get_pending_loads(
        warehouse, warehouse.find("dds.fact_energy_daily"), readings_df
    )
    with session_setting(spark, "spark.sql.maxMetadataStringLength", "5000"):
        affected_df = get_readings_for_affected_keys(readings_df, load)
        assert "LessThanOrEqual(timestamp,2025-01-13T23:59:59.999999)" in physical_plan(
            affected_df
        )
    assert rows_of(affected_df, "date_key", "device_id") == [(date(2025, 1, 13), 2)] * 2


def test_deduplication_rewrites_only_changed_partitions(run, warehouse, sources):
    run(deduplication_run, sources)
    files_before = list_data_files(f"{warehouse.root}/dds")
    clean_table = warehouse.find("dds.dds_river_flow_clean")
    run(deduplication_run, sources, as_of=AS_OF + timedelta(minutes=5))
    assert list_data_files(f"{warehouse.root}/dds") == files_before

    append_source_file(sources, RIVER_FLOW, {"water_level_m": 1.0})
    run(deduplication_run, sources)
    assert [
        file.parent.name
        for file in list_data_files(f"{warehouse.root}/dds") - files_before
    ] == ["month=202503"]
    assert_matches_sql(clean_table.read(), str(sources), clean_table.name)

    clean_table.truncate()
    run(deduplication_run, sources)
    assert_matches_sql(clean_table.read(), str(sources), clean_table.name)


def test_build_rewrites_only_changed_tables_and_partitions(run, warehouse, sources):
    def build_and_get_new_folders(**options) -> set[str]:
        files_before = list_data_files(warehouse.root)
        run(warehouse_build, sources, **options)
        paths = [
            file.relative_to(warehouse.root).parts
            for file in list_data_files(warehouse.root) - files_before
        ]
        return {
            "/".join([path[1], *path[3:-1]])
            for path in paths
            if path[0] not in ("audit", "dq_checks")
        }

    build_and_get_new_folders()
    assert build_and_get_new_folders() == set()
    append_source_file(sources, READINGS, {"timestamp": JANUARY, "energy_kwh": 7.0})
    assert build_and_get_new_folders() == {
        *(
            f"{layer}_energy_consumption/month=202501"
            for layer in ("raw", "ods", "dds")
        ),
        "cdm_energy_consumption_daily/year_month=202501",
        "cdm_device_performance",
    }
    for table in map(warehouse.find, PUBLISHED_TABLES):
        assert_matches_sql(table.read(), str(sources), table.name)

    append_source_file(sources, DEVICES, {"model": "M2"})
    assert "dds_energy_consumption/month=202503" in build_and_get_new_folders()
    assert build_and_get_new_folders(select=["ods_locations"], full_refresh=True) == {
        "ods_locations"
    }
    assert (
        warehouse.find("dq_checks.dq_test_summary")
        .read()
        .where("result = 'ERROR'")
        .isEmpty()
    )


def test_published_marts_refresh_incrementally_and_recover_from_interruption(
    spark, run, warehouse, sources
):
    run(bi_marts_refresh, sources)
    january_partitions = [
        warehouse.find(name).partitions()[202501] for name in list(PUBLISHED_TABLES)[:3]
    ]

    append_source_file(sources, READINGS, {}, {"energy_kwh": 300.0})
    with stopping_before_publication("dds.dds_energy_consumption"):
        run(bi_marts_refresh, sources)
    assert spark.table("dds.dds_energy_consumption").count() == 2

    append_source_file(sources, READINGS, {"timestamp": APRIL, "received_at": APRIL})
    totals = rows_of(run(bi_marts_refresh, sources))
    for name in PUBLISHED_TABLES:
        table = warehouse.find(name)
        assert_matches_sql(
            spark.table(name).select(table.read().columns), str(sources), table.name
        )
    assert [
        warehouse.find(name).partitions()[202501] for name in list(PUBLISHED_TABLES)[:3]
    ] == january_partitions

    files_before = list_data_files(warehouse.root)
    assert (
        rows_of(run(bi_marts_refresh, sources)) == totals
        and list_data_files(warehouse.root) == files_before
    )


def test_registered_view_reflects_subsequent_loads(spark, run, warehouse, sources):
    run(dds_river_flow_clean, sources)
    assert len(catalog.register(warehouse, "live_", ["dds.dds_river_flow_view"])) == 2
    append_source_file(sources, RIVER_FLOW, {"ges_name": "New plant"})
    run(dds_river_flow_clean, sources)
    assert collect_column(spark.table("live_dds.dds_river_flow_view"), "ges_name") == [
        "New plant",
        "Plant",
        "Plant",
    ]
    warehouse.find("dds.dds_river_flow_clean").drop()
    assert not spark.catalog.tableExists("live_dds.dds_river_flow_clean")


def test_expired_folders_from_earlier_runs_are_audited_with_size(
    spark, run, warehouse, sources, tmp_path
):
    run(retention_drop_partitions, sources)
    (expiring_folder,) = warehouse.find(f"raw.{READINGS}").partitions()[202501]
    for _ in range(2):
        run(retention_drop_partitions, sources, retention_days=30)
    size_bytes = sum(file.stat().st_size for file in list_data_files(expiring_folder))
    assert rows_of(warehouse.find("audit.leftover_folders").read()) == [
        (expiring_folder, 1, size_bytes, AS_OF)
    ]

    backup_dir = str(tmp_path / "store")
    for backup_time in (JANUARY, APRIL):
        commands.backup(
            Warehouse(spark, warehouse.root), backup_dir, backup_time, keep=1
        )
    audit_df = warehouse.find("audit.leftover_folders").read()
    assert audit_df.where("folder LIKE '%_20250113_%' AND bytes > 0").count() == 1


def test_restore_warns_that_stream_checkpoints_may_be_ahead_of_backup(
    run, warehouse, sources, tmp_path, caplog
):
    run(stream_river_dedup, sources)
    commands.backup(warehouse, str(tmp_path / "store"), APRIL)
    with caplog.at_level(logging.WARNING):
        commands.restore(warehouse, str(tmp_path / "store"))
    assert "river_flow_dedup" in caplog.text


def test_streaming_deduplication_reads_only_batch_days_and_bounds_folder_count(
    spark, run, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr("wattshed.maintenance.compaction.MAX_FOLDERS_PER_PARTITION", 3)
    for day in range(1, 8):
        append_source_file(
            tmp_path,
            RIVER_FLOW,
            {"timestamp": NOON.replace(day=day)},
            {"timestamp": NOON.replace(day=1)},
        )
    assert (
        run(
            stream_river_dedup, tmp_path, options=StreamOptions(backlog_batches=7)
        ).count()
        == 7
    )
    live_table = warehouse.find("dds.river_flow_live")
    assert len(live_table.partitions()[202503]) <= 3

    timestamps = [NOON.replace(day=2), NOON.replace(day=6)]
    batch_df = make_source_df(
        spark, RIVER_FLOW, *({"timestamp": ts} for ts in timestamps)
    )
    assert (
        collect_column(read_matching_days(live_table, batch_df), "timestamp")
        == timestamps
    )


@pytest.mark.usefixtures("without_adaptive_plans")
@pytest.mark.parametrize(
    ("job", "broadcast_limit"),
    [
        (fact_energy_consumption, "10m"),
        (dds_river_flow_clean, "10m"),
        (dds_energy_consumption, "-1"),
    ],
)
def test_many_shuffle_partitions_write_few_files_with_disjoint_key_ranges(
    spark, run, warehouse, small_data, job, broadcast_limit
):
    with (
        session_setting(spark, "spark.sql.shuffle.partitions", "32"),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_limit),
    ):
        run(job, small_data)
    table = warehouse.table("dds", job.__name__)
    assert len(list_data_files(warehouse.root)) < 32 + len(table.partitions())
    for (folder,) in table.partitions().values():
        arrow_tables = [
            pyarrow.parquet.ParquetFile(file).read().select(table.layout.sort_by)
            for file in list_data_files(folder)
        ]
        keys_per_file = sorted(
            [tuple(row.values()) for row in arrow_table.to_pylist()]
            for arrow_table in arrow_tables
        )
        assert all(
            prev_keys[-1] < next_keys[0]
            for prev_keys, next_keys in pairwise(keys_per_file)
        )


def test_multi_file_batch_writes_one_file_per_month(
    spark, run, warehouse, small_data, tmp_path
):
    read_source(spark, small_data, MESSAGES).repartition(8).write.parquet(
        f"{tmp_path}/sources/{MESSAGES}.parquet"
    )
    months = set(
        collect_column(run(market_data_stream_ingest, tmp_path / "sources"), "month")
    )
    assert (
        len(list_data_files(f"{warehouse.root}/{MARKET_TOPIC.layer}"))
        == len(months)
        > 0
    )


@pytest.mark.parametrize("arrangement", ["rebalance", "clustered"])
def test_compaction_respects_target_file_size_in_every_layout(
    spark, warehouse, arrangement
):
    table = warehouse.table(
        "dds", "facts", Layout.monthly("timestamp", "device_id", **{arrangement: True})
    )
    for load_index in range(4):
        table.append(
            make_source_df(
                spark, READINGS, *({"device_id": 4 * i + load_index} for i in range(50))
            )
        )
    assert rows_of(
        compact(table, target_file_bytes=table.footprints()[202503].bytes // 3 + 1)
    ) == [(202503, 4, 3)]
