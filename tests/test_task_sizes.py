"""Tests that larger inputs produce more tasks, not larger ones. Task size is measured as rows per output file."""

from __future__ import annotations

from collections import Counter
from contextlib import ExitStack
from datetime import timedelta
from pathlib import Path
from random import Random

import numpy
import pyarrow.parquet
import pytest

from tests.support import (
    NOON,
    SimulatedCrash,
    make_arrow_table,
    assert_matches_sql,
    list_data_files,
    append_source_file,
    rows_of,
    write_sources,
)
from wattshed.jobs import JOBS
from wattshed.operators.joins import lookup_join
from wattshed.plans.detail import dds_energy_consumption
from wattshed.quality.model_tests import warehouse_test_run
from wattshed.session import MAX_TASK_INPUT_BYTES, small_tasks
from wattshed.sources.tables import (
    DEVICES,
    LANDING_LAYERS,
    LOCATIONS,
    MARKET_DATA,
    READINGS,
    read_source,
    get_source_path,
)
from wattshed.storage import Warehouse
from wattshed.storage.scans import ensure_splittable

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
LARGE_ROW_GROUP = 2_200_000


@pytest.fixture
def session(spark):
    """Create a session that plans for one core, so small inputs fill tasks the way large inputs do on a cluster."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    return session


@pytest.fixture(scope="module")
def one_row_group(tmp_path_factory) -> str:
    """Write sources with one reading per second, in random order, in a single Parquet row group."""
    source_dir = tmp_path_factory.mktemp("sources") / "one row group"
    data_dir = write_sources(source_dir, **{DEVICES: [{}], LOCATIONS: [{}]})
    rng = numpy.random.default_rng(0)
    overrides = {
        "timestamp": numpy.datetime64(NOON)
        - rng.permutation(LARGE_ROW_GROUP).astype("timedelta64[s]"),
        "energy_kwh": rng.uniform(1, 100, LARGE_ROW_GROUP),
    }
    defaults = make_arrow_table(READINGS, [{}]).take(numpy.zeros(LARGE_ROW_GROUP, int))
    readings = pyarrow.table(
        {name: overrides.get(name, defaults[name]) for name in defaults.column_names},
        defaults.schema,
    )
    path = get_source_path(data_dir, READINGS)
    pyarrow.parquet.write_table(
        readings, path, row_group_size=LARGE_ROW_GROUP, compression="zstd"
    )
    return data_dir


def read_data_files(warehouse: Warehouse, table_name: str) -> list[pyarrow.Table]:
    table_dir = Path(warehouse.root, *table_name.split("."))
    return [
        pyarrow.parquet.ParquetFile(file).read() for file in list_data_files(table_dir)
    ]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("ods_energy_consumption", "ods.ods_energy_consumption"),
        ("raw_energy_landing", "raw.raw_energy_consumption"),
        ("dds_energy_consumption", "dds.dds_energy_consumption"),
        ("retention_drop_partitions", "raw.energy_consumption_raw"),
        ("shard_routing", "raw.readings_by_shard"),
        ("table_inventory", "raw.energy_consumption_raw"),
    ],
)
def test_rows_sorted_per_task_do_not_grow_with_input_size(
    session, tmp_path, job, table
):
    def measure_max_task_rows(num_files: int) -> int:
        data_dir = tmp_path / f"sources{num_files}"
        warehouse = Warehouse(session, f"{tmp_path}/warehouse{num_files}")
        for source in LANDING_LAYERS.keys() - {READINGS}:
            append_source_file(data_dir, source, {})
        for _ in range(num_files):
            append_source_file(
                data_dir,
                READINGS,
                *(
                    {"timestamp": NOON.replace(minute=minute)}
                    for minute in (30, 10, 20)
                ),
            )
        JOBS[job](session, str(data_dir), warehouse=warehouse)
        timestamps_per_file = [
            file["timestamp"].to_pylist() for file in read_data_files(warehouse, table)
        ]
        assert sum(map(len, timestamps_per_file)) == 3 * num_files
        assert all(
            timestamps == sorted(timestamps) for timestamps in timestamps_per_file
        )
        return max(map(len, timestamps_per_file))

    # Spark counts each file as at least 4 MB (spark.sql.files.openCostInBytes).
    assert measure_max_task_rows(16) == measure_max_task_rows(8)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("raw_energy_landing", "raw.raw_energy_consumption"),
        ("dds_energy_consumption", "dds.dds_energy_consumption"),
        ("retention_drop_partitions", "raw.energy_consumption_raw"),
        ("shard_routing", "raw.readings_by_shard"),
        ("table_inventory", "raw.energy_consumption_raw"),
    ],
)
def test_large_row_group_is_sorted_by_multiple_tasks(
    session, tmp_path, one_row_group, job, table
):
    warehouse = Warehouse(session, f"{tmp_path}/warehouse")
    JOBS[job](session, one_row_group, warehouse=warehouse)
    timestamps_per_file = [
        file["timestamp"].to_numpy() for file in read_data_files(warehouse, table)
    ]
    source = pyarrow.parquet.read_table(
        get_source_path(one_row_group, READINGS), columns=["timestamp"]
    )
    assert numpy.array_equal(
        numpy.sort(numpy.concatenate(timestamps_per_file)),
        numpy.sort(source["timestamp"].to_numpy()),
    )
    assert all(
        (timestamps[:-1] < timestamps[1:]).all() for timestamps in timestamps_per_file
    )
    assert max(map(len, timestamps_per_file)) < LARGE_ROW_GROUP / 2


def test_row_group_with_long_strings_is_split_and_scratch_copy_is_removed(
    session, tmp_path, monkeypatch
):
    scratch_dir = tmp_path / "scratch"
    monkeypatch.setattr(
        "wattshed.storage.scratch.scratch_root", lambda _: str(scratch_dir)
    )
    # Synthetic payloads: 40 MB that Parquet can't compress.
    readings = [
        {"raw_data": Random(seed).randbytes(8_000).hex()} for seed in range(2_500)
    ]
    data_dir = write_sources(tmp_path / "sources", **{READINGS: readings})
    warehouse = Warehouse(session, f"{tmp_path}/warehouse")
    assert_matches_sql(
        JOBS["raw_energy_landing"](session, data_dir, warehouse=warehouse),
        data_dir,
        "raw_energy_landing",
    )
    assert (
        max(map(len, read_data_files(warehouse, "raw.raw_energy_consumption")))
        < len(readings) / 2
    )
    assert scratch_dir.exists() and not list_data_files(scratch_dir)


@pytest.mark.parametrize(
    ("row_group", "copied"), [(LARGE_ROW_GROUP, True), (100_000, False)]
)
def test_only_unsplittable_files_are_copied(
    session, tmp_path, one_row_group, row_group, copied
):
    readings = pyarrow.parquet.read_table(get_source_path(one_row_group, READINGS))
    pyarrow.parquet.write_table(
        readings, tmp_path / "100% of [all] {meters}.parquet", row_group_size=row_group
    )
    df = session.read.schema("timestamp timestamp_ntz, energy_kwh double").parquet(
        str(tmp_path)
    )
    assert (ensure_splittable(df) is not df) == copied


def test_key_checks_on_large_model_run_in_multiple_tasks(session, tmp_path):
    # Synthetic zone names: 40 MB that a shuffle can't compress.
    quotes = [
        {"trading_zone": Random(seed).randbytes(8_000).hex(), "price_eur_mwh": -1.0}
        for seed in range(2_500)
    ]
    data_dir = write_sources(tmp_path / "sources", **{MARKET_DATA: quotes})
    warehouse = Warehouse(session, f"{tmp_path}/warehouse")
    results = warehouse_test_run(session, data_dir, warehouse=warehouse)
    assert rows_of(results.where("failures > 0"), "column_name", "failures") == [
        ("price_eur_mwh", len(quotes))
    ]
    assert (
        max(map(len, read_data_files(warehouse, "dq_checks.model_test_failures")))
        < len(quotes) / 2
    )


def test_detail_shuffle_join_scales_beyond_configured_shuffle_partitions(
    session, tmp_path
):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    # Synthetic payloads: 40 MB that Parquet can't compress.
    readings = [
        {
            "timestamp": NOON + timedelta(seconds=seed),
            "raw_data": Random(seed).randbytes(8_000).hex(),
        }
        for seed in range(2_500)
    ]
    data_dir = write_sources(
        tmp_path / "sources", **{READINGS: readings, DEVICES: [{}], LOCATIONS: [{}]}
    )
    warehouse = Warehouse(session, f"{tmp_path}/warehouse")
    assert_matches_sql(
        dds_energy_consumption(session, data_dir, warehouse=warehouse),
        data_dir,
        "dds_energy_consumption",
    )
    assert (
        max(map(len, read_data_files(warehouse, "dds.dds_energy_consumption")))
        < len(readings) / 2
    )


@pytest.mark.parametrize("busy_readings", [0, 200])
def test_lookup_shuffle_join_scales_beyond_configured_shuffle_partitions(
    session, tmp_path, busy_readings
):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    devices = [*[0] * busy_readings, *range(2_500), None]
    # Synthetic payloads: 40 MB that Parquet can't compress.
    readings = [
        {"device_id": device, "raw_data": Random(seed).randbytes(8_000).hex()}
        for seed, device in enumerate(devices)
    ]
    facts_df = read_source(
        session, write_sources(tmp_path / "sources", **{READINGS: readings}), READINGS
    )
    lookup_df = session.range(2_000).selectExpr("id AS device_id", "id AS registered")
    joined_df = lookup_join(facts_df, lookup_df, ["device_id"], "left", max_rows=100)
    actual_rows = rows_of(
        joined_df.selectExpr("device_id", "registered", "spark_partition_id()")
    )
    assert [row[:2] for row in actual_rows] == [
        (device, device if device in range(2_000) else None) for device in devices
    ]
    assert (
        max(Counter(partition_id for *_, partition_id in actual_rows).values())
        < len(readings) / 2
    )


def test_last_overlapping_small_tasks_context_restores_config_on_error(session):
    session.conf.set(MAX_PARTITION_BYTES_KEY, "1g")
    with pytest.raises(SimulatedCrash), ExitStack() as first_context:
        first_context.enter_context(small_tasks(session))
        with small_tasks(session):
            first_context.close()
            assert (
                int(session.conf.get(MAX_PARTITION_BYTES_KEY)) == MAX_TASK_INPUT_BYTES
            )
            raise SimulatedCrash
    assert session.conf.get(MAX_PARTITION_BYTES_KEY) == "1g"


def test_small_tasks_preserves_lower_max_partition_bytes(session):
    session.conf.set(MAX_PARTITION_BYTES_KEY, "1m")
    with small_tasks(session):
        assert session.conf.get(MAX_PARTITION_BYTES_KEY) == "1m"
