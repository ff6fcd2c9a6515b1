"""Tests for streaming jobs, including recovery from mid-batch crashes. The malformed messages are synthetic."""

from __future__ import annotations

import json
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from pathlib import Path

import pytest

from tests.awkward_data import generate_edge_case_sources
from tests.support import (
    NOON,
    assert_matches_sql,
    append_source_file,
    make_source_df,
    rows_of,
    stopping_before_publication,
    collect_column,
)
from wattshed.jobs import JOBS
from wattshed.plans.feeds import MARKET, RIVER
from wattshed.sources.tables import MESSAGES, READINGS, RIVER_FLOW, read_source
from wattshed.storage import Warehouse
from wattshed.streaming.dedup import stream_market_dedup, stream_river_dedup
from wattshed.streaming.energy import stream_ods_energy
from wattshed.streaming.ingest import (
    get_ingestion_summary,
    river_flow_stream_ingest,
    sensor_stream_ingest,
)
from wattshed.streaming.monitoring import stream_message_quality
from wattshed.streaming.river import stream_river_daily_totals
from wattshed.streaming.runner import (
    SINGLE_BATCH_OPTIONS,
    MULTI_BATCH_OPTIONS,
    StreamOptions,
    to_message_log,
)
from wattshed.streaming.topics import TopicSpec, parse_messages, validate_messages

# Maps each streaming job to one of its sink tables, where the crash is injected.
CRASH_TABLES = {
    "river_flow_stream_ingest": "raw.river_flow",
    "market_data_stream_ingest": "quarantine.market_data_messages",
    "sensor_stream_ingest": "dds.sensor_readings",
    "stream_message_quarantine": "quarantine.topic_messages",
    "stream_region_hourly_energy": "cdm.region_hourly_energy_parts",
    "stream_river_daily_totals": "cdm.river_daily_totals_parts",
    "river_topic_to_summary": "raw.river_flow",
}


@pytest.fixture(scope="module")
def arriving(spark, tmp_path_factory) -> str:
    """Write the edge-case sources, each as a directory of three files."""
    source_dir = tmp_path_factory.mktemp("arriving")
    for source, rows in generate_edge_case_sources(seed=2).items():
        for part in range(3):
            append_source_file(source_dir, source, *rows[part::3])
    return str(source_dir)


def crash_and_resume(job, warehouse: Warehouse, data_dir: str, table: str):
    """Run a stream until its second write to ``table`` fails, then restart it and return the result."""
    with stopping_before_publication(table, 2):
        job(warehouse.spark, data_dir, warehouse=warehouse, options=MULTI_BATCH_OPTIONS)
    return job(
        warehouse.spark,
        data_dir,
        warehouse=Warehouse(warehouse.spark, warehouse.root),
        options=MULTI_BATCH_OPTIONS,
    )


def make_messages(
    *payloads: dict | str | None, topic: str = "energy_data_1min", first_offset: int = 0
) -> list[dict]:
    return [
        {
            "topic": topic,
            "message_offset": offset,
            "payload": json.dumps(body) if isinstance(body, dict) else body,
        }
        for offset, body in enumerate(payloads, first_offset)
    ]


@pytest.mark.parametrize("name", CRASH_TABLES)
def test_resumed_stream_does_not_lose_or_duplicate_rows(warehouse, arriving, name):
    assert_matches_sql(
        crash_and_resume(JOBS[name], warehouse, arriving, CRASH_TABLES[name]),
        arriving,
        name,
    )


def test_streamed_readings_are_accepted_or_quarantined_and_counted_once(
    spark, warehouse, arriving
):
    valid_df = crash_and_resume(
        stream_ods_energy, warehouse, arriving, "audit.reading_batches"
    )
    assert_matches_sql(valid_df, arriving, "stream_ods_energy")
    rejected_df = warehouse.find("quarantine.energy_consumption_live").read()
    assert_matches_sql(rejected_df.drop("raw_data"), arriving, "ods_rejected_readings")

    batch_ids, *counts = zip(*rows_of(warehouse.find("audit.reading_batches").read()))
    assert batch_ids == (0, 1, 2)
    assert list(map(sum, counts)) == [
        read_source(spark, arriving, READINGS).count(),
        valid_df.count(),
        rejected_df.count(),
    ]


def test_each_message_batch_is_logged_once_per_topic(warehouse, arriving):
    hourly_df = crash_and_resume(
        stream_message_quality, warehouse, arriving, "dq_checks.dq_test_summary"
    )
    assert_matches_sql(hourly_df, arriving, "stream_message_quality")
    log_df = warehouse.find("dq_checks.dq_test_summary").read()
    assert collect_column(log_df.groupBy("table_name").count(), "count") == [3, 3, 3, 3]


def assert_one_source_row_per_key(feed, result, source_df) -> None:
    actual_rows = rows_of(result)
    candidates = {
        row
        for row in rows_of(source_df, *result.columns)
        if None not in row[: len(feed.key)]
    }
    assert set(actual_rows) <= candidates
    assert [row[: len(feed.key)] for row in actual_rows] == sorted(
        {row[: len(feed.key)] for row in candidates}
    )


@pytest.mark.parametrize(
    ("job", "feed"), [(stream_river_dedup, RIVER), (stream_market_dedup, MARKET)]
)
def test_deduplication_keeps_one_source_row_per_key_after_restart(
    spark, warehouse, arriving, job, feed
):
    result = crash_and_resume(job, warehouse, arriving, f"dds.{feed.name}_live")
    assert_one_source_row_per_key(feed, result, read_source(spark, arriving, feed.name))


@pytest.mark.parametrize("copies_within", [None, "1 hour"])
def test_deduplication_keeps_late_rows_despite_future_timestamps(
    spark, small_data, copies_within
):
    result = stream_river_dedup(spark, small_data, copies_within=copies_within)
    assert_one_source_row_per_key(
        RIVER, result, read_source(spark, small_data, RIVER_FLOW)
    )


def test_replaying_written_but_uncommitted_batch_is_idempotent(
    spark, warehouse, tmp_path
):
    append_source_file(
        tmp_path, RIVER_FLOW, {"water_level_m": 10.0}, {"water_level_m": None}
    )
    stream_river_daily_totals(spark, str(tmp_path), warehouse=warehouse)

    crashed_root = shutil.copytree(
        warehouse.root, tmp_path / "crashed", ignore=shutil.ignore_patterns("commits")
    )
    append_source_file(tmp_path, RIVER_FLOW, {"water_level_m": 20.0})
    totals = stream_river_daily_totals(
        spark, str(tmp_path), warehouse=Warehouse(spark, crashed_root)
    )
    assert rows_of(totals) == [(NOON.date(), "Plant", 3, 2, 30.0, 15.0)]


def test_totals_stay_current_across_batches_and_partial_aggregate_merges(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr("wattshed.streaming.totals.MAX_PARTS_PER_MONTH", 2)
    for batch_count, (level, expected_avg) in enumerate(
        [(10.0, 10.0), (20.0, 15.0), (None, 15.0)], 1
    ):
        append_source_file(tmp_path, RIVER_FLOW, {"water_level_m": level})
        stream_river_daily_totals(spark, str(tmp_path), warehouse=warehouse)
        totals = warehouse.sql(
            "SELECT record_count, avg_water_level FROM {cdm.river_daily_totals}"
        )
        assert rows_of(totals) == [(batch_count, expected_avg)]
    assert warehouse.find("cdm.river_daily_totals_parts").read().count() == 2


def test_single_file_is_streamed_exactly_once_in_multiple_batches(
    spark, warehouse, small_data
):
    for options in (MULTI_BATCH_OPTIONS, SINGLE_BATCH_OPTIONS):
        totals = stream_river_daily_totals(
            spark, small_data, warehouse=warehouse, options=options
        )
    assert_matches_sql(totals, small_data, "stream_river_daily_totals")
    assert (
        len(
            list(
                Path(warehouse.stream_checkpoint("river_daily_totals"), "commits").glob(
                    "[0-9]*"
                )
            )
        )
        == 3
    )


def test_running_stream_picks_up_new_messages(spark, warehouse, tmp_path):
    table = warehouse.table("raw", "river_flow")
    append_source_file(
        tmp_path,
        MESSAGES,
        *make_messages({"timestamp": "2025-03-01T00:00:00", "ges_name": "latest"}),
    )
    with ThreadPoolExecutor() as pool:
        options = StreamOptions(every_seconds=1)
        future = pool.submit(
            river_flow_stream_ingest,
            spark,
            str(tmp_path),
            warehouse=warehouse,
            options=options,
        )

        def await_batch(batch_id: int) -> None:
            commit_path = Path(
                warehouse.stream_checkpoint("ingest_raw_river_flow"),
                "commits",
                str(batch_id),
            )
            deadline = time.monotonic() + 120
            while not (
                commit_path.exists() or future.done() or time.monotonic() > deadline
            ):
                time.sleep(0.1)

        await_batch(0)
        append_source_file(
            tmp_path,
            MESSAGES,
            *make_messages({"timestamp": "2025-01-01T00:00:00"}, first_offset=1),
        )
        await_batch(1)
        for query in spark.streams.active:
            query.stop()
    assert collect_column(future.result(), "month") == [202501, 202503]
    count, latest = get_ingestion_summary(table)
    assert (count, latest.ges_name) == (2, "latest")


def test_validation_reports_first_matching_rejection_reason(spark):
    timestamp_field = '"timestamp": "2025-03-14T12:00:00"'
    reasons = {
        f'{{{timestamp_field}, "water_level_m": null, "ges_name": null, "Ges_Name": 1}}': None,
        None: "not_json_object",
        f'{{"water_level_m": "high", {timestamp_field}': "not_json_object",
        f"{{{timestamp_field}}} and more": "not_json_object",
        '{"timestamp":"2025-03-01T10:00:00"},{"_end_mark":""}]} junk': "not_json_object",
        '{"water_level_m": "1.5"}': "wrong_type",
        f'{{{timestamp_field}, "ges_name": 7}}': "wrong_type",
        '{"timestamp": 1741953600}': "wrong_type",
        '{"timestamp": ""}': "missing_timestamp",
        '{"timestamp": null}': "missing_timestamp",
        '{"timestamp": " "}': "bad_timestamp",
    }
    validated_df = validate_messages(
        make_source_df(
            spark,
            MESSAGES,
            *make_messages(*reasons),
            *make_messages("{", topic="stray"),
        )
    )
    assert dict(rows_of(validated_df, "payload", "reason")) == {
        **reasons,
        "{": "unknown_topic",
    }
    assert collect_column(validated_df.dropna(subset="measured_at"), "measured_at") == [
        NOON
    ]


@pytest.mark.parametrize(
    ("kind", "given", "stored", "misfits"),
    [
        ("UInt8", 255, 255, [256, -1, 1.5, "1"]),
        ("Int64", -(2**63), -(2**63), [2**63, True]),
        ("Date", "2024-02-29", date(2024, 2, 29), ["2023-02-29", 20240229]),
        ("DateTime", "2025-03-14T15:00:00+03:00", NOON, ["noon"]),
    ],
)
def test_configured_field_types_reject_invalid_values(
    spark, kind, given, stored, misfits
):
    spec = TopicSpec.from_config(
        {"field_types": {"timestamp": "String", "value": kind}}
    )
    payloads = [
        {"timestamp": "1741953600", "value": value} for value in (given, *misfits)
    ]
    parsed_df = parse_messages(
        make_source_df(spark, MESSAGES, *make_messages(*payloads)), spec
    )
    assert rows_of(parsed_df, "record.value", "reason") == [(stored, None)] + [
        (None, "wrong_type")
    ] * len(misfits)


@pytest.mark.parametrize(
    ("partitioning", "partition"), [("daily", 20250314), ("yearly", 2025)]
)
def test_topic_is_onboarded_from_config(
    spark, warehouse, tmp_path, partitioning, partition
):
    append_source_file(
        tmp_path,
        MESSAGES,
        *make_messages(
            {"timestamp": "1741953600", "sensor_id": "s1"}, "{", topic="cellar"
        ),
    )
    config = {
        "topic": "cellar",
        "table": "cellar",
        "layer": "ods",
        "partitioning": partitioning,
    }
    sensor_stream_ingest(spark, str(tmp_path), warehouse=warehouse, config=config)
    assert list(warehouse.find("ods.cellar").partitions()) == [partition]
    rejected_df = warehouse.find("quarantine.cellar_messages").read()
    assert rows_of(rejected_df, "payload", "reason") == [("{", "not_json_object")]


@pytest.mark.parametrize(
    "config",
    [
        {"layer": "attic"},
        {"field_types": {"timestamp": "String", "sensor_id": "Varchar"}},
        {"field_types": {"sensor_id": "String"}},
        {
            "field_types": {
                "timestamp": "String",
                "sensor_id": "String",
                "Month": "UInt8",
            }
        },
        {"sort_key": "colour"},
        {"partitioning": "weekly"},
        {"table": "../outside"},
        {"tabel": "typo"},
    ],
)
def test_invalid_config_is_rejected_before_any_write(
    spark, warehouse, small_data, config
):
    with pytest.raises(ValueError):
        sensor_stream_ingest(spark, small_data, warehouse=warehouse, config=config)
    assert not Path(warehouse.root).exists()


def test_broker_records_are_converted_to_message_log_schema(spark):
    records = spark.sql(
        "SELECT 'a' AS topic, 1 AS partition, 2L AS offset, binary('Ж') AS value,"
        " TIMESTAMP '2025-03-09 02:30:00.000001Z' AS timestamp"
    )
    assert to_message_log(records).dtypes == make_source_df(spark, MESSAGES).dtypes
    assert rows_of(to_message_log(records)) == [
        ("a", 1, 2, datetime(2025, 3, 9, 2, 30, 0, 1), "Ж")
    ]
