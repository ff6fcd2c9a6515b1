"""Tests for chained streams and recovery of their sink tables. All messages are synthetic."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import avg, col

from tests.awkward_data import generate_edge_case_sources
from tests.support import (
    NOON,
    assert_matches_sql,
    assert_same_rows,
    append_source_file,
    rows_of,
    stopping_before_publication,
)
from wattshed import commands
from wattshed.maintenance.backup import BackupError
from wattshed.maintenance.compaction import compact
from wattshed.plans.feeds import MARKET, RIVER
from wattshed.sources.tables import MESSAGES
from wattshed.storage import Warehouse
from wattshed.streaming.chain import stream_layer_chain
from wattshed.streaming.dedup import stream_market_dedup
from wattshed.streaming.ingest import (
    market_data_stream_ingest,
    river_flow_stream_ingest,
)
from wattshed.streaming.runner import SINGLE_BATCH_OPTIONS

STAGES = [
    "raw.river_flow",
    "ods.river_messages",
    "dds.river_messages_clean",
    "cdm.river_plant_days",
]


def river_messages(first_offset: int, *plants: str | None) -> list[dict]:
    """Build one message per plant, all with the same timestamp. None produces an invalid (null) payload."""
    body = {"timestamp": NOON.isoformat(), "river_name": "River"}
    return [
        {
            "message_offset": offset,
            "payload": plant
            and json.dumps({**body, "ges_name": plant, "water_level_m": offset}),
        }
        for offset, plant in enumerate(plants, first_offset)
    ]


def assert_chain_is_right(result, warehouse: Warehouse, data_dir: str) -> None:
    assert_matches_sql(
        result.select(*RIVER.key, "ods_rows", "day_record_count"),
        data_dir,
        "river_chain_counts",
    )
    message_columns = result.columns[:8]
    assert set(rows_of(result, *message_columns)) <= set(
        rows_of(warehouse.find(STAGES[0]).read(), *message_columns)
    )
    daily_avg = avg("water_level_m").over(
        Window.partitionBy("ges_name", col("timestamp").cast("date"))
    )
    assert_same_rows(
        *(
            result.select(*RIVER.key, level).collect()
            for level in ("day_avg_water_level", daily_avg)
        )
    )


def test_chain_processes_edge_case_messages_through_all_layers(
    spark, warehouse, tmp_path
):
    messages = generate_edge_case_sources(seed=2)[MESSAGES]
    for part in range(2):
        append_source_file(tmp_path, MESSAGES, *messages[part::2])
    assert_chain_is_right(
        stream_layer_chain(spark, str(tmp_path), warehouse=warehouse),
        warehouse,
        str(tmp_path),
    )


def test_chain_resumes_after_crash_at_each_stage_and_compaction(
    spark, warehouse, tmp_path
):
    def run_chain():
        return stream_layer_chain(
            spark,
            str(tmp_path),
            warehouse=Warehouse(spark, warehouse.root),
            options=SINGLE_BATCH_OPTIONS,
        )

    for index, stage in enumerate(STAGES):
        append_source_file(
            tmp_path,
            MESSAGES,
            *river_messages(10 * index, "Plant", f"Plant {index}", None),
        )
        with stopping_before_publication(stage):
            run_chain()
    for stage in STAGES[:3]:
        compact(warehouse.find(stage))
    append_source_file(tmp_path, MESSAGES, *river_messages(90, "Plant", "Last plant"))
    result = run_chain()
    assert_chain_is_right(result, warehouse, str(tmp_path))
    assert rows_of(
        result.where("ges_name = 'Plant'"), "ods_rows", "day_record_count"
    ) == [(5, 1)]


def test_streaming_deduplication_reads_from_ingested_topic_table(
    spark, warehouse, small_data
):
    ingested_df = market_data_stream_ingest(spark, small_data, warehouse=warehouse)
    deduplicated_df = stream_market_dedup(
        spark, warehouse.root, warehouse=Warehouse(spark, warehouse.root)
    )
    assert rows_of(deduplicated_df) == rows_of(MARKET.deduplicate(ingested_df))


def test_recovery_replays_messages_since_backup_and_is_resumable_and_idempotent(
    spark, warehouse, tmp_path
):
    log_dir = tmp_path / "message log"
    backup_dir = str(tmp_path / "store")

    def ingest():
        return river_flow_stream_ingest(
            spark, str(log_dir), warehouse=Warehouse(spark, warehouse.root)
        )

    def recover() -> list[tuple]:
        return rows_of(
            commands.recover(
                Warehouse(spark, warehouse.root),
                backup_dir,
                str(log_dir),
                tables=STAGES[:1],
            )
        )

    append_source_file(log_dir, MESSAGES, *river_messages(50, "A", None))
    ingest()
    with pytest.raises(BackupError, match="no backup"):
        recover()
    commands.backup(warehouse, backup_dir, datetime(2025, 3, 15))
    append_source_file(log_dir, MESSAGES, *river_messages(10, "A", "B", None))
    ingest()
    append_source_file(log_dir, MESSAGES, *river_messages(30, "A", "C", "D", None))
    with stopping_before_publication("quarantine.river_flow_messages"):
        ingest()
    warehouse.find(STAGES[0]).drop()

    with stopping_before_publication(STAGES[0], 2):
        recover()
    assert recover() == [("energy_data_1min", 0, 9, 1, 2, 3, 6, 3, NOON)]
    assert recover() == [("energy_data_1min", 0, 9, 1, 5, 0, 6, 3, NOON)]
    assert_matches_sql(ingest(), str(log_dir), "river_flow_stream_ingest")
