"""Streaming ingestion of topics into tables. Every message is either loaded or quarantined, exactly once."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import desc, expr

from wattshed.functions.times import period_key
from wattshed.operators.shaping import repartition_small_input
from wattshed.session import cached, run_concurrently
from wattshed.storage import Batch, Layout, Table, Warehouse
from wattshed.streaming.runner import (
    SINGLE_BATCH_OPTIONS,
    StreamOptions,
    run_stream,
    stream_messages,
)
from wattshed.streaming.topics import (
    MARKET_TOPIC,
    SENSOR_CONFIG,
    TopicSpec,
    parse_messages,
    validate_messages,
)

log = logging.getLogger(__name__)

QUARANTINE_LAYOUT = Layout.monthly(
    "received_at", "topic", "partition_no", "message_offset", rebalance=True
)


def get_topic_tables(warehouse: Warehouse, spec: TopicSpec) -> tuple[Table, Table]:
    """Return a topic's target table and its table for invalid messages, ``quarantine.<table>_messages``."""
    quarantine = warehouse.table(
        "quarantine", f"{spec.table}_messages", QUARANTINE_LAYOUT
    )
    return warehouse.table(spec.layer, spec.table, spec.layout), quarantine


def get_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the valid records from :func:`parse_messages`, flattened to the target table's schema."""
    return parsed_df.where("reason IS NULL").select(
        "partition_no", "message_offset", "record.*", "received_at"
    )


def ingest_topic(
    warehouse: Warehouse,
    data_dir: str,
    spec: TopicSpec,
    options: StreamOptions = SINGLE_BATCH_OPTIONS,
    after_batch: Callable[[], object] = lambda: None,
) -> Table:
    """Stream a topic's messages into the tables from :func:`get_topic_tables` and return the target table."""
    target, quarantine = get_topic_tables(warehouse, spec)

    def write_batch(batch_df: DataFrame, batch: Batch | None) -> None:
        parsed_df = parse_messages(repartition_small_input(batch_df), spec)
        with cached(
            parsed_df.withColumn("payload", expr("IF(reason IS NULL, NULL, payload)"))
        ) as validated_df:
            target.append(get_valid_records(validated_df), batch, widen=True)
            quarantine.append(
                validated_df.where("reason IS NOT NULL").drop("record"), batch
            )
        after_batch()

    messages_df = stream_messages(
        warehouse, spec.stream, data_dir, options, [spec.topic]
    )
    run_stream(
        warehouse,
        spec.stream,
        messages_df,
        write_batch,
        options,
        growing=[target, quarantine],
    )
    return target


def get_ingestion_summary(table: Table) -> tuple[int, Row | None]:
    """Return a table's row count and latest row. The latest row can only be in the last partition."""
    last_partition_df = table.read(sorted(table.partitions().keys() - {None})[-1:])
    row_count, latest_row = run_concurrently(
        table.spark,
        table.read().count,
        last_partition_df.orderBy(desc("timestamp")).first,
    )
    return row_count, latest_row


def _load_topic(
    warehouse: Warehouse, data_dir: str, spec: TopicSpec, options: StreamOptions
) -> DataFrame:
    table = ingest_topic(warehouse, data_dir, spec, options)
    log.info("%s holds %d rows; the latest is %s", table, *get_ingestion_summary(table))
    return table.read().drop("received_at").withColumn("month", period_key("timestamp"))


def river_flow_stream_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    config: Mapping | None = None,
    options: StreamOptions = SINGLE_BATCH_OPTIONS,
) -> DataFrame:
    """Load river telemetry messages into ``raw.river_flow``; ``config`` overrides any of these defaults."""
    return _load_topic(
        warehouse or Warehouse.scratch(spark),
        data_dir,
        TopicSpec.from_config(config or {}),
        options,
    )


def market_data_stream_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    options: StreamOptions = SINGLE_BATCH_OPTIONS,
) -> DataFrame:
    """Load power market messages into ``ods.market_data``."""
    return _load_topic(
        warehouse or Warehouse.scratch(spark), data_dir, MARKET_TOPIC, options
    )


def sensor_stream_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    config: Mapping | None = None,
    options: StreamOptions = SINGLE_BATCH_OPTIONS,
) -> DataFrame:
    """Load climate sensor messages into ``dds.sensor_readings``, from a run configuration alone."""
    spec = TopicSpec.from_config({**SENSOR_CONFIG, **(config or {})})
    return _load_topic(warehouse or Warehouse.scratch(spark), data_dir, spec, options)


def stream_message_quarantine(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    options: StreamOptions = SINGLE_BATCH_OPTIONS,
) -> DataFrame:
    """Quarantine rejected messages from all topics, including unknown ones, with payload and rejection reason.

    Together with the target tables, this accounts for every message received.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    quarantine = warehouse.table("quarantine", "topic_messages", QUARANTINE_LAYOUT)

    def write_batch(batch_df: DataFrame, batch: Batch | None) -> None:
        rejected_df = validate_messages(repartition_small_input(batch_df)).where(
            "reason IS NOT NULL"
        )
        quarantine.append(rejected_df.drop("measured_at"), batch)

    stream_name = "message_quarantine"
    run_stream(
        warehouse,
        stream_name,
        stream_messages(warehouse, stream_name, data_dir, options),
        write_batch,
        options,
        [quarantine],
    )
    return quarantine.read()
