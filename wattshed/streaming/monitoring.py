"""Streaming data quality monitoring for each topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wattshed.functions.numbers import (
    percent,
    percent_sql,
    check_tolerance,
    check_tolerance_sql,
)
from wattshed.functions.sql import aliased_columns
from wattshed.functions.times import bucket_start, whole_seconds
from wattshed.operators.shaping import repartition_small_input
from wattshed.quality.checks import DEFAULT_TOLERANCE_PCT
from wattshed.quality.log import append_to_log, get_quality_log
from wattshed.session import run_concurrently
from wattshed.storage import Batch, Warehouse
from wattshed.storage.scratch import staged
from wattshed.streaming.runner import (
    MULTI_BATCH_OPTIONS,
    StreamOptions,
    run_stream,
    stream_messages,
)
from wattshed.streaming.topics import validate_messages
from wattshed.streaming.totals import RunningTotals


def aggregate_hourly_counts(messages_df: DataFrame) -> DataFrame:
    """Compute total and invalid counts, max latency of valid messages and last arrival per topic and arrival hour."""
    aggregations = {
        "total_messages": "count(*)",
        "bad_messages": "count(reason)",
        "max_delay_seconds": whole_seconds("max(received_at - measured_at)"),
        "last_arrival": "max(received_at)",
    }
    grouped = validate_messages(messages_df).groupBy(
        "topic", bucket_start("received_at", "hour").alias("hour_start")
    )
    return grouped.agg(*aliased_columns(aggregations))


def build_topic_checks(hourly_df: DataFrame) -> DataFrame:
    """Roll up a batch's hourly counts into one check result per topic, timestamped with the topic's last arrival."""
    aggregations = {
        "total_rows": "sum(total_messages)",
        "failing_rows": "sum(bad_messages)",
        "checked_at": "max(last_arrival)",
    }
    return (
        hourly_df.groupBy(col("topic").alias("table_name"))
        .agg(*aliased_columns(aggregations))
        .withColumns(
            {
                "column_name": lit("payload"),
                "check_type": lit("format_check"),
                "tolerance_pct": lit(float(DEFAULT_TOLERANCE_PCT)),
                "error_pct": percent("failing_rows", "total_rows"),
                "result": check_tolerance(
                    "failing_rows", "total_rows", DEFAULT_TOLERANCE_PCT
                ),
            }
        )
    )


def stream_message_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    options: StreamOptions = MULTI_BATCH_OPTIONS,
) -> DataFrame:
    """Track rejected message counts and maximum delivery latency per topic and arrival hour.

    Each batch also appends one result per topic to the quality log.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    totals = RunningTotals(
        warehouse,
        "dq_checks",
        "message_quality",
        keys=("hour_start", "topic"),
        merged_by={
            "total_messages": "sum",
            "bad_messages": "sum",
            "max_delay_seconds": "max",
        },
        derived={
            "error_pct": percent_sql("bad_messages", "total_messages"),
            "result": check_tolerance_sql(
                "bad_messages", "total_messages", DEFAULT_TOLERANCE_PCT
            ),
        },
    )

    def write_batch(batch_df: DataFrame, batch: Batch | None) -> None:
        with staged(
            aggregate_hourly_counts(repartition_small_input(batch_df))
        ) as hourly_df:
            run_concurrently(
                spark,
                lambda: totals.add(hourly_df.drop("last_arrival"), batch),
                lambda: append_to_log(
                    warehouse, build_topic_checks(hourly_df), "checked_at", batch
                ),
            )

    stream_name = "message_quality"
    messages_df = stream_messages(warehouse, stream_name, data_dir, options)
    run_stream(
        warehouse,
        stream_name,
        messages_df,
        write_batch,
        options,
        growing=[get_quality_log(warehouse)],
    )
    return totals.read().select(
        "topic",
        "hour_start",
        "total_messages",
        "bad_messages",
        "error_pct",
        "result",
        "max_delay_seconds",
    )
