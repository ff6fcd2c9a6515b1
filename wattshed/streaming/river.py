"""Streaming jobs for river telemetry: daily aggregates and the topic-to-summary pipeline."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from wattshed.defaults import AS_OF
from wattshed.functions.sql import aliased_columns, all_not_null
from wattshed.functions.times import to_calendar_date
from wattshed.operators.dedup import repeated_keys
from wattshed.plans.feeds import (
    RIVER,
    RIVER_DAILY_LAYOUT,
    RIVER_DAILY_MEANS,
    aggregate_by_plant_and_day,
)
from wattshed.plans.raw import HISTORY_START, filter_since
from wattshed.quality.gates import raise_on_findings
from wattshed.sources.history import store_history
from wattshed.sources.tables import RIVER_FLOW
from wattshed.storage import Batch, Warehouse
from wattshed.streaming.ingest import ingest_topic
from wattshed.streaming.runner import (
    SINGLE_BATCH_OPTIONS,
    MULTI_BATCH_OPTIONS,
    StreamOptions,
    run_stream,
    stream_source,
)
from wattshed.streaming.topics import RIVER_TOPIC
from wattshed.streaming.totals import RunningTotals


def stream_river_daily_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    options: StreamOptions = MULTI_BATCH_OPTIONS,
) -> DataFrame:
    """Incrementally update each plant's daily record count and mean water level from the telemetry stream."""
    warehouse = warehouse or Warehouse.scratch(spark)
    measures = {
        "record_count": "count(*)",
        "level_count": "count(water_level_m)",
        "level_sum": "coalesce(sum(water_level_m), 0D)",
    }
    name = "river_daily_totals"
    totals = RunningTotals(
        warehouse,
        "cdm",
        name,
        keys=("date", "ges_name"),
        merged_by=dict.fromkeys(measures, "sum"),
        derived={"avg_water_level": "try_divide(level_sum, level_count)"},
    )
    levels_df = (
        stream_source(warehouse, name, data_dir, RIVER_FLOW, options)
        .where(all_not_null("ges_name", "timestamp"))
        .select(
            to_calendar_date("timestamp").alias("date"), "ges_name", "water_level_m"
        )
    )

    def write_batch(batch_df: DataFrame, batch: Batch | None) -> None:
        totals.add(
            batch_df.groupBy("date", "ges_name").agg(*aliased_columns(measures)), batch
        )

    run_stream(warehouse, name, levels_df, write_batch, options)
    return totals.read()


def river_topic_to_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    as_of: datetime = AS_OF,
    start_date: date = HISTORY_START,
    options: StreamOptions = SINGLE_BATCH_OPTIONS,
) -> DataFrame:
    """Append new river messages to the raw history, then deduplicate, validate and aggregate the full table.

    ``landed_count`` is a day's raw row count, and ``record_count`` is its row count after cleaning.
    """
    if options.every_seconds:
        raise ValueError(
            "The summary follows the load, so this stream must stop once it has caught up."
        )
    warehouse = warehouse or Warehouse.scratch(spark)
    store_history(warehouse, data_dir, RIVER_FLOW)
    raw_df = ingest_topic(warehouse, data_dir, RIVER_TOPIC, options).read()

    clean_df = RIVER.publish(warehouse, raw_df, as_of).read()
    raise_on_findings(repeated_keys(clean_df, RIVER.key))

    raw_counts_df = aggregate_by_plant_and_day(
        filter_since(raw_df, start_date), {}
    ).withColumnRenamed("record_count", "landed_count")
    daily_df = aggregate_by_plant_and_day(
        filter_since(clean_df, start_date), RIVER_DAILY_MEANS
    )
    join_keys = ["date", "ges_name", "river_name"]
    summary_df = daily_df.join(raw_counts_df, join_keys).select(
        *join_keys, "record_count", "landed_count", *RIVER_DAILY_MEANS
    )
    return (
        warehouse.table("cdm", "river_topic_summary", RIVER_DAILY_LAYOUT)
        .replace(summary_df)
        .read()
    )
