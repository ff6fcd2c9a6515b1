"""Streaming deduplication of the river and market feeds, avoiding full rebuilds of their clean tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from wattshed.functions.sql import all_not_null
from wattshed.incremental.strategies import insert_absent
from wattshed.plans.feeds import MARKET, RIVER, Feed
from wattshed.sources.tables import find_landing_table
from wattshed.storage import Batch, Layout, Table, Warehouse
from wattshed.streaming.runner import (
    MULTI_BATCH_OPTIONS,
    StreamOptions,
    run_table_stream,
    run_stream,
    stream_source,
)


def deduplicate_within_watermark(
    feed: Feed, stream_df: DataFrame, watermark_delay: str
) -> DataFrame:
    """Drop duplicates read within ``watermark_delay`` (e.g. '10 minutes') of a key's first row.

    The watermark uses processing time, so neither clock skew nor late data causes rows to be dropped.
    """
    valid_df = stream_df.where(all_not_null(*feed.key)).select(
        *feed.key, *feed.measures
    )
    watermarked_df = valid_df.withColumn("read_at", current_timestamp()).withWatermark(
        "read_at", watermark_delay
    )
    return watermarked_df.dropDuplicatesWithinWatermark(list(feed.key)).drop("read_at")


def get_live_layout(feed: Feed) -> Layout:
    """Return a monthly layout sorted by timestamp first, so key lookups can skip unrelated days."""
    return Layout.monthly(
        "timestamp", *dict.fromkeys(["timestamp", *feed.key]), rebalance=True
    )


def deduplicate_stream(
    warehouse: Warehouse,
    feed: Feed,
    data_dir: str,
    options: StreamOptions,
    copies_within: str | None = None,
) -> Table:
    """Deduplicate a feed by key into ``dds.<feed>_live``. ``data_dir`` may be a warehouse that ingests a topic.

    Each batch is checked against the existing keys for the days it covers, so duplicates are caught however late
    they arrive. If duplicates are known to arrive within a short interval, as with producer retries, set
    ``copies_within``: Spark's state store then retains the keys for that long, and the table is never read.
    """
    target = warehouse.table("dds", f"{feed.name}_live", get_live_layout(feed))
    stream_name = f"{feed.name}_dedup"

    def insert_new_keys(batch_df: DataFrame, batch: Batch | None) -> None:
        insert_absent(target, feed.deduplicate(batch_df), feed.key, batch)

    if landing_table := find_landing_table(warehouse.spark, data_dir, feed.name):
        run_table_stream(
            warehouse,
            stream_name,
            landing_table,
            insert_new_keys,
            options.every_seconds,
            [target],
        )
        return target
    stream_df = stream_source(
        warehouse, stream_name, data_dir, feed.name, options
    ).select(*feed.key, *feed.measures)
    if copies_within:
        run_stream(
            warehouse,
            stream_name,
            deduplicate_within_watermark(feed, stream_df, copies_within),
            target.append,
            options,
            [target],
        )
    else:
        run_stream(
            warehouse, stream_name, stream_df, insert_new_keys, options, [target]
        )
    return target


def stream_river_dedup(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    options: StreamOptions = MULTI_BATCH_OPTIONS,
    copies_within: str | None = None,
) -> DataFrame:
    """Deduplicate streaming river telemetry into a table with one row per plant, timestamp and river."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return deduplicate_stream(warehouse, RIVER, data_dir, options, copies_within).read()


def stream_market_dedup(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    options: StreamOptions = MULTI_BATCH_OPTIONS,
    copies_within: str | None = None,
) -> DataFrame:
    """Deduplicate streaming market quotes into a table with one row per timestamp and trading zone."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return deduplicate_stream(
        warehouse, MARKET, data_dir, options, copies_within
    ).read()
