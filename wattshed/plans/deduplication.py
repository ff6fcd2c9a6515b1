"""Deduplication job (run every five minutes) and duplicate reports for the river and market tables."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from wattshed.defaults import AS_OF
from wattshed.functions.numbers import pass_or_fail
from wattshed.functions.sql import literal, aliased_columns, all_not_null
from wattshed.operators.dedup import count_rows_per_key
from wattshed.plans.feeds import FEEDS, MARKET, RIVER, Feed
from wattshed.quality.discovery import refresh_catalogue
from wattshed.session import create_literal_df, run_concurrently
from wattshed.sources.tables import MARKET_DATA, RIVER_FLOW, read_source
from wattshed.storage import Warehouse

_REPORT_SCHEMA = """
    table_name string, rows_before bigint, null_key_rows bigint, duplicate_keys_before bigint,
    duplicates_removed bigint, rows_after bigint, duplicate_keys_after bigint"""


def count_duplicates(feed: Feed, df: DataFrame) -> DataFrame:
    """Return one row: ``total_rows``, ``null_key_rows`` and, for non-null keys, ``repeated_keys`` and ``surplus_rows``."""
    key_not_null = all_not_null(*feed.key)
    aggregates = {
        "total_rows": "coalesce(sum(copies), 0)",
        "null_key_rows": f"coalesce(sum(IF({key_not_null}, 0, copies)), 0)",
        "repeated_keys": f"count_if({key_not_null} AND copies > 1)",
        "surplus_rows": f"coalesce(sum(IF({key_not_null}, copies - 1, 0)), 0)",
    }
    return count_rows_per_key(df, feed.key).agg(*aliased_columns(aggregates))


def profile_duplicate_keys(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Return each non-null duplicate key with its ``duplicate_count`` and ``distinct_values`` count of the measures."""
    variants_df = count_rows_per_key(
        raw_df.where(all_not_null(*feed.key)), [*feed.key, *feed.measures]
    )
    return (
        variants_df.groupBy(*feed.key)
        .agg(
            F.sum("copies").alias("duplicate_count"),
            count("*").alias("distinct_values"),
        )
        .where("duplicate_count > 1")
    )


def deduplication_run(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Rebuild both deduplicated tables and their views, and report duplicate counts before and after.

    Only monthly partitions whose source rows have changed are rewritten. Also refreshes the source catalogue and
    appends the report to ``audit.deduplication_runs``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)

    def deduplicate_feed(feed: Feed) -> tuple:
        raw_df = read_source(spark, data_dir, feed.name)
        rebuild = partial(feed.publish, warehouse, raw_df, as_of)
        counts_before, table = run_concurrently(
            spark, count_duplicates(feed, raw_df).first, rebuild
        )
        counts_after = count_duplicates(feed, table.read()).first()
        return (
            feed.name,
            *counts_before,
            counts_after.total_rows,
            counts_after.repeated_keys,
        )

    refresh = partial(
        refresh_catalogue, warehouse, data_dir, [feed.name for feed in FEEDS]
    )
    _, *counts = run_concurrently(
        spark, refresh, *(partial(deduplicate_feed, feed) for feed in FEEDS)
    )
    report_df = create_literal_df(spark, counts, _REPORT_SCHEMA).withColumn(
        "test_result", pass_or_fail("duplicate_keys_after = 0")
    )
    audit_table = warehouse.table("audit", "deduplication_runs")
    audit_table.append(
        report_df.selectExpr(f"{literal(as_of)} AS run_at", "*").coalesce(1)
    )
    return report_df


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in the river and market sources, with the number of distinct values for each.

    One distinct value indicates a harmless retry; more mean the producer sent conflicting records. Market keys reuse
    the river columns: ``ges_name`` holds the table name and ``river_name`` the trading zone.
    """
    river_df = profile_duplicate_keys(RIVER, read_source(spark, data_dir, RIVER_FLOW))
    market_df = profile_duplicate_keys(
        MARKET, read_source(spark, data_dir, MARKET_DATA)
    )
    return river_df.select(lit(RIVER_FLOW).alias("table_name"), "*").unionByName(
        market_df.withColumnRenamed("trading_zone", "river_name").withColumns(
            {"table_name": lit(MARKET_DATA), "ges_name": lit(MARKET_DATA)}
        )
    )
