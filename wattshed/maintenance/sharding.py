"""Hash-shard a table so that rows with the same key are co-located."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from wattshed.operators.compare import row_hash_sql
from wattshed.sources.tables import READINGS, read_source
from wattshed.storage import Layout, Warehouse

SHARDED_READINGS_LAYOUT = Layout("shard", sort_by=("device_id", "timestamp"))


def compute_shard_id(keys: Sequence[str], shards: int) -> Column:
    """Return a zero-based shard ID that depends only on the values of ``keys``. Null is hashed as a distinct value."""
    if shards < 1 or not keys:
        raise ValueError("Sharding needs at least one shard and one key column.")
    return expr(f"int(pmod({row_hash_sql(keys)}, {shards}))")


def shard_routing(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    keys: Sequence[str] = ("device_id", "location_id"),
    shards: int = 2,
) -> DataFrame:
    """Write the readings partitioned by shard, then read them back to report each key's shard and row count.

    Each task writes its own files to each shard's folder, so the write needs no shuffle.
    """
    table = (warehouse or Warehouse.scratch(spark)).table(
        "raw", "readings_by_shard", SHARDED_READINGS_LAYOUT
    )
    table.replace(
        read_source(spark, data_dir, READINGS).withColumn(
            "shard", compute_shard_id(keys, shards)
        )
    )
    return table.read().groupBy(*keys, "shard").agg(count("*").alias("row_count"))
