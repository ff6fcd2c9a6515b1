"""Approximate aggregates based on sketches: compact summaries that merge across tasks and incremental loads."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from wattshed.functions.sql import literal, aliased_columns, all_not_null
from wattshed.functions.times import period_key
from wattshed.incremental.loads import get_pending_loads
from wattshed.incremental.strategies import merge
from wattshed.operators.compare import row_hash_sql
from wattshed.operators.shaping import union_by_name
from wattshed.plans.detail import BY_DATE, Detail
from wattshed.plans.ods import valid_readings
from wattshed.quality.source_checks import BUSINESS_KEYS
from wattshed.sources.tables import MARKET_DATA, READINGS, RIVER_FLOW, read_source
from wattshed.storage import Batch, Layout, Table, Warehouse

# HyperLogLog precision (log2 of the bucket count). The standard errors are 0.8% for days and 0.3% for keys;
# a low-cardinality sketch is much smaller and nearly exact.
DAY_SKETCH_BITS = 14
KEY_SKETCH_BITS = 17

# The sketch's rank error is at most 1 / QUANTILE_ACCURACY, and sampling it at QUANTILE_GRID evenly spaced ranks
# adds at most 1 / QUANTILE_GRID, for a total of 0.3% of the group size.
QUANTILE_ACCURACY = 1_000
QUANTILE_GRID = 500
QUANTILES = {"p50_kwh": 0.5, "p95_kwh": 0.95, "p99_kwh": 0.99}

_DEVICE_LOCATION_KEY = ("device_id", "location_id")


def build_day_summaries(detail: Detail) -> DataFrame:
    """Compute ``total_measurements`` and a HyperLogLog sketch of active ``days`` per device and location."""
    daily_df = detail.summarise(BY_DATE, (), {"readings": "count(*)"})
    aggregations = {
        "total_measurements": "sum(readings * copies)",
        "days": f"hll_sketch_agg(unix_date(date), {DAY_SKETCH_BITS})",
    }
    return daily_df.groupBy(*_DEVICE_LOCATION_KEY).agg(*aliased_columns(aggregations))


def merge_day_summaries(
    table: Table, detail: Detail, batch: Batch | None = None
) -> None:
    """Merge a load into the stored output of :func:`build_day_summaries`, counting overlapping days only once."""
    merge_exprs = aliased_columns(
        {"total_measurements": "sum(total_measurements)", "days": "hll_union_agg(days)"}
    )
    merge(
        table,
        build_day_summaries(detail),
        lambda df: df.groupBy(*_DEVICE_LOCATION_KEY).agg(*merge_exprs),
        batch,
    )


def estimate_monthly_quantiles(detail: Detail) -> DataFrame:
    """Estimate the :data:`QUANTILES` of consumption per month, region and device type.

    ``percentile_approx`` does not support weights. To avoid fanning out readings over duplicate dimension rows,
    build one sketch per weight, then compute the quantiles over the weighted grid points of each group's sketches.
    """
    group_columns = ["month_start", "region", "device_type"]
    ranks = ", ".join(
        literal((point + 0.5) / QUANTILE_GRID) for point in range(QUANTILE_GRID)
    )
    sketch_exprs = {
        "weight": "sum(copies)",
        "grid": f"percentile_approx(energy_kwh, array({ranks}), {QUANTILE_ACCURACY})",
    }
    grid_points_df = (
        detail.weighted(["region", "device_type"], ["month_start", "energy_kwh"])
        .groupBy(*group_columns, "copies")
        .agg(*aliased_columns(sketch_exprs))
        .selectExpr(*group_columns, "weight", "explode(grid) AS kwh")
    )
    cumulative_window = Window.partitionBy(*group_columns).orderBy("kwh")
    rank = F.sum("weight").over(cumulative_window) / F.sum("weight").over(
        Window.partitionBy(*group_columns)
    )
    quantile_exprs = {
        name: f"min(IF(rank >= {literal(quantile)}, kwh, NULL))"
        for name, quantile in QUANTILES.items()
    }
    grouped = grid_points_df.withColumn("rank", rank).groupBy(*group_columns)
    return grouped.agg(
        *aliased_columns(
            {"readings": f"sum(weight) DIV {QUANTILE_GRID}", **quantile_exprs}
        )
    )


def estimate_duplicate_rates(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Count rows and estimate distinct keys and the duplicate rate per month, without shuffling the keys."""
    estimate = f"hll_sketch_estimate(hll_sketch_agg({row_hash_sql(key_columns)}, {KEY_SKETCH_BITS}))"
    return (
        df.where(all_not_null(*key_columns))
        .groupBy(period_key("timestamp").alias("month"))
        .agg(
            *aliased_columns(
                {
                    "total_rows": "count(*)",
                    "approx_keys": f"greatest(1, least({estimate}, count(*)))",
                }
            )
        )
        .withColumn("approx_duplicate_share", expr("1 - approx_keys / total_rows"))
    )


def approx_device_active_days(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    cutoffs: Sequence[datetime] = (),
) -> DataFrame:
    """Estimate the number of active days per device and location incrementally, without rereading old readings.

    Each load is merged into a stored HyperLogLog sketch of active days.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    table = warehouse.table(
        "cdm", "device_day_summaries", Layout(sort_by=_DEVICE_LOCATION_KEY)
    )
    detail = Detail.from_sources(spark, data_dir)
    readings = read_source(spark, data_dir, READINGS)
    for load in get_pending_loads(warehouse, table, readings, cutoffs):
        batch_detail = replace(
            detail, readings=valid_readings(load.delivered(readings))
        )
        merge_day_summaries(table, batch_detail, load.batch)
    return table.read().selectExpr(
        "* EXCEPT (days)", "hll_sketch_estimate(days) AS approx_active_days"
    )


def approx_consumption_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate consumption percentiles per month, region and device type, without sorting the readings."""
    return estimate_monthly_quantiles(Detail.from_sources(spark, data_dir))


def approx_duplicate_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly duplicate rate of each large source table in a single scan."""
    return union_by_name(
        estimate_duplicate_rates(
            read_source(spark, data_dir, name), BUSINESS_KEYS[name]
        ).select(lit(name).alias("table_name"), "*")
        for name in (READINGS, RIVER_FLOW, MARKET_DATA)
    )
