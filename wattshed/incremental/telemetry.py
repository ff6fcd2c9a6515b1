"""Incremental loads of weather, river and market data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wattshed.functions.sql import all_not_null
from wattshed.incremental.loads import Load, get_pending_loads
from wattshed.incremental.strategies import append_newer, insert_absent, merge
from wattshed.operators.dedup import first_per_key
from wattshed.plans.feeds import MARKET
from wattshed.sources.tables import MARKET_DATA, RIVER_FLOW, WEATHER, read_source
from wattshed.storage import Layout, Table, Warehouse

_WEATHER_COLUMNS = (
    "location_id",
    "timestamp",
    "temperature_c",
    "humidity_percent",
    "wind_speed_mps",
    "precipitation_mm",
)
_MONTHLY_LAYOUT = Layout.monthly("timestamp", "timestamp")


def get_first_observations(weather_df: DataFrame) -> DataFrame:
    """Return the first record received for each ``weather_id``, ignoring later corrections."""
    valid_df = weather_df.where(all_not_null("weather_id"))
    return first_per_key(
        valid_df, ["weather_id"], ["received_at", *_WEATHER_COLUMNS]
    ).drop("received_at")


def merge_market_batch(target: Table, quotes_df: DataFrame, load: Load) -> None:
    """Merge a load's quotes into the clean table. The result matches a full rebuild from all loads so far.

    ``first_run`` is the first run that contained a key; ``last_changed_run`` is the first with its current values.
    """

    def deduplicate_quotes(candidates_df: DataFrame) -> DataFrame:
        order_by = [*MARKET.measures, "last_changed_run"]
        deduplicated_df = first_per_key(
            candidates_df, MARKET.key, order_by, {"earliest_run": "min(first_run)"}
        )
        return deduplicated_df.withColumn("first_run", col("earliest_run")).drop(
            "earliest_run"
        )

    load_run = lit(load.number)
    incoming_df = MARKET.deduplicate(load.delivered(quotes_df)).withColumns(
        {"first_run": load_run, "last_changed_run": load_run}
    )
    merge(target, incoming_df, deduplicate_quotes, load.batch)


def weather_insert_absent(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    cutoffs: Sequence[datetime] = (),
) -> DataFrame:
    """Insert new weather observations, skipping IDs that already exist in the target table."""
    layout = Layout(sort_by=("weather_id",))
    warehouse = warehouse or Warehouse.scratch(spark)
    target = warehouse.table("ods", "weather_observations", layout)
    weather_df = read_source(spark, data_dir, WEATHER)
    for load in get_pending_loads(warehouse, target, weather_df, cutoffs):
        observations_df = get_first_observations(load.delivered(weather_df))
        insert_absent(
            target,
            observations_df.withColumn("load_run", lit(load.number)),
            ["weather_id"],
            load.batch,
        )
    return target.read()


def river_incremental_append(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    cutoffs: Sequence[datetime] = (),
) -> DataFrame:
    """Append river measurements newer than the target table's high-water mark.

    This is the cheapest strategy, as existing rows are never compared or rewritten, but it misses late-arriving rows.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    target = warehouse.table("ods", "river_flow_incremental", _MONTHLY_LAYOUT)
    river_df = read_source(spark, data_dir, RIVER_FLOW)
    for load in get_pending_loads(warehouse, target, river_df, cutoffs):
        append_newer(
            target,
            load.seen(river_df).withColumn("load_run", lit(load.number)),
            "timestamp",
            load.batch,
        )
    return target.read()


def market_clean_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    cutoffs: Sequence[datetime] = (),
) -> DataFrame:
    """Incrementally merge new quotes into a deduplicated market table, with the same result as a full rebuild."""
    layout = Layout.monthly("timestamp", *MARKET.key, rebalance=True)
    warehouse = warehouse or Warehouse.scratch(spark)
    target = warehouse.table("dds", "market_data_merged", layout)
    quotes_df = read_source(spark, data_dir, MARKET_DATA)
    for load in get_pending_loads(warehouse, target, quotes_df, cutoffs):
        merge_market_batch(target, quotes_df, load)
    return target.read()
