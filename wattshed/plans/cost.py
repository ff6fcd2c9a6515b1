"""Energy cost fact table: hourly consumption valued at power market prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import expr, last

from wattshed.functions.sql import aliased_columns
from wattshed.functions.times import bucket_start
from wattshed.operators.joins import lookup_join
from wattshed.plans.detail import BY_HOUR, Detail
from wattshed.plans.feeds import MARKET
from wattshed.sources.tables import MARKET_DATA, read_source
from wattshed.storage import Layout, Warehouse
from wattshed.storage.scratch import materialize

# Quotes with an out-of-range volume come from a faulty feed and would distort the weighted average.
VALID_TRADE_FILTER = (
    "price_eur_mwh IS NOT NULL AND volume_mwh > 0 AND volume_mwh <= 100000"
)

_KEY = ("hour_start", "device_id", "location_id")
COST_LAYOUT = Layout.monthly("hour_start", *_KEY, clustered=True)


def compute_hourly_prices(clean_quotes_df: DataFrame) -> DataFrame:
    """Compute the volume-weighted average ``price_eur_mwh`` across all zones for each ``hour_start`` with trades."""
    grouped = clean_quotes_df.where(VALID_TRADE_FILTER).groupBy(
        bucket_start("timestamp", "hour").alias("hour_start")
    )
    return grouped.agg(
        expr("sum(price_eur_mwh * volume_mwh) / sum(volume_mwh) AS price_eur_mwh")
    )


def forward_fill_prices(hours_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Return the latest price at or before each ``hour_start`` in either input, along with its ``price_hour``.

    The unpartitioned window runs in a single task, but with one row per hour its size is bounded by the time range.
    """
    price_struct = expr(
        "IF(price_eur_mwh IS NULL, NULL, struct(hour_start AS price_hour, price_eur_mwh))"
    )
    latest = last(price_struct, ignorenulls=True).over(Window.orderBy("hour_start"))
    return (
        hours_df.join(prices_df, "hour_start", "full")
        .withColumn("latest", latest)
        .select("hour_start", "latest.*")
    )


def build_cost_fact(detail: Detail, clean_quotes_df: DataFrame) -> DataFrame:
    """Compute reading count, energy and cost per hour, device and location. Cost is null before the first price."""
    measures = {"readings": "sum(readings)", "energy_kwh": "sum(sum_kwh)"}
    energy_df = materialize(
        detail.subtotals(BY_HOUR, []).groupBy(*_KEY).agg(*aliased_columns(measures))
    )
    hourly_counts_df = energy_df.groupBy("hour_start").count()
    prices_df = materialize(
        forward_fill_prices(
            hourly_counts_df.drop("count"), compute_hourly_prices(clean_quotes_df)
        )
    )
    priced_df = lookup_join(
        energy_df, prices_df, ["hour_start"], "left", sizes=hourly_counts_df
    )
    cost_expr = "energy_kwh * price_eur_mwh / 1000 AS cost_eur"
    return priced_df.selectExpr(
        *_KEY, *measures, "price_hour", "price_eur_mwh", cost_expr
    )


def fact_energy_cost(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the fact table that values each device's hourly energy at the market price in effect for that hour."""
    table = (warehouse or Warehouse.scratch(spark)).table(
        "cdm", "fact_energy_cost", COST_LAYOUT
    )
    quotes_df = MARKET.deduplicate(read_source(spark, data_dir, MARKET_DATA))
    return table.replace(
        build_cost_fact(Detail.from_sources(spark, data_dir), quotes_df)
    ).read()
