"""Business reports: consumption rollups, regional trends, consumption versus weather, and hydro market value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, expr, hour, try_divide, unix_date

from wattshed.functions.sql import case_when, aliased_columns, all_not_null
from wattshed.functions.times import to_calendar_date, month_start
from wattshed.incremental.telemetry import get_first_observations
from wattshed.plans.detail import (
    BY_DATE,
    BY_MONTH,
    HIGH_CONSUMPTION,
    LOW_CONSUMPTION,
    VOLTAGE_ANOMALY,
    Detail,
    StoredDetail,
)
from wattshed.plans.feeds import MARKET, RIVER
from wattshed.plans.ods import load_valid_readings
from wattshed.sources.tables import MARKET_DATA, RIVER_FLOW, WEATHER, read_source

# Rollup hierarchies, ordered from coarsest to finest grain.
GEOGRAPHY = ("country", "region", "city")
EQUIPMENT = ("device_type", "manufacturer")


def monthly_rollup(detail: Detail | StoredDetail) -> DataFrame:
    """Aggregate monthly consumption and efficiency overall and at every geography and equipment level."""
    partial_aggs = {
        "reading_rows": "count(*)",
        "sum_kwh": "sum(energy_kwh)",
        "sum_power_factor": "sum(power_factor)",
        "anomalies": f"count_if({HIGH_CONSUMPTION} OR {LOW_CONSUMPTION} OR {VOLTAGE_ANOMALY})",
    }
    dimensions = (*GEOGRAPHY, *EQUIPMENT)
    device_totals = detail.summarise(BY_MONTH, dimensions, partial_aggs)

    levels = [
        hierarchy[:depth]
        for hierarchy in (GEOGRAPHY, EQUIPMENT)
        for depth in range(len(hierarchy), 0, -1)
    ]
    metrics = {
        "readings": "sum(reading_rows * copies)",
        "devices": "count(DISTINCT device_id)",
        "total_energy_kwh": "sum(sum_kwh * copies)",
        "avg_power_factor": "sum(sum_power_factor * copies) / sum(reading_rows * copies)",
        "anomaly_share": "sum(anomalies * copies) / sum(reading_rows * copies)",
    }
    level_name = case_when(
        {level[-1]: f"grouping({level[-1]}) = 0" for level in levels}, "total"
    )
    return (
        device_totals.groupingSets(
            [["month_start", *level] for level in [*levels, ()]],
            "month_start",
            *dimensions,
        )
        .agg(level_name.alias("rollup_level"), *aliased_columns(metrics))
        .select("month_start", "rollup_level", *dimensions, *metrics)
    )


def regional_trend(detail: Detail | StoredDetail) -> DataFrame:
    """Compute daily energy per region with a 7-day moving average, week-over-week ratio and month-to-date total.

    The windows run over one row per region and day, so partition size depends only on the date range.
    """
    subtotals = detail.subtotals(BY_DATE, ["region"])
    daily_totals = subtotals.groupBy("region", "date").agg(
        F.sum("sum_kwh").alias("total_energy_kwh")
    )
    energy_sum = F.sum("total_energy_kwh")
    daily_window = Window.partitionBy("region").orderBy(unix_date("date"))
    month_to_date_window = Window.partitionBy("region", month_start("date")).orderBy(
        "date"
    )
    return daily_totals.withColumns(
        {
            "avg_7d_kwh": energy_sum.over(daily_window.rangeBetween(-6, 0)) / 7,
            "week_ago_kwh": energy_sum.over(daily_window.rangeBetween(-7, -7)),
        }
    ).withColumns(
        {
            "week_ratio": try_divide("total_energy_kwh", "week_ago_kwh"),
            "month_to_date_kwh": energy_sum.over(month_to_date_window),
        }
    )


def consumption_with_weather(readings: DataFrame, observations: DataFrame) -> DataFrame:
    """Aggregate consumption and weather by location and day, then left join weather onto consumption."""
    keys = ["location_id", to_calendar_date("timestamp").alias("date")]
    consumption = readings.groupBy(*keys).agg(
        *aliased_columns(
            {"readings": "count(*)", "total_energy_kwh": "sum(energy_kwh)"}
        )
    )
    weather_metrics = {
        "observations": "count(*)",
        "avg_temperature_c": "avg(IF(temperature_c BETWEEN -50 AND 60, temperature_c, NULL))",
        "max_wind_speed_mps": "max(wind_speed_mps)",
        "precipitation_mm": "sum(precipitation_mm)",
    }
    weather = observations.groupBy(*keys).agg(*aliased_columns(weather_metrics))
    return consumption.join(weather, ["location_id", "date"], "left").fillna(
        {"observations": 0}
    )


def hydro_value(clean_river: DataFrame, clean_market: DataFrame) -> DataFrame:
    """Value each plant's daily output (the sum of its hourly mean power) at the volume-weighted average price."""
    plant_day_keys = ["date", "ges_name", "river_name"]
    daily_output = (
        clean_river.where("power_output_mw BETWEEN 0 AND 10000")
        .withColumn("date", to_calendar_date("timestamp"))
        .groupBy(*plant_day_keys, hour("timestamp"))
        .agg(avg("power_output_mw").alias("hourly_mwh"))
        .groupBy(*plant_day_keys)
        .agg(
            *aliased_columns(
                {"observed_hours": "int(count(*))", "energy_mwh": "sum(hourly_mwh)"}
            )
        )
    )
    daily_prices = (
        clean_market.where(
            f"{all_not_null('price_eur_mwh')} AND volume_mwh > 0 AND volume_mwh <= 100000"
        )
        .groupBy(to_calendar_date("timestamp").alias("date"))
        .agg(expr("sum(price_eur_mwh * volume_mwh) / sum(volume_mwh) AS price_eur_mwh"))
    )
    # Safe to broadcast: there is one price per day regardless of the number of quotes.
    priced_output = daily_output.join(broadcast(daily_prices), "date", "left")
    return priced_output.withColumn(
        "value_eur", col("energy_mwh") * col("price_eur_mwh")
    )


def consumption_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly consumption by geography and by equipment for dashboard drill-downs."""
    return monthly_rollup(Detail.from_sources(spark, data_dir))


def regional_consumption_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily consumption per region with weekly and month-to-date metrics to separate trend from noise."""
    return regional_trend(Detail.from_sources(spark, data_dir))


def weather_consumption_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join consumption with weather by location and day to analyze how weather affects demand."""
    observations = get_first_observations(read_source(spark, data_dir, WEATHER))
    return consumption_with_weather(load_valid_readings(spark, data_dir), observations)


def hydro_market_value_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the market value of each hydro plant's daily output at that day's volume-weighted average price."""
    return hydro_value(
        RIVER.deduplicate(read_source(spark, data_dir, RIVER_FLOW)),
        MARKET.deduplicate(read_source(spark, data_dir, MARKET_DATA)),
    )
