"""BI tables: an hourly fact table, a daily regional mart and an hourly load profile per region."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr, hour

from wattshed.functions.numbers import (
    rate_by_lower_bound,
    rate_by_upper_bound,
    weighted_mean,
    weighted_stddev,
)
from wattshed.functions.sql import case_when, aliased_columns
from wattshed.functions.times import day_category, to_calendar_date, season
from wattshed.operators.percentiles import aggregate_with_percentile
from wattshed.plans.cdm import POWER_FACTOR_FLOORS
from wattshed.plans.detail import (
    BY_HOUR,
    HIGH_CONSUMPTION_KWH,
    LOW_CONSUMPTION_KWH,
    NO_COUNTER_OVERFLOW,
    Detail,
    StoredDetail,
)
from wattshed.storage import Layout, Warehouse
from wattshed.storage.scratch import materialize

# Last UTC hour (inclusive) of each time period; later hours are 'evening'.
TIME_PERIODS = {"night": 5, "morning": 11, "afternoon": 17}

# Maximum coefficient of variation for each volatility rating; larger values are 'high'.
VOLATILITY_CEILINGS = {"low": 0.25, "medium": 0.75}

HOURLY_LAYOUT = Layout.monthly(
    "date_key",
    "date_key",
    "hour_key",
    "device_id",
    "location_id",
    bloom_filters=("device_id",),
)
REGIONAL_LAYOUT = Layout.monthly(
    "date_key", "date_key", "region", "city", "device_type", rebalance=True
)

_ATTRIBUTES = ("device_type", "region", "city", "country")
_READING_COLUMNS = (
    "device_id",
    "location_id",
    "timestamp",
    "energy_kwh",
    "voltage",
    "current_amp",
    "power_factor",
)

# SQL expressions for the apparent, real and reactive power of a reading.
_APPARENT_POWER = "voltage * current_amp"
_REAL_POWER = f"{_APPARENT_POWER} * power_factor"
_REACTIVE_POWER = f"{_APPARENT_POWER} * sqrt(1 - power_factor * power_factor)"


def _build_weighted_readings(detail: Detail | StoredDetail) -> DataFrame:
    """Return readings with dimension attributes and date and hour keys, weighted by their detail row count."""
    time_keys = {
        "date_key": to_calendar_date("timestamp"),
        "hour_key": hour("timestamp"),
    }
    return detail.weighted(_ATTRIBUTES, _READING_COLUMNS, reused=True).withColumns(
        time_keys
    )


def _compute_consumption_statistics(
    readings_df: DataFrame, keys: Sequence[str], **options
) -> DataFrame:
    """Aggregate the output of :func:`_build_weighted_readings` into consumption statistics by ``keys``."""
    measures = {
        "measurement_count": "sum(copies)",
        "avg_consumption": weighted_mean("energy_kwh", "copies"),
        "total_consumption": "sum(energy_kwh * copies)",
        "max_consumption": "max(energy_kwh)",
        "min_consumption": "min(energy_kwh)",
        "avg_voltage": weighted_mean("voltage", "copies"),
        "avg_current": weighted_mean("current_amp", "copies"),
        "avg_power_factor": weighted_mean("power_factor", "copies"),
        "avg_apparent_power": weighted_mean(_APPARENT_POWER, "copies"),
        "avg_real_power": weighted_mean(_REAL_POWER, "copies"),
        "avg_reactive_power": weighted_mean(_REACTIVE_POWER, "copies"),
        "consumption_stddev": weighted_stddev("energy_kwh", "copies"),
        "first_measurement_time": "min(timestamp)",
        "last_measurement_time": "max(timestamp)",
    }
    return aggregate_with_percentile(
        readings_df,
        keys,
        aliased_columns(measures),
        value="energy_kwh",
        weight="copies",
        fraction=0.95,
        name="consumption_95th_percentile",
        **options,
    )


def hourly_fact(detail: Detail | StoredDetail) -> DataFrame:
    """Aggregate consumption and electrical measures by hour, device and location.

    Includes the standard deviation and exact 95th percentile of consumption.
    ``avg_normalized_consumption`` is the mean divided by the high-consumption threshold.
    """
    keys = ("date_key", "hour_key", "device_id", "location_id", *_ATTRIBUTES)
    # Sorting is fastest with a high-cardinality leading key.
    group_keys = ["device_id", "location_id", "date_key", "hour_key", *_ATTRIBUTES]
    return _compute_consumption_statistics(
        _build_weighted_readings(detail), group_keys, ranged_by=HOURLY_LAYOUT.sort_by
    ).select(
        *keys,
        rate_by_upper_bound("hour_key", TIME_PERIODS, "evening").alias("time_period"),
        season("date_key").alias("season"),
        "measurement_count",
        "avg_consumption",
        "total_consumption",
        "max_consumption",
        "min_consumption",
        "avg_voltage",
        "avg_current",
        "avg_power_factor",
        "avg_apparent_power",
        "avg_real_power",
        "avg_reactive_power",
        (col("avg_consumption") / HIGH_CONSUMPTION_KWH).alias(
            "avg_normalized_consumption"
        ),
        "consumption_stddev",
        "consumption_95th_percentile",
        "first_measurement_time",
        "last_measurement_time",
    )


def _compute_daily_activity(readings_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count distinct devices, locations and device-hours by ``keys``.

    ``count`` is the number of weighted readings. Each day's active hours are encoded as a 24-bit mask.
    """
    daily_aggs = {
        "hours": "bit_or(shiftleft(1, hour(timestamp)))",
        "readings": "count(*)",
    }
    daily_df = readings_df.groupBy(*keys, "device_id", "location_id").agg(
        *aliased_columns(daily_aggs)
    )
    subtotals_df = daily_df.groupingSets(
        [[*keys, "device_id"], [*keys, "location_id"]],
        *keys,
        "device_id",
        "location_id",
    ).agg(bit_or("hours").alias("hours"), F.sum("readings").alias("readings"))
    count_aggs = {
        "active_devices": "count(device_id)",
        "active_locations": "count(location_id)",
        "device_hours": "sum(IF(device_id IS NULL, 0, bit_count(hours)))",
        "count": "sum(IF(device_id IS NULL, 0, readings))",
    }
    return subtotals_df.groupBy(*keys).agg(*aliased_columns(count_aggs))


def regional_daily_mart(detail: Detail | StoredDetail) -> DataFrame:
    """Compute activity, consumption statistics and ratings by day, city and device type from individual readings.

    ``consumption_level`` compares the daily mean with the low and high consumption thresholds.
    ``data_volatility`` rates the coefficient of variation (standard deviation divided by the mean).
    """
    keys = ["date_key", "region", "city", "country", "device_type"]
    readings_df = _build_weighted_readings(detail)
    activity_df = materialize(_compute_daily_activity(readings_df, keys))
    statistics_df = _compute_consumption_statistics(
        readings_df, keys, sizes=activity_df
    )
    level_conditions = {
        "high": f"round(avg_consumption, 9) > {HIGH_CONSUMPTION_KWH}",
        "low": f"round(avg_consumption, 9) < {LOW_CONSUMPTION_KWH}",
    }
    coefficient_of_variation = (
        "round(coalesce(consumption_stddev, 0) / avg_consumption, 9)"
    )
    columns = {
        "season": season("date_key"),
        "active_devices": "active_devices",
        "active_locations": "active_locations",
        "total_measurements": "measurement_count",
        "daily_total_consumption": "total_consumption",
        "daily_avg_consumption": "avg_consumption",
        "daily_peak_consumption": "max_consumption",
        "daily_min_consumption": "min_consumption",
        **{
            f"daily_avg_{name}": f"avg_{name}"
            for name in (
                "voltage",
                "current",
                "power_factor",
                "real_power",
                "apparent_power",
                "reactive_power",
            )
        },
        "daily_consumption_stddev": "consumption_stddev",
        "daily_consumption_95th_percentile": "consumption_95th_percentile",
        "power_efficiency_rating": rate_by_lower_bound(
            "avg_power_factor", POWER_FACTOR_FLOORS, "poor"
        ),
        "consumption_level": case_when(level_conditions, "normal"),
        "data_volatility": rate_by_upper_bound(
            coefficient_of_variation, VOLATILITY_CEILINGS, "high"
        ),
        "avg_consumption_per_device_hour": "total_consumption / device_hours",
        "day_start_time": "first_measurement_time",
        "day_end_time": "last_measurement_time",
    }
    return statistics_df.join(activity_df, keys).select(
        *keys, *aliased_columns(columns)
    )


def build_regional_hourly_mart(detail: Detail | StoredDetail) -> DataFrame:
    """Aggregate consumption by region, season, day category and hour, using each location's local time.

    ``share_of_day`` is the hour's fraction of the 24-hour energy total, which shows when a region's load peaks.
    """
    calendar_columns = {
        "season": season("local_time"),
        "day_category": day_category("local_time"),
    }
    measures = {
        "readings": "sum(readings)",
        "total_energy_kwh": "sum(sum_kwh)",
        "avg_energy_kwh": "sum(sum_kwh) / sum(readings)",
        "peak_energy_kwh": "max(peak_kwh)",
        "avg_power_factor": "sum(sum_power_factor) / sum(readings)",
    }
    day_total_kwh = F.sum("total_energy_kwh").over(
        Window.partitionBy("region", *calendar_columns)
    )
    return (
        detail.subtotals(
            BY_HOUR,
            ["region", "timezone_offset_hours"],
            {"sum_power_factor": "power_factor"},
        )
        .withColumn(
            "local_time", expr("hour_start + timezone_offset_hours * INTERVAL 1 HOUR")
        )
        .groupBy(
            "region",
            *aliased_columns({**calendar_columns, "local_hour": "hour(local_time)"}),
        )
        .agg(*aliased_columns(measures))
        .withColumn("share_of_day", col("total_energy_kwh") / day_total_kwh)
    )


def fact_energy_consumption(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the BI fact table of reading statistics by device, location and hour."""
    table = (warehouse or Warehouse.scratch(spark)).table(
        "dds", "fact_energy_consumption", HOURLY_LAYOUT
    )
    return table.replace(hourly_fact(Detail.from_sources(spark, data_dir))).read()


def daily_energy_summary(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the mart of daily activity, load and efficiency by city and device type."""
    table = (warehouse or Warehouse.scratch(spark)).table(
        "cdm", "daily_energy_summary", REGIONAL_LAYOUT
    )
    return table.replace(
        regional_daily_mart(Detail.from_sources(spark, data_dir))
    ).read()


def hourly_energy_metrics(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the mart of regional load by local hour, season and day category, excluding counter overflows."""
    table = (warehouse or Warehouse.scratch(spark)).table(
        "cdm", "hourly_energy_metrics"
    )
    return table.replace(
        build_regional_hourly_mart(
            Detail.from_sources(spark, data_dir).where(NO_COUNTER_OVERFLOW)
        )
    ).read()
