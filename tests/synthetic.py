"""Generate synthetic source tables of any size for warehouse demos and load tests.

Values are hashed from the row ID, so the data is deterministic across runs and task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattshed.defaults import AS_OF
from wattshed.functions.sql import literal
from wattshed.operators.shaping import union_by_name
from wattshed.session import map_concurrently
from wattshed.sources import tables

# Fictional rivers, each with a cascade of numbered hydropower plants.
RIVER_PLANTS = {
    river: tuple(f"{river} Dam {number}" for number in range(1, plant_count + 1))
    for river, plant_count in {
        "Alder": 4,
        "Heron": 2,
        "Otter": 3,
        "Slate": 1,
        "Willow": 2,
    }.items()
}

# Fictional trading zones and their price ranges in EUR/MWh. Fallback zones are used when the price service is down.
TRADING_ZONES = {
    "COAST": (38, 112),
    "HIGHLANDS": (-6, 48),
    "METRO": (52, 164),
    "PLAINS": (17, 83),
}
FALLBACK_ZONES = {f"RESERVE-{number}": (30, 90) for number in range(1, 8)}
FALLBACK_SOURCE = "fallback_generator"

# Device types and sites (region, city, time zone), assigned round-robin in the device and location tables.
DEVICE_TYPES = (
    "electricity_meter",
    "electricity_meter",
    "solar_panel",
    "wind_turbine",
    "battery",
)
SITES = (
    ("North", "Moscow", "Europe/Moscow"),
    ("South", "Krasnodar", "Europe/Moscow"),
    ("West", "Kaliningrad", "Europe/Kaliningrad"),
    ("East", "Vladivostok", "Asia/Vladivostok"),
    ("Central", "Kazan", "Europe/Moscow"),
)


def _uniform_sql(column: str, low: float | str, high: float | str) -> str:
    fraction_sql = f"pmod(xxhash64(id, {literal(column)}), 1000000) / 1000000"
    return f"round(double({low} + ({high} - {low}) * {fraction_sql}), 2) AS {column}"


def _round_robin_sql(choices: Sequence[Sequence]) -> str:
    """Build SQL that assigns ``choices`` round-robin by row ID, as a struct with fields ``col1``, ``col2``, etc."""
    structs = ", ".join(
        f"struct({', '.join(map(literal, choice))})" for choice in choices
    )
    return f"array({structs})[int(id % {len(choices)})] AS choice"


def _descending_timestamps_sql(as_of: datetime, interval_minutes: int) -> str:
    """Build SQL for timestamps descending from ``as_of`` that wrap after a year, each cycle one second earlier."""
    steps_per_year = 365 * 24 * 60 // interval_minutes
    offset_sql = f"(id % {steps_per_year}) * INTERVAL {interval_minutes} MINUTES + (id DIV {steps_per_year}) * INTERVAL 1 SECOND"
    return f"{literal(as_of)} - ({offset_sql}) AS timestamp"


def readings(
    spark: SparkSession,
    row_count: int,
    device_count: int,
    location_count: int,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Generate realistic, anomaly-free readings at 15-minute intervals, round-robin across devices."""
    return spark.range(row_count).selectExpr(
        f"id % {device_count} + 1 AS device_id",
        f"id % {location_count} + 1 AS location_id",
        _descending_timestamps_sql(as_of, 15),
        _uniform_sql("energy_kwh", 100, 149),
        _uniform_sql("voltage", 220, 239),
        _uniform_sql("current_amp", 10, 14),
        _uniform_sql("power_factor", 0.8, 0.99),
        _uniform_sql("temperature", 20, 34),
        _uniform_sql("humidity", 40, 69),
        "'{}' AS raw_data",
        "timestamp AS received_at",
    )


def devices(spark: SparkSession, row_count: int, location_count: int) -> DataFrame:
    """Generate active devices with IDs starting at 1."""
    device_types_df = spark.range(row_count).selectExpr(
        "id", _round_robin_sql([(name,) for name in DEVICE_TYPES])
    )
    return device_types_df.selectExpr(
        "id + 1 AS device_id",
        "concat('Device ', device_id) AS device_name",
        "choice.col1 AS device_type",
        f"id % {location_count} + 1 AS location_id",
        "concat('Maker ', id % 3 + 1) AS manufacturer",
        "concat('Model ', id % 7 + 1) AS model",
        "date_add(DATE '2020-01-01', int(id % 1400)) AS installation_date",
        "date_add(DATE '2024-01-01', int(id % 400)) AS last_maintenance_date",
        "'active' AS status",
        "'{}' AS raw_data",
    )


def locations(spark: SparkSession, row_count: int) -> DataFrame:
    """Generate domestic locations with IDs starting at 1."""
    sites_df = spark.range(row_count).selectExpr("id", _round_robin_sql(SITES))
    return sites_df.selectExpr(
        "id + 1 AS location_id",
        "concat('Site ', location_id) AS location_name",
        "choice.col1 AS region",
        "choice.col2 AS city",
        "concat('Grid Street ', location_id) AS address",
        _uniform_sql("latitude", 55, 75),
        _uniform_sql("longitude", 30, 70),
        "choice.col3 AS timezone",
        "'Russia' AS country",
        "'{}' AS raw_data",
    )


def generate_weather(
    spark: SparkSession, row_count: int, location_count: int, as_of: datetime = AS_OF
) -> DataFrame:
    """Generate weather observations at hourly intervals, round-robin across locations."""
    return spark.range(row_count).selectExpr(
        "format_string('WX-%09d', id + 1) AS weather_id",
        f"id % {location_count} + 1 AS location_id",
        _descending_timestamps_sql(as_of, 60),
        _uniform_sql("temperature_c", -20, 20),
        _uniform_sql("humidity_percent", 0, 100),
        _uniform_sql("wind_speed_mps", 0, 20),
        _uniform_sql("precipitation_mm", 0, 50),
        "timestamp AS received_at",
    )


def river_flow(
    spark: SparkSession, row_count: int, as_of: datetime = AS_OF
) -> DataFrame:
    """Generate hydropower telemetry at one-minute intervals, round-robin across plants."""
    plants = [
        (river, plant) for river, names in RIVER_PLANTS.items() for plant in names
    ]
    plants_df = spark.range(row_count).selectExpr("id", _round_robin_sql(plants))
    return plants_df.selectExpr(
        _descending_timestamps_sql(as_of, 1),
        "choice.col1 AS river_name",
        "choice.col2 AS ges_name",
        _uniform_sql("water_level_m", 100, 120),
        _uniform_sql("flow_rate_m3_s", 1000, 5000),
        _uniform_sql("power_output_mw", 500, 2000),
        "timestamp AS received_at",
    )


def market_data(
    spark: SparkSession, row_count: int, as_of: datetime = AS_OF, fallback: bool = False
) -> DataFrame:
    """Generate quotes at five-minute intervals, round-robin across zones. A ``source`` column marks fallback quotes."""
    zones = [
        (zone, *price_range)
        for zone, price_range in (FALLBACK_ZONES if fallback else TRADING_ZONES).items()
    ]
    zones_df = spark.range(row_count).selectExpr("id", _round_robin_sql(zones))
    quotes_df = zones_df.selectExpr(
        _descending_timestamps_sql(as_of, 5),
        "choice.col1 AS trading_zone",
        _uniform_sql("price_eur_mwh", "choice.col2", "choice.col3"),
        _uniform_sql("volume_mwh", 100, 1000),
        "timestamp AS received_at",
    )
    return (
        quotes_df.selectExpr("*", f"{literal(FALLBACK_SOURCE)} AS source")
        if fallback
        else quotes_df
    )


def to_messages(df: DataFrame, topic: str) -> DataFrame:
    """Serialize generated river or market rows as the JSON messages a producer would send to ``topic``."""
    return df.selectExpr(
        f"{literal(topic)} AS topic",
        "bigint(spark_partition_id()) AS partition_no",
        "monotonically_increasing_id() AS message_offset",
        "received_at",
        f"to_json(struct({', '.join(df.drop('received_at').columns)})) AS payload",
    )


def generate_sources(
    spark: SparkSession,
    data_dir: str,
    *,
    reading_count: int = 100_000,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Write synthetic source tables to ``data_dir`` and return their row counts. The tables must not already exist."""
    device_count = max(reading_count // 200, 5)
    location_count = max(reading_count // 400, 5)
    river_df = river_flow(spark, reading_count // 8, as_of)
    market_df = market_data(spark, reading_count // 10, as_of)
    source_dfs = {
        tables.READINGS: readings(
            spark, reading_count, device_count, location_count, as_of
        ),
        tables.DEVICES: devices(spark, device_count, location_count),
        tables.LOCATIONS: locations(spark, location_count),
        tables.WEATHER: generate_weather(
            spark, reading_count // 10, location_count, as_of
        ),
        tables.RIVER_FLOW: river_df,
        tables.MARKET_DATA: market_df,
        tables.MESSAGES: to_messages(river_df, "energy_data_1min").union(
            to_messages(market_df, "energy_data_5min")
        ),
    }
    map_concurrently(
        spark,
        lambda name: source_dfs[name].write.parquet(
            tables.get_source_path(data_dir, name)
        ),
        source_dfs,
    )
    return union_by_name(
        df.selectExpr(f"{literal(name)} AS table_name", "count(*) AS row_count")
        for name, df in tables.read_sources(spark, data_dir, source_dfs).items()
    )
