"""Time series of raw readings for charts. No quality gates are applied, so they show the data as ingested."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, inline, lit, struct

from wattshed.defaults import AS_OF
from wattshed.functions.sql import literal, aliased_columns, all_not_null
from wattshed.functions.times import (
    BUCKET_UNITS,
    bucket_start,
    to_calendar_date,
    start_of_day,
    within_last_days,
)
from wattshed.operators.shaping import date_spine
from wattshed.plans.raw import HISTORY_START, filter_since
from wattshed.sources.tables import READINGS, read_source


def aggregate_by_time_bucket(readings: DataFrame, units: Sequence[str]) -> DataFrame:
    """Aggregate readings, distinct devices and energy by location and time bucket for all ``units`` in one scan."""
    if not units:
        raise ValueError(f"Choose at least one time unit from {BUCKET_UNITS}.")
    buckets = [
        struct(
            lit(unit).alias("unit"), bucket_start("finest", unit).alias("bucket_start")
        )
        for unit in dict.fromkeys(units)
    ]
    finest_bucket = bucket_start("timestamp", min(units, key=BUCKET_UNITS.index)).alias(
        "finest"
    )
    metrics = {
        "readings": "sum(readings)",
        "devices": "count(DISTINCT device_id)",
        "energy_kwh": "sum(energy_kwh)",
    }
    return (
        readings.where(all_not_null("location_id", "timestamp"))
        .groupBy(finest_bucket, "location_id", "device_id")
        .agg(
            *aliased_columns({"readings": "count(*)", "energy_kwh": "sum(energy_kwh)"})
        )
        .select(inline(array(*buckets)), "*")
        .groupBy("unit", "bucket_start", "location_id")
        .agg(*aliased_columns(metrics))
    )


def reading_calendar(
    readings: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count readings and distinct devices for each date in the inclusive range, filling missing dates with 0."""
    spine = date_spine(readings.sparkSession, start_date, end_date)
    daily_counts = (
        filter_since(readings, start_date)
        .where(f"timestamp < {literal(start_of_day(end_date + timedelta(days=1)))}")
        .groupBy(to_calendar_date("timestamp").alias("date"))
        .agg(
            *aliased_columns(
                {
                    "record_count": "count(*)",
                    "device_count": "count(DISTINCT device_id)",
                }
            )
        )
    )
    # Safe to broadcast: there is at most one row per day in the range.
    return spine.join(broadcast(daily_counts), "date", "left").fillna(0)


def energy_time_buckets(
    spark: SparkSession, data_dir: str, *, units: Sequence[str] = BUCKET_UNITS
) -> DataFrame:
    """Aggregate each location's readings and energy by hour, day and month for zoomable charts."""
    return aggregate_by_time_bucket(read_source(spark, data_dir, READINGS), units)


def energy_last_seven_days(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF, days: int = 7
) -> DataFrame:
    """Return the daily mean energy per reading, starting ``days`` days before ``as_of``."""
    return (
        read_source(spark, data_dir, READINGS)
        .where(within_last_days("timestamp", as_of.date(), days))
        .groupBy(to_calendar_date("timestamp").alias("date"))
        .agg(
            *aliased_columns(
                {"readings": "count(*)", "avg_energy_kwh": "avg(energy_kwh)"}
            )
        )
    )


def daily_reading_calendar(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: date = HISTORY_START,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Count readings and devices for every date through ``as_of``, so that outage days appear as zeros."""
    return reading_calendar(
        read_source(spark, data_dir, READINGS), start_date, as_of.date()
    )
