"""Time-series analysis of meter readings: reporting gaps, voltage anomaly episodes and point-in-time status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from wattshed.functions.sql import aliased_columns, all_not_null
from wattshed.functions.times import to_calendar_date, period_key, time_bucket_index
from wattshed.operators.joins import lookup_join
from wattshed.operators.sequences import find_flagged_runs, find_gaps, as_of_join
from wattshed.plans.detail import VOLTAGE_ANOMALY
from wattshed.plans.ods import load_valid_readings
from wattshed.sources.tables import DEVICE_UPDATES, READINGS, read_source
from wattshed.storage.scratch import materialize

# Meters report at least this often while they are online.
MAX_REPORTING_INTERVAL_SECONDS = 3_600


def find_voltage_episodes(
    readings_df: DataFrame, max_pause_seconds: int = MAX_REPORTING_INTERVAL_SECONDS
) -> DataFrame:
    """Find each device's runs of anomalous timestamps, ended by a normal timestamp or a gap over ``max_pause_seconds``.

    An episode can't skip a time bucket that is ``max_pause_seconds`` wide, so readings are first filtered to
    the buckets in which the device had an anomaly.
    """
    bucketed_df = readings_df.withColumn(
        "span", time_bucket_index("timestamp", max_pause_seconds)
    )
    anomalous_buckets_df = materialize(
        bucketed_df.where(VOLTAGE_ANOMALY).select("device_id", "span").distinct()
    )
    candidates_df = lookup_join(
        bucketed_df, anomalous_buckets_df, ["device_id", "span"]
    )
    aggregates = {
        "anomalous": f"bool_or({VOLTAGE_ANOMALY})",
        "min_voltage": "min(voltage)",
        "max_voltage": "max(voltage)",
    }
    runs_df = find_flagged_runs(
        candidates_df.groupBy("device_id", "timestamp").agg(
            *aliased_columns(aggregates)
        ),
        ["device_id"],
        "timestamp",
        "anomalous",
        max_pause_seconds=max_pause_seconds,
        measures={"min_voltage": "min", "max_voltage": "max"},
    )
    return runs_df.drop("followed_at").withColumnsRenamed(
        {"run_start": "episode_start", "run_end": "episode_end"}
    )


def aggregate_consumption_by_status(
    readings_df: DataFrame, updates_df: DataFrame
) -> DataFrame:
    """Aggregate reading counts and energy by device, month and catalogue status at the time of the reading.

    A device's status is constant on days without an update, so those days are pre-aggregated before the as-of join.
    """
    statuses_df = (
        updates_df.where(all_not_null("device_id", "updated_at"))
        .groupBy("device_id", "updated_at")
        .agg(*aliased_columns({"status": "coalesce(min(status), 'unknown')"}))
    )
    update_days_df = statuses_df.select(
        "device_id",
        to_calendar_date("updated_at").alias("date"),
        lit(True).alias("was_updated"),
    )
    dated_df = readings_df.select(
        "device_id",
        "timestamp",
        "energy_kwh",
        to_calendar_date("timestamp").alias("date"),
    )
    preaggregated_df = (
        lookup_join(dated_df, update_days_df.distinct(), ["device_id", "date"], "left")
        .groupBy(
            "device_id", "date", expr("IF(was_updated, timestamp, NULL) AS own_time")
        )
        .agg(
            *aliased_columns(
                {
                    "timestamp": "min(timestamp)",
                    "readings": "count(*)",
                    "energy_kwh": "sum(energy_kwh)",
                }
            )
        )
    )
    group_keys = {
        "month": period_key("timestamp"),
        "status_at_reading": "coalesce(version.status, 'unregistered')",
    }
    return (
        as_of_join(
            materialize(preaggregated_df),
            statuses_df,
            ["device_id"],
            "timestamp",
            "updated_at",
        )
        .groupBy("device_id", *aliased_columns(group_keys))
        .agg(
            *aliased_columns(
                {"readings": "sum(readings)", "total_energy_kwh": "sum(energy_kwh)"}
            )
        )
    )


def reading_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    longer_than_seconds: int = MAX_REPORTING_INTERVAL_SECONDS,
) -> DataFrame:
    """List each meter's outages: gaps between consecutive readings that exceed the reporting interval."""
    readings_df = read_source(spark, data_dir, READINGS).where(
        all_not_null("device_id", "timestamp")
    )
    return find_gaps(readings_df, ["device_id"], "timestamp", longer_than_seconds)


def voltage_anomaly_episodes(
    spark: SparkSession,
    data_dir: str,
    *,
    max_pause_seconds: int = MAX_REPORTING_INTERVAL_SECONDS,
) -> DataFrame:
    """List each device's voltage anomaly episodes, collapsing consecutive anomalous readings into one row."""
    return find_voltage_episodes(
        load_valid_readings(spark, data_dir), max_pause_seconds
    )


def consumption_by_status_at_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each device's monthly energy by its status at reading time, such as 'maintenance' or 'unregistered'.

    The detail layer uses the current status, so it omits what a device consumed before it was retired.
    """
    updates_df = read_source(spark, data_dir, DEVICE_UPDATES)
    return aggregate_consumption_by_status(
        load_valid_readings(spark, data_dir), updates_df
    )
