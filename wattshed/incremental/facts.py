"""Incremental energy fact tables: daily facts upserted by key, hourly facts overwritten by monthly partition."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from wattshed.functions.sql import aliased_columns, all_not_null
from wattshed.functions.times import (
    bucket_start,
    day_ranges_predicate,
    to_calendar_date,
)
from wattshed.incremental.loads import Load, get_pending_loads
from wattshed.incremental.strategies import (
    get_distinct_days,
    delete_and_insert,
    overwrite_partitions_from,
)
from wattshed.plans.raw import filter_since
from wattshed.quality.assertions import accepted_range, run_and_store
from wattshed.sources.tables import READINGS, read_source
from wattshed.storage import Layout, Table, Warehouse
from wattshed.storage.scratch import materialize, scratch_scope

FACT_START = date(2024, 1, 1)

DAILY_LAYOUT = Layout.monthly(
    "date_key", "date_key", "device_id", "location_id", rebalance=True
)
HOURLY_LAYOUT = Layout.monthly(
    "hour_key", "hour_key", "device_id", "location_id", rebalance=True
)

_KEYS_NOT_NULL = all_not_null("device_id", "location_id", "timestamp")
_DAILY_KEY = ["date_key", "device_id", "location_id"]


def get_readings_for_affected_keys(
    readings_df: DataFrame, load: Load, start_date: date = FACT_START
) -> DataFrame:
    """Return all readings, old and new, for each (date, device, location) key with a new reading in ``load``.

    The date filter is pushed down to the scan. Keys are materialized first, so Spark only broadcasts a small key set.
    """

    def prepare_readings(df: DataFrame) -> DataFrame:
        return filter_since(df.where(_KEYS_NOT_NULL), start_date).withColumn(
            "date_key", to_calendar_date("timestamp")
        )

    all_readings_df = prepare_readings(load.seen(readings_df))
    if load.after is None:
        return all_readings_df
    affected_keys_df = materialize(
        prepare_readings(load.delivered(readings_df)).select(*_DAILY_KEY).distinct()
    )
    return all_readings_df.where(
        day_ranges_predicate(
            "timestamp", get_distinct_days(affected_keys_df, "date_key")
        )
    ).join(affected_keys_df, _DAILY_KEY, "left_semi")


def refresh_daily_fact(
    target: Table, readings_df: DataFrame, load: Load, start_date: date = FACT_START
) -> None:
    """Re-aggregate and upsert only the keys with new readings in ``load``, using all readings for those keys."""
    measures = {
        "daily_energy_kwh": "sum(energy_kwh)",
        "readings_count": "count(*)",
        "avg_energy_kwh": "avg(energy_kwh)",
        "load_run": str(load.number),
    }
    with scratch_scope():
        daily_df = (
            get_readings_for_affected_keys(readings_df, load, start_date)
            .groupBy(*_DAILY_KEY)
            .agg(*aliased_columns(measures))
        )
        delete_and_insert(target, daily_df, _DAILY_KEY, load.batch)


def refresh_open_months(target: Table, readings_df: DataFrame, load: Load) -> None:
    """Overwrite the hourly table's partitions, starting with the month in which the previous load ended.

    Earlier months are closed: their files are not rewritten, and late-arriving readings for them are ignored.
    """
    filtered_df = load.seen(readings_df.where(_KEYS_NOT_NULL))
    start_month = 0
    if load.after:
        filtered_df = filter_since(filtered_df, load.after.date().replace(day=1))
        start_month = load.after.year * 100 + load.after.month
    measures = {
        "readings_count": "count(*)",
        "hourly_energy_kwh": "sum(energy_kwh)",
        "load_run": str(load.number),
    }
    hourly_groups = filtered_df.groupBy(
        bucket_start("timestamp", "hour").alias("hour_key"), "device_id", "location_id"
    )
    overwrite_partitions_from(
        target, hourly_groups.agg(*aliased_columns(measures)), start_month, load.batch
    )


def fact_energy_daily_incremental(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    cutoffs: Sequence[datetime] = (),
    start_date: date = FACT_START,
) -> DataFrame:
    """Incrementally update daily energy per device and location, including late-arriving readings of any age.

    Each load recomputes only the keys that have new readings. Negative totals are then stored
    as test failures.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    target = warehouse.table("dds", "fact_energy_daily", DAILY_LAYOUT)
    readings_df = read_source(spark, data_dir, READINGS)
    for load in get_pending_loads(warehouse, target, readings_df, cutoffs):
        refresh_daily_fact(target, readings_df, load, start_date)
    fact_df = target.read()
    non_negative_check = accepted_range(target.name, "daily_energy_kwh", minimum=0)
    run_and_store(
        warehouse,
        {target.name: fact_df},
        [non_negative_check],
        name=f"{target.name}_test",
    )
    return fact_df


def hourly_energy_partition_overwrite(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    cutoffs: Sequence[datetime] = (),
) -> DataFrame:
    """Update the hourly energy table by partition overwrite, leaving closed months exactly as reported."""
    warehouse = warehouse or Warehouse.scratch(spark)
    target = warehouse.table("dds", "hourly_energy", HOURLY_LAYOUT)
    readings_df = read_source(spark, data_dir, READINGS)
    for load in get_pending_loads(warehouse, target, readings_df, cutoffs):
        refresh_open_months(target, readings_df, load)
    return target.read(with_period=True).select(
        "hour_key",
        "device_id",
        "location_id",
        "month",
        "readings_count",
        "hourly_energy_kwh",
        "load_run",
    )
