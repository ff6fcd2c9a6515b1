"""Trial runs that use a static source to simulate how a job would have behaved over time.

An incremental job normally processes its whole backlog in one load. A trial replays the source's history in several
loads, to show what each load wrote and which late-arriving rows a strategy would have missed.
"""

from __future__ import annotations

from datetime import datetime
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from wattshed.incremental import devices, facts, marts, telemetry
from wattshed.quality import suite

NEW_YEAR = datetime(2025, 1, 1)
QUARTER_STARTS = (datetime(2024, 10, 1), NEW_YEAR)

# The standard data quality suite plus one check with an unsupported type.
FAULTY_SUITE = str(resources.files("wattshed.quality") / "faulty_suite.toml")


def weather_insert_absent(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Load the weather observations in yearly batches."""
    return telemetry.weather_insert_absent(
        spark, data_dir, cutoffs=[NEW_YEAR], **options
    )


def river_incremental_append(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Append the river telemetry in quarterly batches."""
    return telemetry.river_incremental_append(
        spark, data_dir, cutoffs=QUARTER_STARTS, **options
    )


def market_clean_incremental_merge(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Merge the market quotes in quarterly batches."""
    return telemetry.market_clean_incremental_merge(
        spark, data_dir, cutoffs=QUARTER_STARTS, **options
    )


def device_upsert(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Upsert the device updates in quarterly batches."""
    return devices.device_upsert(spark, data_dir, cutoffs=QUARTER_STARTS, **options)


def device_snapshot_history(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Take quarterly snapshots of the device catalogue."""
    return devices.device_snapshot_history(
        spark, data_dir, cutoffs=QUARTER_STARTS, **options
    )


def fact_energy_daily_incremental(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Build the daily fact table as of the end of January 2025, then refresh it incrementally."""
    return facts.fact_energy_daily_incremental(
        spark, data_dir, cutoffs=[datetime(2025, 2, 1)], **options
    )


def hourly_energy_partition_overwrite(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Build the hourly table as of mid-February 2025, then overwrite its open monthly partitions."""
    return facts.hourly_energy_partition_overwrite(
        spark, data_dir, cutoffs=[datetime(2025, 2, 15)], **options
    )


def run_bi_marts_refresh(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Load the readings into the marts in three batches, split at 1 January and 19 March 2025 (the last day)."""
    return marts.bi_marts_refresh(
        spark, data_dir, cutoffs=[NEW_YEAR, datetime(2025, 3, 19)], **options
    )


def run_dq_suite(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Show that an unsupported check is logged as an error while the other checks still run."""
    return suite.dq_suite_run(spark, data_dir, configuration=FAULTY_SUITE, **options)


def dq_table_scores(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Show how an unsupported check lowers its table's data quality score."""
    return suite.dq_table_scores(spark, data_dir, configuration=FAULTY_SUITE, **options)


def dq_alerts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Show the alerts raised when one check is unsupported."""
    return suite.dq_alerts(spark, data_dir, configuration=FAULTY_SUITE, **options)
