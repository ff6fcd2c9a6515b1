"""Streaming jobs for meter readings: validation into the ODS layer and a real-time hourly mart per region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattshed.functions.sql import aliased_columns
from wattshed.plans.detail import BY_HOUR, HIGH_CONSUMPTION, VOLTAGE_ANOMALY, Detail
from wattshed.plans.ods import (
    IS_INVALID_READING,
    IS_VALID_READING,
    load_valid_devices,
    load_valid_locations,
    rejected_readings,
    valid_readings,
)
from wattshed.plans.raw import READINGS_LAYOUT
from wattshed.session import run_concurrently
from wattshed.sources.tables import READINGS
from wattshed.storage import Batch, Layout, Warehouse
from wattshed.streaming.runner import (
    MULTI_BATCH_OPTIONS,
    StreamOptions,
    run_stream,
    stream_source,
)
from wattshed.streaming.totals import RunningTotals

_REGION_HOUR_KEY = ("hour_start", "region")
_ANOMALIES = {
    "high_consumption_count": f"int({HIGH_CONSUMPTION})",
    "voltage_anomaly_count": f"int({VOLTAGE_ANOMALY})",
}
_REGION_MEASURES = {
    "readings": "sum(readings)",
    "total_energy_kwh": "sum(sum_kwh)",
    "peak_energy_kwh": "max(peak_kwh)",
    **{name: f"sum({name})" for name in _ANOMALIES},
}


def aggregate_by_region_hour(detail: Detail) -> DataFrame:
    """Aggregate reading counts, total and peak energy, and anomaly counts by hour and region."""
    return (
        detail.subtotals(BY_HOUR, ["region"], _ANOMALIES)
        .groupBy(*_REGION_HOUR_KEY)
        .agg(*aliased_columns(_REGION_MEASURES))
    )


def stream_ods_energy(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    options: StreamOptions = MULTI_BATCH_OPTIONS,
) -> DataFrame:
    """Stream valid readings into the ODS layer and quarantine the invalid ones.

    Each batch's input, valid and rejected row counts are written to ``audit.reading_batches``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    target = warehouse.table("ods", "energy_consumption_live", READINGS_LAYOUT)
    quarantine = warehouse.table(
        "quarantine",
        "energy_consumption_live",
        Layout.monthly("received_at", rebalance=True),
    )
    audit = warehouse.table("audit", "reading_batches")

    def write_batch(batch_df: DataFrame, batch: Batch | None) -> None:
        counts_df = batch_df.selectExpr(
            f"bigint({batch.number if batch else 'NULL'}) AS batch_no",
            "count(*) AS rows_read",
            f"count_if({IS_VALID_READING}) AS rows_passed",
            f"count_if({IS_INVALID_READING}) AS rows_refused",
        )
        run_concurrently(
            spark,
            lambda: target.append(
                valid_readings(batch_df).drop("raw_data", "received_at"), batch
            ),
            lambda: quarantine.append(rejected_readings(batch_df), batch),
            lambda: audit.append(counts_df, batch),
        )

    stream_name = "ods_energy"
    stream_df = stream_source(warehouse, stream_name, data_dir, READINGS, options)
    run_stream(
        warehouse,
        stream_name,
        stream_df,
        write_batch,
        options,
        growing=[target, quarantine, audit],
    )
    return target.read()


def stream_region_hourly_energy(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    options: StreamOptions = MULTI_BATCH_OPTIONS,
) -> DataFrame:
    """Maintain hourly consumption and anomaly totals per region, for dashboards that can't wait for the batch build."""
    warehouse = warehouse or Warehouse.scratch(spark)
    merge_functions = {
        **dict.fromkeys(_REGION_MEASURES, "sum"),
        "peak_energy_kwh": "max",
    }
    stream_name = "region_hourly_energy"
    totals = RunningTotals(
        warehouse, "cdm", stream_name, keys=_REGION_HOUR_KEY, merged_by=merge_functions
    )
    devices_df = load_valid_devices(spark, data_dir)
    locations_df = load_valid_locations(spark, data_dir)
    stream_df = stream_source(warehouse, stream_name, data_dir, READINGS, options).drop(
        "raw_data", "received_at"
    )

    def write_batch(batch_df: DataFrame, batch: Batch | None) -> None:
        totals.add(
            aggregate_by_region_hour(
                Detail(valid_readings(batch_df), devices_df, locations_df)
            ),
            batch,
        )

    run_stream(warehouse, stream_name, stream_df, write_batch, options)
    return totals.read()
