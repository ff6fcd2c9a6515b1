"""Raw layer: source data as received, plus audit columns for load time and source."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from wattshed.defaults import AS_OF
from wattshed.functions.sql import literal
from wattshed.functions.times import start_of_day
from wattshed.session import map_concurrently
from wattshed.sources.tables import DEVICES, LOCATIONS, READINGS, read_source
from wattshed.storage import Layout, Warehouse

# Telemetry timestamps before this date are caused by clock resets.
HISTORY_START = date(2020, 1, 1)

READINGS_LAYOUT = Layout.monthly("timestamp", "device_id", "timestamp")
DEVICES_LAYOUT = Layout(sort_by=("device_id",))
LOCATIONS_LAYOUT = Layout(sort_by=("location_id",))


def stamp(rows: DataFrame, as_of: datetime, source: str = "raw_data") -> DataFrame:
    """Drop ``received_at`` and add the ``inserted_at`` and ``source`` audit columns."""
    return rows.drop("received_at").selectExpr(
        "*", f"{literal(as_of)} AS inserted_at", f"{literal(source)} AS source"
    )


def filter_since(rows: DataFrame, start_date: date = HISTORY_START) -> DataFrame:
    """Return the rows with a timestamp on or after ``start_date``."""
    return rows.where(f"timestamp >= {literal(start_of_day(start_date))}")


def raw_energy_landing(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Ingest readings, devices and locations into the raw layer, adding only audit columns.

    No rows are filtered out, so any downstream layer can be rebuilt from these tables. Returns the stored readings.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    targets = {
        READINGS: warehouse.table("raw", "raw_energy_consumption", READINGS_LAYOUT),
        DEVICES: warehouse.table("raw", "raw_devices", DEVICES_LAYOUT),
        LOCATIONS: warehouse.table("raw", "raw_locations", LOCATIONS_LAYOUT),
    }

    def ingest_source(source: str) -> None:
        targets[source].replace(stamp(read_source(spark, data_dir, source), as_of))

    map_concurrently(spark, ingest_source, targets)
    return targets[READINGS].read(with_period=True)
