"""The location and device dimensions, built from the uploaded CSV files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct

from wattshed.defaults import AS_OF
from wattshed.functions.sql import case_when, literal, aliased_columns, all_not_null
from wattshed.operators.joins import lookup_join
from wattshed.plans.ods import LOCATION_TYPES
from wattshed.plans.raw import DEVICES_LAYOUT, LOCATIONS_LAYOUT
from wattshed.sources.csv_files import get_valid_records
from wattshed.sources.tables import CSV_LINES, read_source
from wattshed.storage import Warehouse
from wattshed.storage.scratch import materialize


def get_latest_records(records: DataFrame, key: str) -> DataFrame:
    """Return the latest record per ``key``, by file name and line number. Records with a null key are dropped."""
    fields = [
        column
        for column in records.columns
        if column not in (key, "file_name", "line_no")
    ]
    latest_record = max_by(struct(*fields), struct("file_name", "line_no"))
    return (
        records.where(all_not_null(key))
        .groupBy(key)
        .agg(latest_record.alias("record"))
        .select(key, "record.*")
    )


def build_location_dimension(locations: DataFrame) -> DataFrame:
    """Return one row per uploaded location, with its type, business status and completeness flags."""
    derived_columns = {
        "location_type": case_when(LOCATION_TYPES, "international"),
        "business_status": case_when(
            {"unknown": "is_active IS NULL", "closed": "is_active = 0"}, "operating"
        ),
        "has_coordinates": all_not_null("latitude", "longitude"),
        "has_address": "coalesce(trim(address) <> '', false)",
    }
    return (
        get_latest_records(locations, "location_id")
        .select("*", *aliased_columns(derived_columns))
        .drop("is_active")
    )


def build_device_dimension(
    devices: DataFrame, device_types: DataFrame, as_of: datetime
) -> DataFrame:
    """Return one row per uploaded device, with its type name and three flags that are null when unknown.

    The flags indicate whether the power rating and voltage match the device type, and whether service is overdue.
    """
    type_lookup = get_latest_records(device_types, "device_type_id").selectExpr(
        "device_type_id", "struct(*) AS device_type"
    )
    derived_columns = {
        "device_type_name": "device_type.device_type_name",
        "has_usual_rating": "power_rating_max BETWEEN device_type.power_rating_min AND device_type.power_rating_max",
        "has_usual_voltage": "voltage_standard = device_type.voltage_standard",
        "is_service_overdue": f"next_maintenance_date < {literal(as_of.date())}",
    }
    # Materialize the lookup so that its size estimate reflects the device types rather than all uploads.
    joined = lookup_join(
        get_latest_records(devices, "device_id"),
        materialize(type_lookup),
        ["device_type_id"],
        "left",
    )
    return joined.select(
        *devices.drop("file_name", "line_no").columns, *aliased_columns(derived_columns)
    )


def dim_locations(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the location dimension for BI tools from the latest uploaded record per location."""
    locations = get_valid_records(read_source(spark, data_dir, CSV_LINES), "locations")
    table = (warehouse or Warehouse.scratch(spark)).table(
        "dds", "dim_locations", LOCATIONS_LAYOUT
    )
    return table.replace(build_location_dimension(locations)).read()


def dim_devices(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Rebuild the device dimension for BI tools from the latest uploaded record per device."""
    csv_lines = read_source(spark, data_dir, CSV_LINES)
    dimension = build_device_dimension(
        get_valid_records(csv_lines, "devices"),
        get_valid_records(csv_lines, "device_types"),
        as_of,
    )
    table = (warehouse or Warehouse.scratch(spark)).table(
        "dds", "dim_devices", DEVICES_LAYOUT
    )
    return table.replace(dimension).read()
