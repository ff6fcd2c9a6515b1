"""Operational (ODS) layer: rows that pass their table's validation rules, with row-level derived columns."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    create_map,
    datediff,
    expr,
    lit,
    try_element_at,
)

from wattshed.defaults import AS_OF
from wattshed.functions.sql import all_of, case_when, literal, is_in, all_not_null
from wattshed.plans.raw import DEVICES_LAYOUT, LOCATIONS_LAYOUT, READINGS_LAYOUT, stamp
from wattshed.sources.tables import DEVICES, LOCATIONS, READINGS, read_source
from wattshed.storage import Warehouse

# Validation rules for readings, keyed by the column they check. A null value fails its rule.
READING_RULES = {
    "device_id": "device_id IS NOT NULL",
    "location_id": "location_id IS NOT NULL",
    "timestamp": "timestamp IS NOT NULL",
    "energy_kwh": "energy_kwh > 0",
    "voltage": "voltage BETWEEN 180 AND 250",
    "current_amp": "current_amp > 0",
    "power_factor": "power_factor BETWEEN 0.5 AND 1",
    "temperature": "temperature BETWEEN -50 AND 100",
    "humidity": "humidity BETWEEN 0 AND 100",
}
IS_VALID_READING = all_of(READING_RULES.values())
IS_INVALID_READING = f"({IS_VALID_READING}) IS NOT TRUE"

# Accepted values and mappings for the device and location dimensions.
DEVICE_STATUSES = ("active", "inactive", "maintenance", "error")
DEVICE_CATEGORIES = {
    "energy_generation": ("electricity_meter", "solar_panel", "wind_turbine"),
    "energy_storage": ("battery",),
}
LOCATION_TYPES = {"domestic": "country = 'Russia'"}
MAIN_REGIONS = ("North", "South", "East", "West", "Central")
UTC_OFFSET_HOURS = {"Europe/Moscow": 3, "Europe/Kaliningrad": 2, "Asia/Vladivostok": 10}


def valid_readings(readings: DataFrame) -> DataFrame:
    """Filter to valid readings and add calculated power, temperature status and humidity status."""
    return readings.where(IS_VALID_READING).withColumns(
        {
            "calculated_power_w": expr(
                "energy_kwh * voltage * current_amp * power_factor"
            ),
            "temperature_status": case_when(
                {"high_temp": "temperature > 80", "low_temp": "temperature < 0"},
                "normal_temp",
            ),
            "humidity_status": case_when(
                {"high_humidity": "humidity > 80", "low_humidity": "humidity < 20"},
                "normal_humidity",
            ),
        }
    )


def rejected_readings(readings: DataFrame) -> DataFrame:
    """Return the readings that :func:`valid_readings` filters out, with the names and count of failed rules."""
    failed_rules_sql = ", ".join(
        f"IF({rule}, NULL, {literal(name)})" for name, rule in READING_RULES.items()
    )
    failed_count_sql = " + ".join(
        f"IF({rule}, 0, 1)" for rule in READING_RULES.values()
    )
    return readings.where(IS_INVALID_READING).selectExpr(
        "*",
        f"concat_ws(',', {failed_rules_sql}) AS failed_rules",
        f"{failed_count_sql} AS failed_count",
    )


def valid_devices(devices: DataFrame, as_of: datetime) -> DataFrame:
    """Filter to devices with all required fields and a known status; add category, maintenance status and age."""
    has_required_fields = all_not_null(
        "device_id",
        "device_name",
        "device_type",
        "location_id",
        "manufacturer",
        "model",
        "installation_date",
    )
    category_conditions = {
        name: is_in("device_type", types) for name, types in DEVICE_CATEGORIES.items()
    }
    maintenance_conditions = {
        "maintenance_overdue": f"last_maintenance_date < {literal(as_of)} - INTERVAL 1 YEAR",
        "maintenance_due_soon": f"last_maintenance_date < {literal(as_of)} - INTERVAL 6 MONTHS",
    }
    return devices.where(
        all_of([has_required_fields, is_in("status", DEVICE_STATUSES)])
    ).withColumns(
        {
            "device_category": case_when(category_conditions, "other"),
            "maintenance_status": case_when(maintenance_conditions, "maintenance_ok"),
            "days_since_installation": datediff(lit(as_of.date()), "installation_date"),
        }
    )


def valid_locations(locations: DataFrame) -> DataFrame:
    """Filter to locations with all required fields and valid coordinates; add type, region category and UTC offset."""
    has_required_fields = all_not_null(
        "location_id", "location_name", "region", "city", "timezone", "country"
    )
    has_valid_coordinates = (
        "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
    )
    utc_offset_map = create_map(
        *(lit(item) for pair in UTC_OFFSET_HOURS.items() for item in pair)
    )
    return locations.where(
        all_of([has_required_fields, has_valid_coordinates])
    ).withColumns(
        {
            "location_type": case_when(LOCATION_TYPES, "international"),
            "region_category": case_when(
                {"main_region": is_in("region", MAIN_REGIONS)}, "other_region"
            ),
            "timezone_offset_hours": coalesce(
                try_element_at(utc_offset_map, "timezone"), lit(0)
            ),
        }
    )


def load_valid_readings(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Load valid readings directly from the source, without writing any tables."""
    return valid_readings(stamp(read_source(spark, data_dir, READINGS), as_of))


def load_valid_devices(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Load valid devices directly from the source, without writing any tables."""
    return valid_devices(stamp(read_source(spark, data_dir, DEVICES), as_of), as_of)


def load_valid_locations(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Load valid locations directly from the source, without writing any tables."""
    return valid_locations(stamp(read_source(spark, data_dir, LOCATIONS), as_of))


def ods_energy_consumption(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Rebuild the table of meter readings that pass validation.

    All marts are derived from these rows; invalid readings go to ``ods_rejected_readings``.
    """
    table = (warehouse or Warehouse.scratch(spark)).table(
        "ods", "ods_energy_consumption", READINGS_LAYOUT
    )
    return table.replace(load_valid_readings(spark, data_dir, as_of)).read()


def ods_devices(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Rebuild the table of valid device records, with category and maintenance status."""
    table = (warehouse or Warehouse.scratch(spark)).table(
        "ods", "ods_devices", DEVICES_LAYOUT
    )
    return table.replace(load_valid_devices(spark, data_dir, as_of)).read()


def ods_locations(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Rebuild the table of valid location records, with location type, region category and UTC offset."""
    table = (warehouse or Warehouse.scratch(spark)).table(
        "ods", "ods_locations", LOCATIONS_LAYOUT
    )
    return table.replace(load_valid_locations(spark, data_dir, as_of)).read()
