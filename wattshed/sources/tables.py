"""The source tables and their declared schemas.

Each source is a Parquet file or directory at ``<data_dir>/<name>.parquet``. ``data_dir`` may also be a warehouse
root, in which case its landing tables serve as the sources, including all streaming updates and corrections.

Timestamps are timezone-naive UTC. All columns are nullable and rows may be duplicated; downstream layers clean them.
"""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattshed.session import map_concurrently
from wattshed.storage import Table, Warehouse
from wattshed.storage.table import MissingTableError

READINGS = "energy_consumption_raw"
DEVICES = "devices_raw"
LOCATIONS = "locations_raw"
WEATHER = "raw_weather"
RIVER_FLOW = "river_flow"
MARKET_DATA = "market_data"
MESSAGES = "topic_messages"
PRICE_RESPONSES = "price_api_responses"
CSV_LINES = "csv_file_lines"
DEVICE_UPDATES = "device_updates"
QUALITY_LOG = "dq_test_summary"
JOB_RUNS = "job_runs"

# The warehouse's data layers, excluding those for run logs, quality checks and rejected rows.
LAYERS = ("raw", "ods", "dds", "cdm")

# Landing layer of each measurement and master data source.
LANDING_LAYERS = {
    READINGS: "raw",
    DEVICES: "raw",
    LOCATIONS: "raw",
    RIVER_FLOW: "raw",
    MARKET_DATA: "ods",
    WEATHER: "raw",
}

# Device catalogue schema, shared by its CSV uploads and its change feed.
CATALOGUE_COLUMNS = """
    device_id bigint, device_name string, device_type_id bigint, location_id bigint,
    installation_date date, power_rating_max bigint, voltage_standard bigint, manufacturer string,
    model string, serial_number string, status string, last_maintenance_date date,
    next_maintenance_date date, created_at timestamp_ntz, updated_at timestamp_ntz"""

SCHEMAS = {
    READINGS: """
        device_id bigint, location_id bigint, timestamp timestamp_ntz, energy_kwh double, voltage double,
        current_amp double, power_factor double, temperature double, humidity double, raw_data string,
        received_at timestamp_ntz""",
    DEVICES: """
        device_id bigint, device_name string, device_type string, location_id bigint, manufacturer string,
        model string, installation_date date, last_maintenance_date date, status string, raw_data string""",
    LOCATIONS: """
        location_id bigint, location_name string, region string, city string, address string,
        latitude double, longitude double, timezone string, country string, raw_data string""",
    WEATHER: """
        weather_id string, location_id bigint, timestamp timestamp_ntz, temperature_c double,
        humidity_percent double, wind_speed_mps double, precipitation_mm double, received_at timestamp_ntz""",
    RIVER_FLOW: """
        timestamp timestamp_ntz, river_name string, ges_name string, water_level_m double,
        flow_rate_m3_s double, power_output_mw double, received_at timestamp_ntz""",
    MARKET_DATA: """
        timestamp timestamp_ntz, trading_zone string, price_eur_mwh double, volume_mwh double,
        received_at timestamp_ntz""",
    MESSAGES: """
        topic string, partition_no bigint, message_offset bigint, received_at timestamp_ntz,
        payload string""",
    PRICE_RESPONSES: """
        response_id bigint, area string, endpoint string, request_date string, fetched_at timestamp_ntz,
        body string""",
    CSV_LINES: "file_name string, line_no bigint, line string",
    DEVICE_UPDATES: f"{CATALOGUE_COLUMNS}, received_at timestamp_ntz",
    QUALITY_LOG: """
        test_name string, test_date date, test_time timestamp_ntz, table_name string, column_name string,
        test_type string, expected_value string, actual_value string, result string, severity string,
        error_message string""",
    JOB_RUNS: """
        run_id bigint, dag_id string, run_type string, state string, queued_at timestamp_ntz,
        start_date timestamp_ntz, end_date timestamp_ntz""",
}


def get_source_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def get_landing_layer(name: str) -> str:
    """Return the warehouse layer that stores the given source."""
    return {**LANDING_LAYERS, QUALITY_LOG: "dq_checks"}.get(name, "raw")


def list_sources(spark: SparkSession, data_dir: str) -> list[str]:
    """List the sources in ``data_dir``, including those without a declared schema."""
    source = Warehouse(spark, data_dir)
    names = [
        name.removesuffix(".parquet")
        for name in source.files.names(source.root)
        if name.endswith(".parquet")
    ]
    return names or [
        table.name
        for table in source.tables()
        if table.layer == get_landing_layer(table.name)
    ]


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema, which avoids schema inference from the file footers."""
    if landing_table := find_landing_table(spark, data_dir, name):
        return landing_table.read().to(StructType.fromDDL(SCHEMAS[name]))
    return spark.read.schema(SCHEMAS[name]).parquet(get_source_path(data_dir, name))


def read_sources(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read several source tables into a dict keyed by name."""
    return {name: read_source(spark, data_dir, name) for name in dict.fromkeys(names)}


def read_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its stored schema instead of the declared one."""
    landing_table = find_landing_table(spark, data_dir, name)
    return (
        landing_table.read()
        if landing_table
        else spark.read.parquet(get_source_path(data_dir, name))
    )


def list_warehouse_tables(warehouse: Warehouse) -> list[str]:
    """List the tables and views found in the four :data:`LAYERS`, as 'layer.name'."""
    entries = [
        *((table.layer, table.name) for table in warehouse.tables()),
        *warehouse.views(),
    ]
    return sorted(f"{layer}.{name}" for layer, name in entries if layer in LAYERS)


def read_available_tables(
    warehouse: Warehouse, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read the tables in ``names``, skipping any that are missing or unreadable.

    'layer.name' is a table or view in ``warehouse``, falling back to ``data_dir``. An unqualified name is a source
    in ``data_dir``.
    """
    spark = warehouse.spark

    def try_read(name: str) -> DataFrame | None:
        layer, separator, table_name = name.partition(".")
        for candidate_warehouse in (warehouse, Warehouse(spark, data_dir)):
            with suppress(AnalysisException, MissingTableError, ValueError):
                if separator:
                    return candidate_warehouse.read(layer, table_name)
                return (read_source if name in SCHEMAS else read_as_stored)(
                    spark, data_dir, name
                )
        return None

    names = list(dict.fromkeys(names))
    return {
        name: df
        for name, df in zip(names, map_concurrently(spark, try_read, names))
        if df is not None
    }


def find_schema_mismatches(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Return a message for each declared column that is missing or has a different type in the stored source."""
    actual_types = dict(read_as_stored(spark, data_dir, name).dtypes)
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(SCHEMAS[name])
    }
    return [
        f"{column} should be {type_name} but is {actual_types.get(column, 'missing')}"
        for column, type_name in expected_types.items()
        if actual_types.get(column) != type_name
    ]


def find_landing_table(spark: SparkSession, data_dir: str, name: str) -> Table | None:
    """Return the source's landing table if ``data_dir`` is a warehouse that contains it, otherwise None."""
    source = Warehouse(spark, data_dir)
    if source.files.exists(get_source_path(data_dir, name)):
        return None
    table = source.table(get_landing_layer(name), name)
    return table if table.exists() else None
