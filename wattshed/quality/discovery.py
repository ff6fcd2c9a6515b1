"""Source catalogue of each source's columns and types, with tests derived from the column names.

The catalogue is a JSON document in the warehouse and can be edited manually. Discovery is append-only.
"""

from __future__ import annotations

from collections.abc import Sequence
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StructField

from wattshed.quality.assertions import AssertionRun, parse_assertion
from wattshed.session import map_concurrently, create_literal_df
from wattshed.sources.tables import (
    DEVICES,
    LANDING_LAYERS,
    LOCATIONS,
    WEATHER,
    get_landing_layer,
    read_as_stored,
    read_available_tables,
    list_sources,
    list_warehouse_tables,
)
from wattshed.storage import Warehouse

CATALOGUE = "source_catalogue"

# Primary key of each source. Other ID columns are foreign keys and may contain duplicates.
DECLARED_KEYS = {DEVICES: "device_id", LOCATIONS: "location_id", WEATHER: "weather_id"}

# Numeric columns whose names contain one of these words should be non-negative.
NON_NEGATIVE_WORDS = ("amount", "price", "value")


def derive_tests(table: str, field: StructField) -> list[dict]:
    """Return the default tests for a newly discovered column."""
    tests: list[dict] = [{"test": "not_null"}]
    if DECLARED_KEYS.get(table) == field.name:
        tests.append({"test": "unique"})
    is_quantity = any(word in field.name.lower() for word in NON_NEGATIVE_WORDS)
    if is_quantity and isinstance(field.dataType, NumericType):
        tests.append({"test": "accepted_range", "minimum": 0})
    return tests


def describe_columns(table: str, df: DataFrame) -> dict[str, dict]:
    """Build a catalogue entry for each column of a table."""
    return {
        field.name: {
            "position": position,
            "type": field.dataType.simpleString(),
            "tests": derive_tests(table, field),
        }
        for position, field in enumerate(df.schema, 1)
    }


def discover_tables(
    spark: SparkSession, data_dir: str, patterns: Sequence[str]
) -> dict[str, DataFrame]:
    """Read the tables in ``data_dir`` whose names match any of the glob ``patterns``, using their stored schemas.

    In a warehouse, tables and views other than landed sources are named 'layer.name'.
    """
    warehouse = Warehouse(spark, data_dir)
    sources = list_sources(spark, data_dir)
    landing_tables = {f"{get_landing_layer(name)}.{name}" for name in sources}

    def filter_names(names: list[str]) -> list[str]:
        return [
            name
            for name in names
            if name not in landing_tables
            and any(fnmatchcase(name, glob) for glob in patterns)
        ]

    source_tables = map_concurrently(
        spark,
        lambda name: (name, read_as_stored(spark, data_dir, name)),
        filter_names(sources),
    )
    return dict(source_tables) | read_available_tables(
        warehouse, data_dir, filter_names(list_warehouse_tables(warehouse))
    )


def refresh_catalogue(
    warehouse: Warehouse, data_dir: str, patterns: Sequence[str]
) -> dict[str, DataFrame]:
    """Add new tables and columns to the catalogue, save it if it changed, and return the discovered tables."""
    document = warehouse.document(CATALOGUE)
    version = document.version()
    existing = document.load(version) or {}
    tables = discover_tables(warehouse.spark, data_dir, patterns)
    catalogue = existing | {
        table: describe_columns(table, df) | existing.get(table, {})
        for table, df in tables.items()
    }
    if catalogue != existing:
        document.save(catalogue, after=version)
    return tables


def source_discovery_tests(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    patterns: Sequence[str] = tuple(LANDING_LAYERS),
) -> DataFrame:
    """Catalogue and test the sources matching ``patterns``, so that new columns are always covered."""
    warehouse = warehouse or Warehouse.scratch(spark)
    tables = refresh_catalogue(warehouse, data_dir, patterns)
    catalogue = warehouse.document(CATALOGUE).load() or {}
    columns = [
        (table, name, entry)
        for table in tables
        for name, entry in catalogue[table].items()
    ]
    tests = [
        parse_assertion(table, name, test)
        for table, name, entry in columns
        for test in entry["tests"]
    ]
    positions_df = create_literal_df(
        spark,
        [(table, name, entry["position"]) for table, name, entry in columns],
        "model string, column_name string, column_no int",
    )
    run = AssertionRun(spark, tables, tests)
    return (
        run.results(run.failures())
        .join(positions_df, ["model", "column_name"])
        .selectExpr(
            "model AS table_name",
            "column_name",
            "test",
            "column_no",
            "failures",
            "status",
        )
    )
