"""Warehouse catalogue of the tables and views in all four layers, with their columns, types and tests.

Like the source catalogue, it can be edited manually and discovery is append-only, so a stale entry stays
visible as a test that cannot run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattshed.functions.sql import case_when_sql, aliased_columns
from wattshed.quality.assertions import AssertionRun, parse_assertion
from wattshed.session import create_literal_df
from wattshed.sources.tables import read_available_tables, list_warehouse_tables
from wattshed.storage import Warehouse

CATALOGUE = "warehouse_catalogue"
NEW_COLUMN_TESTS = [{"test": "not_null"}]

_ENTRY_SCHEMA = (
    "model string, column_name string, data_type string, is_view boolean, added_run int"
)
_RESULT_AGGREGATES = {
    "null_rows": "max(IF(test = 'not_null' AND status <> 'ERROR', failures, NULL))",
    "status": case_when_sql(
        {status: f"bool_or(status = '{status}')" for status in ("ERROR", "WARN")},
        "PASS",
    ),
}


def discover_layers(warehouse: Warehouse) -> dict:
    """Add new tables, views and columns to the catalogue, save it if it changed, and return it.

    ``added_run`` is a sequence number that only advances when a discovery run finds new columns.
    """
    document = warehouse.document(CATALOGUE)
    version = document.version()
    existing = document.load(version) or {}
    run_no = 1 + max(
        (
            column["added_run"]
            for entry in existing.values()
            for column in entry["columns"].values()
        ),
        default=0,
    )
    view_names = {".".join(entry) for entry in warehouse.views()}

    catalogue = dict(existing)
    for name, df in read_available_tables(
        warehouse, warehouse.root, list_warehouse_tables(warehouse)
    ).items():
        entry = existing.get(name, {"is_view": name in view_names, "columns": {}})
        discovered_columns = {
            column: {"type": data_type, "tests": NEW_COLUMN_TESTS, "added_run": run_no}
            for column, data_type in df.dtypes
        }
        catalogue[name] = {
            **entry,
            "columns": {**discovered_columns, **entry["columns"]},
        }
    if catalogue != existing:
        document.save(catalogue, after=version)
    return catalogue


def sync_catalogue(warehouse: Warehouse) -> DataFrame:
    """Catalogue all stored tables and views, test every entry, and return each column's most severe status."""
    catalogue = discover_layers(warehouse)
    columns = [
        (name, entry, *column)
        for name, entry in catalogue.items()
        for column in entry["columns"].items()
    ]
    tests = [
        parse_assertion(name, column, test)
        for name, _, column, metadata in columns
        for test in metadata["tests"]
    ]
    entries = [
        (name, column, metadata["type"], entry["is_view"], metadata["added_run"])
        for name, entry, column, metadata in columns
    ]

    run = AssertionRun(
        warehouse.spark,
        read_available_tables(warehouse, warehouse.root, catalogue),
        tests,
    )
    results_df = (
        run.results(run.failures())
        .groupBy("model", "column_name")
        .agg(*aliased_columns(_RESULT_AGGREGATES))
    )
    return (
        create_literal_df(warehouse.spark, entries, _ENTRY_SCHEMA)
        .join(results_df, ["model", "column_name"], "left")
        .selectExpr(
            "substring_index(model, '.', 1) AS layer",
            "substring_index(model, '.', -1) AS table_name",
            "* EXCEPT (model)",
        )
    )
