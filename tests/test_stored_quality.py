"""Tests for data quality checks, scoring and discovery on stored warehouse tables and views."""

from __future__ import annotations

import pytest

from tests.support import make_source_df, rows_of, collect_column, write_sources
from wattshed.maintenance.migration import AddColumn, DropColumn, migrate
from wattshed.plans.feeds import dds_river_flow_clean
from wattshed.quality.audit import MODEL_KEYS, audit
from wattshed.quality.catalogue import CATALOGUE, sync_catalogue
from wattshed.quality.discovery import discover_tables
from wattshed.quality.suite import dq_suite_run, dq_table_scores
from wattshed.sources.history import store_history
from wattshed.sources.tables import RIVER_FLOW, WEATHER

SUITE = """
river_flow = [{ type = "completeness", columns = ["ges_name", "ges_nmae"] }]
"dds.dds_river_flow_view" = [{ type = "uniqueness", columns = ["ges_name", "plant"] }]
dds.dds_river_flow_clean = [
    { type = "business_rule", columns = ["power_output_mw"], rule = "{column} > 0" },
    { type = "business_rule", columns = ["water_level_m"], rule = "{column} >>> (" },
]
cdm.absent = [{ type = "completeness", columns = ["id"] }]
"""


@pytest.fixture
def data_dir(spark, warehouse, tmp_path) -> str:
    """Write sources for two plants, one of them idle, and build the clean river table and its view."""
    source_dir = write_sources(
        tmp_path / "sources",
        river_flow=[{}, {}, {"ges_name": "Idle", "power_output_mw": 0.0}],
    )
    dds_river_flow_clean(spark, source_dir, warehouse=warehouse)
    return source_dir


def test_suite_accepts_any_table_and_isolates_check_errors(
    spark, warehouse, data_dir, tmp_path
):
    (tmp_path / "suite.toml").write_text(SUITE)
    results = dq_suite_run(
        spark, data_dir, warehouse=warehouse, configuration=str(tmp_path / "suite.toml")
    )
    assert rows_of(results, "table_name", "column_name", "total_rows", "result") == [
        ("cdm.absent", "id", 0, "ERROR"),
        ("dds.dds_river_flow_clean", "power_output_mw", 2, "FAIL"),
        ("dds.dds_river_flow_clean", "water_level_m", 0, "ERROR"),
        ("dds.dds_river_flow_view", "ges_name", 2, "PASS"),
        ("dds.dds_river_flow_view", "plant", 0, "ERROR"),
        ("river_flow", "ges_name", 3, "PASS"),
        ("river_flow", "ges_nmae", 0, "ERROR"),
    ]
    assert collect_column(
        dq_table_scores(spark, warehouse.root, stored=True), "dq_score"
    ) == [0, 0, 0.5, 0.5]


def test_audit_alerts_on_models_below_minimum_score_without_modifying_them(
    warehouse, data_dir
):
    clean_table = warehouse.find("dds.dds_river_flow_clean")
    version = clean_table.version()
    scores = audit(warehouse)
    assert rows_of(scores.where("meets_minimum")) == [
        (clean_table.name, "dds", 2, 13, 12, 1, 1.0, 0.5, 1.0, 0.8, 0.8, True)
    ]
    assert (
        warehouse.find("dq_checks.model_alerts").read().count() == len(MODEL_KEYS) - 1
    )
    result_counts = (
        warehouse.find("dq_checks.dq_test_summary").read().groupBy("result").count()
    )
    assert dict(rows_of(result_counts)) == {
        "PASS": 12,
        "FAIL": 1,
        "ERROR": len(MODEL_KEYS) - 1,
    }
    assert clean_table.version() == version


def test_discovery_finds_tables_in_every_layer(spark, warehouse, data_dir):
    store_history(warehouse, data_dir, RIVER_FLOW)
    warehouse.table("dds", "sensor_readings").replace(
        make_source_df(spark, WEATHER, {})
    )
    tables = discover_tables(spark, warehouse.root, ["*"])
    assert tables.keys() == {
        "river_flow",
        "dds.dds_river_flow_clean",
        "dds.dds_river_flow_view",
        "dds.sensor_readings",
    }


def test_catalogue_sync_adds_new_columns_and_flags_dropped_columns(spark, warehouse):
    table = warehouse.table("ods", "tariffs").replace(
        spark.sql("SELECT 1 AS id, -2.0D AS price, 'x' AS note")
    )
    sync_catalogue(warehouse)
    migrate(warehouse, table, [DropColumn("note"), AddColumn("valid_to", "date")])
    for _ in range(2):
        assert rows_of(
            sync_catalogue(warehouse),
            "column_name",
            "data_type",
            "added_run",
            "null_rows",
            "status",
        ) == [
            ("id", "int", 1, 0, "PASS"),
            ("note", "string", 1, None, "ERROR"),
            ("price", "double", 1, 0, "PASS"),
            ("valid_to", "date", 2, 1, "WARN"),
        ]
        assert warehouse.document(CATALOGUE).version() == 2
