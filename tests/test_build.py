"""Tests for what the scheduled build and the deduplication run write, skip and audit."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

import pytest
from pyspark.sql.functions import expr

from tests import synthetic
from tests.awkward_data import generate_edge_case_sources
from tests.support import (
    assert_matches_sql,
    query_duckdb,
    make_source_df,
    rows_of,
    stopping_before_publication,
    collect_column,
    write_sources,
)
from wattshed.defaults import AS_OF
from wattshed.expected import expected_sql
from wattshed.incremental.strategies import delete_and_insert
from wattshed.plans import cdm, feeds, ods, star
from wattshed.plans.build import BuildError, run_models, select_models, warehouse_build
from wattshed.plans.deduplication import deduplication_run
from wattshed.plans.detail import Detail, StoredDetail
from wattshed.plans.models import Model, Project, get_standard_models
from wattshed.plans.raw import stamp
from wattshed.quality.discovery import CATALOGUE
from wattshed.reports.business import monthly_rollup
from wattshed.sources.tables import DEVICES, RIVER_FLOW
from wattshed.storage import Warehouse


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory) -> tuple[Warehouse, str]:
    """Build a warehouse from edge-case sources and return it with the source directory."""
    data_dir = write_sources(
        tmp_path_factory.mktemp("sources"), **generate_edge_case_sources(seed=1)
    )
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("built")))
    warehouse_build(spark, data_dir, warehouse=warehouse)
    return warehouse, data_dir


@pytest.mark.parametrize(
    "name", [name for name in get_standard_models(AS_OF) if not name.startswith("raw_")]
)
def test_built_model_matches_reference_sql(built, name):
    warehouse, data_dir = built
    read = (
        warehouse.view
        if name.endswith("_view")
        else lambda *entry: warehouse.table(*entry).read()
    )
    assert_matches_sql(read(name[:3], name), data_dir, name)


@pytest.mark.parametrize(
    ("mart", "statement"),
    [
        (star.hourly_fact, "fact_energy_consumption"),
        (star.regional_daily_mart, "daily_energy_summary"),
        (monthly_rollup, "consumption_rollup"),
    ],
)
def test_marts_can_be_computed_from_stored_detail(built, mart, statement):
    warehouse, data_dir = built
    assert_matches_sql(
        mart(StoredDetail(warehouse.find("dds.dds_energy_consumption").read())),
        data_dir,
        statement,
    )


def test_build_records_model_runs_and_quality_results(built):
    warehouse, _ = built
    runs_df = (
        warehouse.find("audit.model_runs")
        .read()
        .where("status = 'success' AND duration_seconds > 0")
    )
    assert collect_column(runs_df, "model") == sorted(get_standard_models(AS_OF))
    assert not warehouse.find("dq_checks.dq_test_summary").read().isEmpty()
    assert set(
        collect_column(warehouse.find("dq_checks.model_test_results").read(), "status")
    ) == {"PASS", "WARN"}


def test_marts_exclude_readings_from_unregistered_devices(spark):
    detail = Detail(
        ods.valid_readings(
            stamp(
                synthetic.readings(spark, 1000, device_count=10, location_count=5),
                AS_OF,
            )
        ),
        ods.valid_devices(synthetic.devices(spark, 5, location_count=5), AS_OF),
        ods.valid_locations(synthetic.locations(spark, 5)),
    )
    assert (detail.readings.count(), detail.rows().count()) == (1000, 500)
    performance_df = cdm.build_device_performance(detail)
    assert rows_of(
        performance_df, "device_id", "location_id", "total_measurements"
    ) == [(n, n, 100) for n in range(1, 6)]
    ratings = rows_of(
        performance_df, "consumption_stability_rating", "voltage_stability_rating"
    )
    assert set(ratings) == {("excellent", "excellent")}


def test_maintenance_status_depends_on_as_of(spark):
    device_df = make_source_df(
        spark, DEVICES, {"last_maintenance_date": date(2025, 1, 1)}
    )
    statuses = [
        ods.valid_devices(device_df, as_of).first().maintenance_status
        for as_of in (datetime(2025, 7, 1), datetime(2025, 7, 2), datetime(2026, 1, 2))
    ]
    assert statuses == ["maintenance_ok", "maintenance_due_soon", "maintenance_overdue"]


def test_models_are_selected_by_name_layer_or_tag():
    def get_selected_names(*selectors):
        return {
            model.name for model in select_models(get_standard_models(AS_OF), selectors)
        }

    assert get_selected_names("cdm", "ods_devices") == {
        "cdm_energy_consumption_daily",
        "cdm_device_performance",
        "ods_devices",
    }
    assert get_selected_names("clean") == {
        "dds_river_flow_clean",
        "dds_market_data_clean",
    }
    with pytest.raises(ValueError, match="cleen"):
        get_selected_names("cleen")


def test_model_failure_skips_only_downstream_models_and_rerun_recovers(
    spark, warehouse, small_data
):
    selectors = ["raw_devices", "ods_devices", "raw_locations", "ods_locations"]
    with stopping_before_publication("raw.raw_devices"):
        warehouse_build(spark, small_data, warehouse=warehouse, select=selectors)
    assert dict(
        rows_of(warehouse.find("audit.model_runs").read(), "model", "status")
    ) == {
        "raw_devices": "error",
        "ods_devices": "skipped",
        "raw_locations": "success",
        "ods_locations": "success",
    }
    assert not warehouse.find("raw.raw_devices").exists()

    warehouse_build(spark, small_data, warehouse=warehouse, select=selectors)
    assert_matches_sql(
        warehouse.find("ods.ods_devices").read(), small_data, "ods_devices"
    )
    assert_matches_sql(
        warehouse.find("ods.ods_locations").read(), small_data, "ods_locations"
    )


def test_build_fails_on_source_schema_mismatch(spark, warehouse, tmp_path):
    make_source_df(spark, RIVER_FLOW, {}).drop("ges_name").write.parquet(
        f"{tmp_path}/river_flow.parquet"
    )
    with pytest.raises(BuildError, match="ges_name should be string but is missing"):
        warehouse_build(
            spark, str(tmp_path), warehouse=warehouse, select=["river_flow"]
        )
    assert list(map(str, warehouse.tables())) == ["audit.model_runs"]


def test_materialization_controls_how_rows_persist_across_runs(spark, warehouse):
    def identity(df):
        return df

    upsert = partial(delete_and_insert, keys=["id"])
    models = [
        Model(
            "doubled",
            ("numbers",),
            lambda df: df.selectExpr("2 * id AS id"),
            materialization="ephemeral",
        ),
        Model("replaced", ("doubled",), identity),
        Model("appended", ("doubled",), identity, materialization="incremental"),
        Model(
            "upserted",
            ("doubled",),
            identity,
            "dds",
            materialization="incremental",
            strategy=upsert,
        ),
        Model(
            "largest",
            ("replaced",),
            "SELECT max(id) AS id FROM {replaced}",
            materialization="view",
        ),
    ]
    for source_df in (spark.range(0, 2), spark.range(1, 3)):
        project = Project(
            warehouse,
            {model.name: model for model in models},
            {"numbers": source_df}.get,
        )
        assert {result.status for result in run_models(project, models)} == {"success"}

    assert {
        f"{layer}.{name}": collect_column(project.read(name), "id")
        for layer, name in warehouse.entries()
    } == {
        "marts.replaced": [2, 4],
        "intermediate.appended": [0, 2, 2, 4],
        "dds.upserted": [0, 2, 4],
        "staging.largest": [4],
    }


def test_deduplication_is_idempotent_and_audits_each_run(spark, warehouse, small_data):
    first_report, second_report = (
        rows_of(deduplication_run(spark, small_data, warehouse=warehouse))
        for _ in range(2)
    )
    assert first_report == second_report
    assert warehouse.find("audit.deduplication_runs").read().count() == 4
    assert warehouse.document(CATALOGUE).load().keys() == {"river_flow", "market_data"}
    for view in ("dds_river_flow_view", "dds_market_data_view"):
        ordered_rows = [tuple(row) for row in warehouse.view("dds", view).collect()]
        assert ordered_rows == query_duckdb(small_data, expected_sql(view)).fetchall()


def test_river_summary_casts_string_measures_and_ignores_invalid_values(
    spark, tmp_path
):
    records = [
        {"timestamp": datetime(2025, 1, day, hour)}
        for day, hour in ((1, 0), (2, 0), (2, 1))
    ]
    level_as_string = expr("IF(hour(timestamp) = 0, '101.5', 'n/a')")
    make_source_df(spark, RIVER_FLOW, *records).withColumn(
        "water_level_m", level_as_string
    ).write.parquet(f"{tmp_path}/river_flow.parquet")
    summary_df = feeds.river_flow_daily_summary(
        spark, str(tmp_path), start_date=date(2025, 1, 2)
    )
    assert rows_of(summary_df, "date", "record_count", "avg_water_level") == [
        (date(2025, 1, 2), 2, 101.5)
    ]
