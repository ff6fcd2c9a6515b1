"""Tests for data quality checks, assertions, gates and discovery: null handling, options and persisted results."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.support import rows_of, write_sources
from wattshed.quality import assertions, checks
from wattshed.quality.dashboards import dq_table_statistics
from wattshed.quality.discovery import CATALOGUE, source_discovery_tests
from wattshed.quality.gates import QualityError, dq_publish_gate, row_quality_score
from wattshed.quality.log import get_quality_log
from wattshed.quality.model_tests import warehouse_test_run
from wattshed.quality.suite import (
    build_alerts,
    dq_suite_run,
    compute_table_scores,
    compute_weighted_scores,
)
from wattshed.session import create_literal_df
from wattshed.sources.tables import QUALITY_LOG, read_source


@pytest.fixture
def tables(spark):
    rows = [
        (1, 5.0, "2024-02-29"),
        (1, 11.0, "2023-02-29"),
        (2, None, None),
        (None, 10.0, " "),
        (9, 0.0, "2025-01-01"),
    ]
    return {
        "meters": create_literal_df(spark, rows, "id int, kwh double, day string"),
        "register": create_literal_df(spark, [(1,), (1,), (2,), (None,)], "meter int"),
    }


def test_null_handling_per_check_type(spark, tables):
    expected = {
        checks.completeness("meters", "kwh", tolerance_pct=20): (4, 1, 0, "PASS"),
        checks.range_check("meters", "kwh", 0, 10, tolerance_pct=20): (3, 2, 0, "FAIL"),
        checks.business_rule("meters", "kwh", "kwh <= 10", tolerance_pct=20): (
            3,
            1,
            1,
            "PASS",
        ),
        checks.consistency("meters", "kwh", "kwh >= 0"): (4, 0, 1, "FAIL"),
        checks.format_check("meters", "day", pattern="[0-9-]+"): (3, 1, 1, "FAIL"),
        checks.date_format("meters", "day"): (2, 2, 1, "FAIL"),
        checks.uniqueness("meters", "id"): (3, 2, 0, "FAIL"),
        checks.no_duplicates("meters", ["id", "kwh"]): (5, 0, 0, "PASS"),
        checks.referential_integrity("meters", "id", "register", "meter"): (
            3,
            1,
            1,
            "FAIL",
        ),
        checks.Check("meters", "id"): (0, 0, 0, "ERROR"),
    }
    results_df = checks.run_checks(spark, tables, list(expected))
    actual = rows_of(
        results_df, "check_type", "valid_rows", "invalid_rows", "unknown_rows", "result"
    )
    assert actual == sorted(
        (check.check_type, *counts) for check, counts in expected.items()
    )


def test_configured_suite_logs_results_before_failing_fast(
    spark, warehouse, small_data, tmp_path
):
    config_path = tmp_path / "suite.toml"
    config_path.write_text("""job_runs = [
            { type = "uniqueness", columns = ["run_id"] },
            { type = "business_rule", columns = ["run_id"], rule = "{column} IS NULL" },
            { type = "telepathy", columns = ["state"] },
        ]""")
    options = {"warehouse": warehouse, "configuration": str(config_path)}
    dq_suite_run(spark, small_data, **options)
    with pytest.raises(QualityError, match="business_rule"):
        dq_suite_run(spark, small_data, fail_fast=True, **options)

    assert (
        get_quality_log(warehouse).read().dtypes
        == read_source(spark, small_data, QUALITY_LOG).dtypes
    )
    dashboard_df = dq_table_statistics(spark, warehouse.root)
    assert rows_of(
        dashboard_df,
        "rank_no",
        "test_type",
        "total_tests",
        "passed_tests",
        "failed_tests",
    ) == [
        (1, "uniqueness", 2, 2, 0),
        (2, "business_rule", 2, 0, 2),
        (3, "unknown", 2, 0, 0),
    ]


def test_scores_ratings_and_alerts_at_threshold_boundaries(spark):
    outcomes = [
        (str(passed), "PASS" if n < passed else "FAIL")
        for passed in (13, 14, 16, 18, 19)
        for n in range(20)
    ]
    scores_df = compute_table_scores(
        create_literal_df(spark, outcomes, "table_name string, result string")
    )
    ratings = {
        0.65: "critical",
        0.7: "poor",
        0.8: "fair",
        0.9: "good",
        0.95: "excellent",
    }
    assert dict(rows_of(scores_df, "dq_score", "quality_rating")) == ratings
    severities = {0.65: "HIGH", 0.7: "MEDIUM", 0.8: "MEDIUM", 0.9: "LOW"}
    assert (
        dict(
            rows_of(
                build_alerts(scores_df, severity_threshold=0.7),
                "dq_score",
                "alert_severity",
            )
        )
        == severities
    )


def test_weights_are_renormalized_when_category_has_no_checks(spark):
    outcomes = [
        ("t", "completeness", "PASS"),
        ("t", "format_check", "FAIL"),
        ("t", "format_check", "PASS"),
    ]
    scores_df = compute_weighted_scores(
        create_literal_df(
            spark, outcomes, "table_name string, check_type string, result string"
        )
    )
    assert rows_of(scores_df) == [("t", 1.0, None, 0.5, 0.833333, True, True, False)]


def test_assertions_store_failing_rows_and_continue_after_errors(warehouse, tables):
    tests = [
        assertions.not_null("meters", "kwh"),
        assertions.not_empty_string("meters", "day"),
        assertions.accepted_range("meters", "kwh", minimum=0),
        assertions.unique("meters", "id"),
        assertions.no_rows_where("meters", "kwh", "kwh > 10"),
        assertions.not_null("meters", "no_such_column"),
        assertions.not_null("no_such_model", "id"),
        assertions.parse_assertion("meters", "id", {"test": "telepathy"}),
    ]
    results = assertions.run_and_store(warehouse, tables, tests)
    assert assertions.count_by_status(results) == {"PASS": 1, "WARN": 4, "ERROR": 3}
    assert dict(
        rows_of(
            warehouse.find("dq_checks.model_test_failures").read(),
            "test",
            "failing_row",
        )
    ) == {
        "not_null": '{"id":2}',
        "not_empty_string": '{"kwh":10.0,"day":" "}',
        "unique": '{"id":1,"copies":2}',
        "no_rows_where": '{"id":1,"kwh":11.0,"day":"2023-02-29"}',
    }


def test_materialized_model_is_tested_without_rebuild(spark, warehouse, tmp_path):
    spec_path = tmp_path / "tests.toml"
    spec_path.write_text('raw_devices = [{ test = "unique", columns = ["device_id"] }]')
    warehouse.table("raw", "raw_devices").replace(
        create_literal_df(spark, [(1,), (1,)], "device_id bigint")
    )
    data_dir = write_sources(tmp_path / "data")
    results_df = warehouse_test_run(
        spark, data_dir, warehouse=warehouse, specification=str(spec_path)
    )
    assert rows_of(results_df) == [("raw_devices", "device_id", "unique", 1, "WARN")]


@pytest.fixture
def two_months(tmp_path) -> str:
    """Write source data with 5% invalid readings in January and 10% in February."""
    readings = [
        {"timestamp": datetime(2025, month, 1), "voltage": 0.0 if n < month else 220.0}
        for month in (1, 2)
        for n in range(20)
    ]
    return write_sources(tmp_path / "data", energy_consumption_raw=readings)


@pytest.mark.parametrize(
    ("environment", "published"),
    [("prod", {202501: 19}), ("other", {202501: 19, 202502: 18})],
)
def test_quality_gate_publishes_only_valid_rows_from_passing_months(
    spark, warehouse, two_months, environment, published
):
    dq_publish_gate(spark, two_months, warehouse=warehouse, environment=environment)
    assert (
        dict(
            rows_of(
                warehouse.read("ods", "published_readings").groupBy("month").count()
            )
        )
        == published
    )


def test_fail_fast_writes_nothing(spark, warehouse, two_months):
    with pytest.raises(QualityError, match="202502"):
        dq_publish_gate(spark, two_months, warehouse=warehouse, fail_fast=True)
    assert warehouse.entries() == []


def test_row_quality_score_rejects_unknown_layer(spark, two_months):
    with pytest.raises(ValueError, match="attic"):
        row_quality_score(spark, two_months, layer="attic")


def test_discovery_adds_new_columns_and_preserves_manual_edits(
    spark, warehouse, tmp_path
):
    def run_discovery(subdir: str, schema: str, row: tuple) -> list[tuple]:
        create_literal_df(spark, [row], schema).write.parquet(
            f"{tmp_path}/{subdir}/tariffs.parquet"
        )
        results_df = source_discovery_tests(
            spark, f"{tmp_path}/{subdir}", warehouse=warehouse, patterns=["tar*"]
        )
        return rows_of(results_df, "column_name", "test", "status")

    catalogue = warehouse.document(CATALOGUE)
    for subdir in ("first", "again"):
        assert run_discovery(
            subdir, "humidity int, price_note string", (None, "-1")
        ) == [
            ("humidity", "not_null", "WARN"),
            ("price_note", "not_null", "PASS"),
        ]
        assert catalogue.version() == 1

    edited = catalogue.load()
    edited["tariffs"]["humidity"]["tests"] = []
    catalogue.save(edited)
    assert run_discovery(
        "wider", "humidity int, price_note string, NetValue int", (None, "-1", -1)
    ) == [
        ("NetValue", "accepted_range", "WARN"),
        ("NetValue", "not_null", "PASS"),
        ("price_note", "not_null", "PASS"),
    ]
