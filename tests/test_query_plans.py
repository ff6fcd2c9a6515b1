"""Tests for physical plan properties that matter at scale but go unnoticed on small inputs."""

from __future__ import annotations

import inspect
import re

import pytest

from tests.support import physical_plan, session_setting
from wattshed.jobs import JOBS
from wattshed.plans.cdm import build_daily_consumption
from wattshed.plans.detail import Detail
from wattshed.plans.feeds import RIVER
from wattshed.sources.tables import RIVER_FLOW, read_source

READ_ONLY_JOBS = [
    name
    for name, job in JOBS.items()
    if "warehouse" not in inspect.signature(job).parameters
]


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with session_setting(spark, "spark.sql.maxMetadataStringLength", "5000"):
        yield


def find_file_scans(plan: str, source: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{source}.parquet" in line
    ]


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_read_only_jobs_avoid_cartesian_joins_and_python_udfs(spark, small_data, name):
    plan = physical_plan(JOBS[name](spark, small_data))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|InPandas|InArrow", plan
    )


@pytest.mark.parametrize(
    ("name", "source"),
    [
        ("dq_table_scores", "energy_consumption_raw"),
        ("dq_value_ranges", "energy_consumption_raw"),
        ("column_profile", "energy_consumption_raw"),
        ("source_discovery_tests", "energy_consumption_raw"),
        ("energy_time_buckets", "energy_consumption_raw"),
        ("consumption_rollup", "energy_consumption_raw"),
        ("layer_reconciliation", "energy_consumption_raw"),
        ("dq_dashboard_week", "dq_test_summary"),
    ],
)
def test_multi_aggregate_jobs_scan_source_once(spark, small_data, name, source):
    assert (
        len(find_file_scans(physical_plan(JOBS[name](spark, small_data)), source)) == 1
    )


def test_time_filter_is_pushed_down_and_columns_are_pruned(spark, small_data):
    (scan,) = find_file_scans(
        physical_plan(JOBS["energy_last_seven_days"](spark, small_data)),
        "energy_consumption_raw",
    )
    assert "GreaterThanOrEqual(timestamp,2025-03-13T00:00)" in scan
    assert scan.endswith(
        "ReadSchema: struct<timestamp:timestamp_ntz,energy_kwh:double>"
    )


def test_mart_pushes_down_quality_filter_and_prunes_raw_data_column(spark, small_data):
    (scan,) = find_file_scans(
        physical_plan(build_daily_consumption(Detail.from_sources(spark, small_data))),
        "energy_consumption_raw",
    )
    assert "GreaterThanOrEqual(voltage,180.0)" in scan
    assert "raw_data" not in scan


def test_small_lookup_tables_are_broadcast_without_shuffle(spark, small_data):
    plan = physical_plan(Detail.from_sources(spark, small_data).rows())
    assert plan.count("BroadcastHashJoin") == 2
    assert "Exchange hashpartitioning" not in plan


@pytest.mark.usefixtures("without_broadcasts")
def test_large_lookup_tables_use_single_shuffle_join(spark, small_data):
    plan = physical_plan(Detail.from_sources(spark, small_data).rows())
    assert plan.count("Join") == 1
    assert "Broadcast" not in plan


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, small_data):
    plan = physical_plan(RIVER.deduplicate(read_source(spark, small_data, RIVER_FLOW)))
    assert plan.count("Exchange") == 1
    assert plan.index("partial_min_by") > plan.index("Exchange")
