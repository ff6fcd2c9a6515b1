"""Compare every job expressible in SQL with its reference query on typical, edge-case and empty sources.

The comparisons for a dataset run concurrently because a single small job can't keep all cores busy.
"""

from __future__ import annotations

from concurrent.futures import Future

import pytest

from tests.awkward_data import generate_edge_case_sources
from tests.support import (
    SQL_COMPARABLE_JOBS,
    assert_matches_sql,
    session_setting,
    write_sources,
)
from wattshed.expected import expected_sql, load_statements
from wattshed.jobs import JOBS
from wattshed.operators.joins import MAX_ROWS_PER_TASK
from wattshed.session import action_pool
from wattshed.sources.tables import DEVICES, LOCATIONS, READINGS

JOBS_WITH_SQL = sorted(JOBS.keys() & load_statements().keys())
JOBS_WITH_LOOKUPS = [
    *(name for name in JOBS_WITH_SQL if "ods_locations" in expected_sql(name)),
    "consumption_by_status_at_reading",
    "dim_devices",
    "voltage_anomaly_episodes",
]
JOBS_WITH_SKEW_HANDLING = [
    "consumption_by_status_at_reading",
    "consumption_outlier_limits",
    "daily_energy_summary",
    "fact_energy_consumption",
    "voltage_anomaly_episodes",
]


def run_comparisons(request, spark, data_dir: str) -> dict[str, Future]:
    """Run the SQL comparison for each selected test that uses the requesting fixture."""
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]

    def compare_with_sql(name: str) -> None:
        assert_matches_sql(SQL_COMPARABLE_JOBS[name](spark, data_dir), data_dir, name)

    with action_pool(spark) as submit:
        return {name: submit(compare_with_sql, name) for name in job_names}


@pytest.fixture(scope="module")
def awkward_data(spark, tmp_path_factory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_sources(seed=1)
    )


@pytest.fixture(scope="module")
def empty_data(spark, tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def on_ordinary_sources(request, spark, medium_data):
    return run_comparisons(request, spark, medium_data)


@pytest.fixture(scope="module")
def on_awkward_sources(request, spark, awkward_data):
    return run_comparisons(request, spark, awkward_data)


@pytest.fixture(scope="module")
def on_empty_sources(request, spark, empty_data):
    return run_comparisons(request, spark, empty_data)


@pytest.fixture(scope="module")
def with_large_registers(request, spark, awkward_data):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        return run_comparisons(request, spark, awkward_data)


@pytest.fixture(scope="module")
def with_a_hot_key(request, spark, tmp_path_factory):
    """Compare on skewed data: one device has three lookup rows and over MAX_ROWS_PER_TASK readings at one timestamp."""
    sources = generate_edge_case_sources(seed=1)
    hot_key_reading = {"device_id": 500, "location_id": 500, "voltage": 245.0}
    sources[READINGS] += [
        {**hot_key_reading, "energy_kwh": 1.0 + n % 9973}
        for n in range(MAX_ROWS_PER_TASK)
    ]
    sources[READINGS] += [
        {**hot_key_reading, "energy_kwh": outlier} for outlier in (1e5, 1e9)
    ]
    sources[DEVICES] += [
        {"device_id": 500, "device_type": device_type}
        for device_type in ("battery", "battery", "solar_panel")
    ]
    sources[LOCATIONS].append({"location_id": 500})
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        return run_comparisons(
            request, spark, write_sources(tmp_path_factory.mktemp("hot"), **sources)
        )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_typical_sources(on_ordinary_sources, name):
    on_ordinary_sources[name].result()


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_case_sources(on_awkward_sources, name):
    on_awkward_sources[name].result()


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_empty_sources(on_empty_sources, name):
    on_empty_sources[name].result()


@pytest.mark.parametrize(
    "name", sorted(JOBS.keys() - {*JOBS_WITH_SQL, "table_inventory"})
)
def test_jobs_without_sql_return_no_rows_on_empty_sources(spark, empty_data, name):
    assert JOBS[name](spark, empty_data).collect() == []


@pytest.mark.parametrize("name", JOBS_WITH_LOOKUPS)
def test_matches_sql_with_lookups_too_large_to_broadcast(with_large_registers, name):
    with_large_registers[name].result()


@pytest.mark.parametrize("name", JOBS_WITH_SKEW_HANDLING)
def test_matches_sql_with_skewed_key(with_a_hot_key, name):
    with_a_hot_key[name].result()
