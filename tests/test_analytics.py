"""Test approximate aggregates against exact results, and trained models against holdout data or synthetic ground truth."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta

import numpy
import pytest

from tests.awkward_data import generate_edge_case_sources
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    query_duckdb,
    rows_of,
    write_sources,
)
from wattshed.analytics import estimates
from wattshed.analytics.anomalies import learned_anomaly_scores
from wattshed.analytics.forecast import TRAIN_UNTIL, consumption_forecast
from wattshed.analytics.load_shapes import device_load_clusters
from wattshed.analytics.outliers import compute_outlier_limits
from wattshed.plans.ods import load_valid_readings
from wattshed.quality.source_checks import BUSINESS_KEYS
from wattshed.sources.tables import MARKET_DATA, READINGS, RIVER_FLOW

DETAIL_TABLE = "dds_energy_consumption"


@pytest.fixture(scope="module", params=["ordinary", "awkward"])
def data_dir(request, spark, medium_data, tmp_path_factory) -> str:
    if request.param == "ordinary":
        return medium_data
    return write_sources(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_sources(seed=1)
    )


def write_fleet_sources(output_dir, readings: list[dict]) -> str:
    """Write source tables containing ``readings`` and a device record for every device they reference."""
    devices = [
        {"device_id": device_id}
        for device_id in {reading["device_id"] for reading in readings}
    ]
    return write_sources(
        output_dir,
        energy_consumption_raw=readings,
        devices_raw=devices,
        locations_raw=[{}],
    )


def generate_hourly_readings(
    device_count: int, start_time: datetime, days: int
) -> list[dict]:
    """Generate noisy hourly readings with an afternoon peak and widely varying consumption across devices."""
    rng = random.Random(0)
    return [
        {
            "device_id": device_id,
            "timestamp": start_time + timedelta(hours=hour),
            "energy_kwh": device_id**2
            * (2 + math.sin((hour - 9) * math.pi / 12))
            * rng.uniform(0.95, 1.05),
            "voltage": rng.gauss(220, 1),
            "power_factor": rng.gauss(0.9, 0.01),
            "temperature": rng.gauss(20, 1),
        }
        for device_id in range(1, device_count + 1)
        for hour in range(24 * days)
    ]


@pytest.mark.parametrize(
    "cutoffs", [(), (datetime(2024, 10, 1, 12), datetime(2025, 1, 1, 12))]
)
def test_approx_active_days_are_accurate_even_when_days_span_batches(
    spark, data_dir, cutoffs
):
    query = f"SELECT device_id, location_id, count(*), count(DISTINCT timestamp::DATE) FROM {DETAIL_TABLE} GROUP BY ALL"
    exact = sorted(query_duckdb(data_dir, query, DETAIL_TABLE).fetchall())
    estimated = rows_of(
        estimates.approx_device_active_days(spark, data_dir, cutoffs=cutoffs)
    )
    assert exact and [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], rel=0.02
    )


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    query = f"SELECT month_start, region, device_type, list(energy_kwh ORDER BY energy_kwh) FROM {DETAIL_TABLE} GROUP BY ALL"
    groups = {
        row[:3]: row[3]
        for row in query_duckdb(data_dir, query, DETAIL_TABLE).fetchall()
    }
    estimated = estimates.approx_consumption_percentiles(spark, data_dir).collect()
    assert groups and sorted(row[:3] for row in estimated) == sorted(groups)
    for row in estimated:
        values = groups[row[:3]]
        count = len(groups[row[:3]])
        assert row.readings == count
        assert row.p50_kwh <= row.p95_kwh <= row.p99_kwh
        for name, quantile in estimates.QUANTILES.items():
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert (
                values[max(min_rank - 1, 0)]
                <= row[name]
                <= values[min(max_rank, count - 1)]
            )


def test_distinct_keys_are_estimated_within_two_percent(spark, data_dir):
    keys = {
        table: ", ".join(BUSINESS_KEYS[table])
        for table in (READINGS, RIVER_FLOW, MARKET_DATA)
    }
    query = " UNION ALL ".join(
        f"SELECT '{table}', strftime(timestamp, '%Y%m')::INT, count(*), count(DISTINCT ({key}))"
        f" FROM (SELECT {key} FROM {table}) WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL"
        for table, key in keys.items()
    )
    exact = sorted(query_duckdb(data_dir, query).fetchall())
    estimated = rows_of(estimates.approx_duplicate_rate(spark, data_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], rel=0.02
    )
    assert all(
        key_count <= row_count and duplicate_rate == 1 - key_count / row_count
        for _, _, row_count, key_count, duplicate_rate in estimated
    )


def test_outlier_limits_match_sql_for_devices_too_large_for_one_task(spark, small_data):
    limits = compute_outlier_limits(
        load_valid_readings(spark, small_data), max_rows=500
    )
    assert_matches_sql(limits, small_data, "consumption_outlier_limits")


@pytest.mark.parametrize("max_rows", [20, 100_000])
def test_outlier_clipping_stops_after_ten_iterations(spark, tmp_path, max_rows):
    values = [1.0, 2.0] * 20 + [10.0**exponent for exponent in range(2, 14)]
    data_dir = write_fleet_sources(
        tmp_path, [{"device_id": 1, "energy_kwh": value} for value in values]
    )
    limits = compute_outlier_limits(load_valid_readings(spark, data_dir), max_rows)
    assert rows_of(limits, "outliers", "rounds", "max_kwh") == [(10, 10, 1000.0)]
    assert_matches_sql(limits, data_dir, "consumption_outlier_limits")


def test_load_profiles_are_normalized_hourly_means(spark, medium_data):
    query = f"""
        SELECT device_id, list(mean ORDER BY hour) FROM (
            SELECT device_id, (hour_of_day + timezone_offset_hours) % 24 AS hour, avg(energy_kwh) AS mean
            FROM {DETAIL_TABLE} WHERE energy_kwh < 10000 GROUP BY ALL
        ) GROUP BY ALL HAVING count(*) = 24 ORDER BY ALL"""
    expected_devices, means = zip(
        *query_duckdb(medium_data, query, DETAIL_TABLE).fetchall()
    )
    first_run, second_run = (
        rows_of(device_load_clusters(spark, medium_data)) for _ in range(2)
    )
    devices, profiles, clusters = map(numpy.array, zip(*first_run))
    assert tuple(devices) == expected_devices
    assert profiles == pytest.approx(means / numpy.sum(means, axis=1, keepdims=True))
    assert list(clusters) == [cluster for _, _, cluster in second_run]

    assert set(clusters) == set(range(5))
    centroids = numpy.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.98
    assert ((profiles - centroids[clusters]) ** 2).sum() <= (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum() / 2


def test_clusters_devices_by_load_shape_regardless_of_scale(spark, tmp_path):
    readings = [
        {
            "device_id": device_id,
            "timestamp": datetime(2025, 1, 1, hour),
            "energy_kwh": device_id * 9.0 ** (hour == peak_hour),
        }
        for device_id, peak_hour in enumerate([3, 3, 15, 15, 15], 1)
        for hour in range(23 if device_id == 5 else 24)
    ]
    clusters = dict(
        rows_of(
            device_load_clusters(spark, write_fleet_sources(tmp_path, readings)),
            "device_id",
            "cluster",
        )
    )
    assert clusters.keys() == {1, 2, 3, 4}
    assert clusters[1] == clusters[2] != clusters[3] == clusters[4]


def test_forecast_covers_all_holdout_hours_of_devices_seen_in_training(spark, data_dir):
    query = f"""
        WITH usable AS (FROM {DETAIL_TABLE} WHERE energy_kwh < 10000),
             past AS (SELECT device_id, avg(energy_kwh) AS mean FROM usable WHERE timestamp < '2025-02-01' GROUP BY ALL)
        SELECT device_id, hour_start, avg(energy_kwh), mean
        FROM usable JOIN past USING (device_id) WHERE timestamp >= '2025-02-01' GROUP BY ALL"""
    forecasts = consumption_forecast(spark, data_dir).collect()
    assert_same_rows(
        [row[:4] for row in forecasts],
        query_duckdb(data_dir, query, DETAIL_TABLE).fetchall(),
    )
    assert forecasts and all(0 <= row.predicted_kwh < math.inf for row in forecasts)


def test_forecast_beats_historical_mean_on_holdout(spark, warehouse, medium_data):
    forecasts = consumption_forecast(spark, medium_data, warehouse=warehouse)
    actual, baseline, predicted = numpy.array(
        rows_of(forecasts, "actual_kwh", "baseline_kwh", "predicted_kwh")
    ).T
    metrics = len(actual), abs(predicted - actual).mean(), abs(baseline - actual).mean()
    assert metrics[1] <= 0.8 * metrics[2]
    assert tuple(
        warehouse.find("audit.forecast_errors").read().first()
    ) == pytest.approx(metrics)


def test_forecast_has_no_target_leakage(spark, tmp_path):
    readings = generate_hourly_readings(3, TRAIN_UNTIL - timedelta(days=4), days=6)
    modified_readings = [
        {**row, "energy_kwh": 77.0} if row["timestamp"] >= TRAIN_UNTIL else row
        for row in readings
    ]
    assert_same_rows(
        consumption_forecast(
            spark, write_fleet_sources(tmp_path / "original", readings)
        )
        .drop("actual_kwh")
        .collect(),
        consumption_forecast(
            spark, write_fleet_sources(tmp_path / "changed", modified_readings)
        )
        .drop("actual_kwh")
        .collect(),
    )


def test_every_device_day_has_anomaly_score(spark, data_dir):
    scores = learned_anomaly_scores(spark, data_dir).collect()
    device_days = query_duckdb(
        data_dir,
        f"SELECT device_id, timestamp::DATE, count(*) FROM {DETAIL_TABLE} GROUP BY ALL",
        DETAIL_TABLE,
    ).fetchall()
    assert_same_rows([row[:3] for row in scores], device_days)
    assert all(
        0 <= row.anomaly_score <= row.peak_hour_score + 1e-9 < math.inf
        for row in scores
    )


def test_days_with_spikes_score_higher_than_normal_days(spark, medium_data):
    query = f"""
        SELECT device_id, timestamp::DATE, bool_or(energy_kwh > 5 * usual) FROM (
            SELECT *, median(energy_kwh) OVER (PARTITION BY device_id, hour_of_day) AS usual FROM {DETAIL_TABLE}
        ) GROUP BY ALL ORDER BY ALL"""
    has_spike = numpy.array(
        [row[-1] for row in query_duckdb(medium_data, query, DETAIL_TABLE).fetchall()]
    )
    scored_rows = rows_of(
        learned_anomaly_scores(spark, medium_data), "device_id", "date", "anomaly_score"
    )
    scores = numpy.array([row[-1] for row in scored_rows])
    assert (scores[has_spike, None] > scores[~has_spike]).mean() > 0.9


def test_detects_injected_faults_without_false_positives(spark, tmp_path):
    faults = {
        (1, date(2025, 1, 8)): ("energy", "energy_kwh", 1.6),
        (4, date(2025, 1, 11)): ("voltage", "voltage", 0.94),
        (6, date(2025, 1, 14)): ("power_factor", "power_factor", 0.85),
        (8, date(2025, 1, 14)): ("temperature", "temperature", 1.7),
    }
    readings = generate_hourly_readings(8, datetime(2025, 1, 6), days=14)
    for reading in readings:
        if fault := faults.get((reading["device_id"], reading["timestamp"].date())):
            reading[fault[1]] *= fault[2]
    anomalies_df = learned_anomaly_scores(
        spark, write_fleet_sources(tmp_path, readings)
    ).where("is_anomaly")
    assert rows_of(anomalies_df, "device_id", "date", "main_factor") == [
        (*device_day, fault[0]) for device_day, fault in faults.items()
    ]


def test_detects_every_day_of_staggered_fleet_wide_fault(spark, tmp_path):
    faults = [
        (device_id, date(2025, 1, 6 + device_id + day_offset))
        for device_id in range(1, 9)
        for day_offset in range(2)
    ]
    readings = generate_hourly_readings(8, datetime(2025, 1, 6), days=14)
    for reading in readings:
        if (reading["device_id"], reading["timestamp"].date()) in faults:
            reading["voltage"] *= 0.92
    anomalies_df = learned_anomaly_scores(
        spark, write_fleet_sources(tmp_path, readings)
    ).where("is_anomaly")
    assert rows_of(anomalies_df, "device_id", "date") == faults


def test_detects_voltage_sag_in_single_reading(spark, tmp_path):
    hourly_readings = generate_hourly_readings(8, datetime(2025, 1, 6), days=7)
    readings = [
        {**row, "timestamp": row["timestamp"].replace(minute=5 * n)}
        for row in hourly_readings
        for n in range(12)
    ]
    sag_reading = readings[len(readings) // 3]
    sag_reading["voltage"] -= 20
    anomalies_df = learned_anomaly_scores(
        spark, write_fleet_sources(tmp_path, readings)
    ).where("is_anomaly")
    device_day = sag_reading["device_id"], sag_reading["timestamp"].date()
    assert rows_of(anomalies_df, "device_id", "date", "main_factor") == [
        (*device_day, "voltage")
    ]


def test_days_above_iqr_threshold_are_anomalies_and_alert_rate_is_bounded(
    spark, medium_data
):
    scored_rows = rows_of(
        learned_anomaly_scores(spark, medium_data),
        "anomaly_score",
        "is_anomaly",
        "is_alert",
    )
    scores, is_anomaly, is_alert = map(numpy.array, zip(*scored_rows))
    rank_errors = numpy.array([-1, 1]) * (0.0005 + 1 / len(scores))
    q1, q3 = numpy.quantile(scores, [0.25 - rank_errors, 0.75 + rank_errors])
    min_threshold, max_threshold = q3 + 3 * (q3 - q1)
    assert (
        is_anomaly[scores > max_threshold].all()
        and not is_anomaly[scores < min_threshold].any()
    )
    assert 0.03 < is_alert.mean() < 0.052 and is_anomaly[is_alert].all()
