"""Anomaly scoring per device and day, using baselines learned from the readings.

The features of each device-hour are log peak energy, the voltage farthest from the hourly mean, mean power factor
and mean temperature. A median polish removes the baselines for the device, for its peers at that hour of the day,
and for its device type in that week. The residuals are scaled by their median absolute deviation (MAD) within the
device type, and the Mahalanobis distance measures how unusual they are in combination.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

import numpy
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lit,
    log,
    percentile_approx,
    struct,
)

from wattshed.analytics.device_hours import aggregate_device_hours
from wattshed.functions.sql import case_when, aliased_columns
from wattshed.functions.times import to_calendar_date
from wattshed.operators.joins import lookup_join
from wattshed.plans.detail import Detail
from wattshed.storage.scratch import materialize

# Maps each feature to its minimum scale, roughly the resolution of a meter.
FEATURES = {"energy": 0.01, "voltage": 0.1, "power_factor": 0.001, "temperature": 0.1}

# A day is an anomaly if its score is more than this many interquartile ranges above the upper quartile.
IQR_MULTIPLIER = 3

# An anomaly is also an alert if its score is in this top fraction of all scores.
MAX_ALERT_SHARE = 0.05

# The maximum hourly score is high by chance alone, so divide it by this before comparing it with the whole-day score.
_PEAK_DISCOUNT = 2

_PEER_HOUR_KEY = "xxhash64(kind, zone, hour(hour_start))"
_TYPE_WEEK_KEY = (
    "xxhash64(kind, trunc(CAST(hour_start AS DATE), 'week'), weekday(hour_start) >= 5)"
)

_MEDIAN_ACCURACY = 500
_MAD_TO_SIGMA = 1.4826
_CLIP_SIGMAS = 3
_RIDGE = 0.05


def compute_hourly_features(detail: Detail) -> DataFrame:
    """Compute the :data:`FEATURES` per device and hour."""
    hourly_df = aggregate_device_hours(
        detail, ["voltage", "power_factor", "temperature"], extremes=["voltage"]
    )
    # The hourly mean would hide a brief voltage sag. The epsilon breaks the tie when an hour has two readings.
    extreme_voltage = expr(
        "IF(max_voltage - voltage > voltage - min_voltage + 1e-6D, max_voltage, min_voltage)"
    )
    features_df = hourly_df.withColumns(
        {"energy": log("peak_kwh"), "voltage": extreme_voltage}
    )
    return features_df.drop("energy_kwh", "peak_kwh", "min_voltage", "max_voltage")


def standardise_features(hourly_df: DataFrame) -> DataFrame:
    """Replace each feature with its robust z-score relative to the baselines.

    Device medians are subtracted twice: for a device that was online for only a few days, the first pass
    absorbs the seasonal effect into the device's baseline.
    """
    hourly_df = _subtract_device_medians(hourly_df)
    for group_expr in (_PEER_HOUR_KEY, _TYPE_WEEK_KEY):
        residuals = {name: expr(f"{name} - median.{name}") for name in FEATURES}
        hourly_df = (
            _with_medians(hourly_df, group_expr, col)
            .withColumns(residuals)
            .drop("median")
        )
    z_scores = {
        name: col(name)
        / greatest(col(f"median.{name}") * _MAD_TO_SIGMA, lit(min_scale))
        for name, min_scale in FEATURES.items()
    }
    return (
        _with_medians(_subtract_device_medians(hourly_df), "kind", F.abs)
        .withColumns(z_scores)
        .drop("median")
    )


def _subtract_device_medians(hourly_df: DataFrame) -> DataFrame:
    """Subtract the per-device median from each feature."""
    device_window = Window.partitionBy("device_id")
    medians = {
        name: percentile_approx(name, 0.5, _MEDIAN_ACCURACY).over(device_window)
        for name in FEATURES
    }
    return materialize(
        hourly_df.withColumns(
            {name: col(name) - median for name, median in medians.items()}
        )
    )


def _with_medians(
    hourly_df: DataFrame, group_expr: str, transform: Callable[[str], Column]
) -> DataFrame:
    """Add a ``median`` struct with the median of ``transform(feature)`` for each feature, grouped by ``group_expr``."""
    keyed_df = hourly_df.withColumn("_key", expr(group_expr))
    medians = [
        percentile_approx(transform(name), 0.5, _MEDIAN_ACCURACY).alias(name)
        for name in FEATURES
    ]
    medians_df = materialize(
        keyed_df.groupBy("_key").agg(struct(*medians).alias("median"))
    )
    return lookup_join(keyed_df, medians_df, ["_key"]).drop("_key")


def squared_mahalanobis_sql(z_scores_df: DataFrame) -> str:
    """Build a SQL expression for the squared Mahalanobis distance, using correlations estimated from ``z_scores_df``.

    The z-scores are clipped for this estimate so that outliers don't distort the correlations.
    """
    names = list(FEATURES)
    clipped = [
        f"greatest(-{_CLIP_SIGMAS}, least({name}, {_CLIP_SIGMAS}))" for name in names
    ]
    pairs = list(combinations(range(len(names)), 2))
    pair_correlations = z_scores_df.selectExpr(
        *(
            f"try_divide(covar_pop({clipped[i]}, {clipped[j]}), stddev_pop({clipped[i]}) * stddev_pop({clipped[j]}))"
            for i, j in pairs
        )
    ).first()
    correlation_matrix = numpy.eye(len(names))
    for (i, j), correlation in zip(pairs, pair_correlations):
        correlation_matrix[i, j] = correlation_matrix[j, i] = (1 - _RIDGE) * (
            correlation or 0
        )
    precision = numpy.linalg.inv(correlation_matrix)
    return " + ".join(
        f"{weight:.12f}D * {names[i]} * {names[j]}"
        for (i, j), weight in numpy.ndenumerate(precision)
    )


def fit_thresholds(daily_df: DataFrame) -> tuple[float, float]:
    """Return the anomaly and alert thresholds, derived from the quantiles of ``anomaly_score`` in ``daily_df``."""
    quantiles = daily_df.approxQuantile(
        "anomaly_score", [0.25, 0.75, 1 - MAX_ALERT_SHARE], 0.0005
    )
    q1, q3, alert_quantile = quantiles or [0.0, 0.0, 0.0]
    anomaly_threshold = q3 + IQR_MULTIPLIER * (q3 - q1)
    return anomaly_threshold, max(anomaly_threshold, alert_quantile)


def compute_anomaly_scores(detail: Detail) -> DataFrame:
    """Compute anomaly scores, returning one row per device and date.

    ``whole_day_score`` is the root mean square of the day's hourly distances, normalised for the number of features,
    and ``peak_hour_score`` is their maximum. ``anomaly_score`` is the greater of the whole-day score and the
    discounted peak score, so it detects both sustained drift and short spikes. Each ``<feature>_deviation`` is the
    whole-day score for a single feature, and ``main_factor`` names the largest. ``is_anomaly`` flags every day above
    the fitted threshold, with no cap. ``is_alert`` flags the highest-scoring anomalies, up to
    :data:`MAX_ALERT_SHARE` of all days.
    """
    z_scores_df = standardise_features(compute_hourly_features(detail))
    aggregations = {
        "readings": "sum(readings)",
        "anomaly_score": f"greatest(sqrt(avg(distance)), sqrt(max(distance)) / {_PEAK_DISCOUNT})",
        "whole_day_score": "sqrt(avg(distance))",
        "peak_hour_score": "sqrt(max(distance))",
        **{f"{name}_deviation": f"sqrt(avg({name} * {name}))" for name in FEATURES},
    }
    max_deviation = f"greatest({', '.join(f'{name}_deviation' for name in FEATURES)})"
    daily_df = materialize(
        z_scores_df.withColumn(
            "distance",
            expr(
                f"greatest({squared_mahalanobis_sql(z_scores_df)}, 0) / {len(FEATURES)}"
            ),
        )
        .groupBy("device_id", to_calendar_date("hour_start").alias("date"))
        .agg(*aliased_columns(aggregations))
        .withColumn(
            "main_factor",
            case_when(
                {name: f"{name}_deviation = {max_deviation}" for name in FEATURES}
            ),
        )
    )
    anomaly_threshold, alert_threshold = fit_thresholds(daily_df)
    score = col("anomaly_score")
    return daily_df.withColumns(
        {"is_anomaly": score > anomaly_threshold, "is_alert": score > alert_threshold}
    )


def learned_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each device-day by its deviation from the baselines of the device and its peers.

    This detects faults that stay within the static anomaly thresholds.
    """
    return compute_anomaly_scores(Detail.from_sources(spark, data_dir))
