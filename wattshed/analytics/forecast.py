"""Forecast each device's hourly consumption from its own history and that of its peer group.

The model is additive in log consumption, so it fits devices of any size:

    device level + peer daily curve + peer weekend effect + device-specific hourly deviation

Peers share a device type and time zone. Each term is a grouped mean of the residuals from the preceding
terms, so training takes only a few aggregations over at most 48 cells per device.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    expr,
    lit,
    mode,
    struct,
    try_divide,
)

from wattshed.analytics.device_hours import aggregate_device_hours
from wattshed.functions.sql import literal, aliased_columns
from wattshed.operators.joins import lookup_join
from wattshed.plans.detail import NO_COUNTER_OVERFLOW, Detail
from wattshed.storage import Layout, Warehouse
from wattshed.storage.scratch import materialize

log = logging.getLogger(__name__)

TRAIN_UNTIL = datetime(2025, 2, 1)

# Number of observed days at which a device's hourly deviation is shrunk by half.
_SHRINKAGE_DAYS = 4

_PROFILE_KEY = ["device_id", "hour", "is_weekend"]


def fit_hourly_profiles(hourly_df: DataFrame, train_until: datetime) -> DataFrame:
    """Compute ``baseline_kwh`` and ``predicted_kwh`` for each observed device, hour of day and day type.

    Rows at or after ``train_until`` only determine which cells are needed; their measures are not used.
    """

    def training_only(expression: str) -> str:
        return f"IF(hour_start < {literal(train_until)}, {expression}, NULL)"

    aggregates = {
        "days": f"count({training_only('1')})",
        "log_kwh": f"coalesce(avg({training_only('ln(actual_kwh)')}), 0)",
        "readings": f"sum({training_only('readings')})",
        "sum_kwh": f"sum({training_only('readings * actual_kwh')})",
        "peers": f"min({training_only('peers')})",
    }
    by_device = Window.partitionBy("device_id")
    by_device_hour = Window.partitionBy("device_id", "hour")
    cells_df = materialize(
        hourly_df.groupBy(*_PROFILE_KEY)
        .agg(*aliased_columns(aggregates))
        .withColumns(
            {
                "baseline_kwh": F.sum("sum_kwh").over(by_device)
                / F.sum("readings").over(by_device),
                "peers": mode("peers", deterministic=True).over(by_device),
                "relative": col("log_kwh") - _shrunk_mean("log_kwh", by_device),
            }
        )
        .where("baseline_kwh IS NOT NULL")
        .withColumn("peer_hour", struct("peers", "hour"))
    )
    return (
        lookup_join(cells_df, materialize(_peer_effects(cells_df)), ["peer_hour"])
        .withColumn(
            "expected", expr("curve + IF(is_weekend, weekend_effect, weekday_effect)")
        )
        .withColumn(
            "expected", col("expected") + _shrunk_mean("log_kwh - expected", by_device)
        )
        .withColumn(
            "expected",
            col("expected")
            + _shrunk_mean("log_kwh - expected", by_device_hour, _SHRINKAGE_DAYS),
        )
        .select(*_PROFILE_KEY, "baseline_kwh", exp("expected").alias("predicted_kwh"))
    )


def _peer_effects(cells_df: DataFrame) -> DataFrame:
    """Compute each peer group's hourly ``curve`` and its weekday and weekend effects."""
    pooled_df = cells_df.groupBy("peer_hour", "is_weekend").agg(
        *aliased_columns(
            {
                "relative": "coalesce(try_divide(sum(days * relative), sum(days)), 0)",
                "days": "sum(days)",
            }
        )
    )
    by_peer_group = Window.partitionBy("peer_hour.peers")
    return (
        pooled_df.withColumn(
            "curve", _shrunk_mean("relative", Window.partitionBy("peer_hour"))
        )
        .select(
            "peer_hour",
            "curve",
            _shrunk_mean(
                "relative - curve", by_peer_group, weight="IF(is_weekend, days, 0)"
            ).alias("weekend_effect"),
            _shrunk_mean(
                "relative - curve", by_peer_group, weight="IF(is_weekend, 0, days)"
            ).alias("weekday_effect"),
        )
        .dropDuplicates(["peer_hour"])
    )


def _shrunk_mean(
    value: str, window: Window, shrinkage: int = 0, weight: str = "days"
) -> Column:
    """Return the weighted mean of ``value`` over ``window``, shrunk towards 0 by ``shrinkage`` extra weight."""
    weighted_sum = expr(f"sum({weight} * ({value}))").over(window)
    return coalesce(
        try_divide(weighted_sum, expr(f"sum({weight})").over(window) + shrinkage),
        lit(0.0),
    )


def forecast_consumption(
    detail: Detail, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Return hourly actual, baseline and predicted kWh from ``train_until`` onwards for devices with training data."""
    columns = {
        "actual_kwh": "energy_kwh",
        "peers": "xxhash64(kind, zone)",
        "hour": "hour(hour_start)",
        "is_weekend": "weekday(hour_start) >= 5",
    }
    hourly_df = materialize(aggregate_device_hours(detail)).select(
        "device_id", "hour_start", "readings", *aliased_columns(columns)
    )
    return (
        hourly_df.where(f"hour_start >= {literal(train_until)}")
        .join(fit_hourly_profiles(hourly_df, train_until), _PROFILE_KEY)
        .select(
            "device_id", "hour_start", "actual_kwh", "baseline_kwh", "predicted_kwh"
        )
    )


def forecast_errors(forecasts_df: DataFrame) -> DataFrame:
    """Return one row with the mean absolute errors of the forecast and the historical-mean baseline."""
    return forecasts_df.selectExpr(
        "count(*) AS hours",
        "avg(abs(predicted_kwh - actual_kwh)) AS forecast_mae",
        "avg(abs(baseline_kwh - actual_kwh)) AS baseline_mae",
    )


def consumption_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    train_until: datetime = TRAIN_UNTIL,
) -> DataFrame:
    """Forecast each device's hourly consumption and compare it with the device's historical mean.

    Both mean absolute errors are logged and written to ``audit.forecast_errors``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    detail = Detail.from_sources(spark, data_dir).where(NO_COUNTER_OVERFLOW)
    table = warehouse.table(
        "cdm", "consumption_forecast", Layout(sort_by=("device_id", "hour_start"))
    )
    forecasts_df = table.replace(forecast_consumption(detail, train_until)).read()
    errors_table = warehouse.table("audit", "forecast_errors").replace(
        forecast_errors(forecasts_df)
    )
    log.info("Forecast errors in kWh: %s", errors_table.read().first().asDict())
    return forecasts_df
