"""Device data marts: daily consumption and lifetime performance.

Both are at the grain of device *and* location, since a device may report from several locations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from wattshed.functions.numbers import percent, rate_by_lower_bound, rate_by_upper_bound
from wattshed.functions.sql import Expressions, literal, aliased_columns
from wattshed.functions.times import day_category, iso_weekday, season
from wattshed.plans.detail import BY_DATE, Detail, StoredDetail
from wattshed.storage import Layout, Warehouse

# Event types counted by the marts, each mapped to the detail column that records it.
EVENTS = {
    "high_consumption": "consumption_anomaly",
    "low_consumption": "consumption_anomaly",
    "voltage_anomaly": "voltage_anomaly",
    "high_temp": "temperature_status",
    "low_temp": "temperature_status",
}

# Rating thresholds: the minimum mean power factor or maximum event percentage for each rating.
POWER_FACTOR_FLOORS = {"excellent": 0.95, "good": 0.9, "acceptable": 0.85}
HIGH_CONSUMPTION_CEILINGS = {"excellent": 5, "good": 10, "acceptable": 20}
VOLTAGE_ANOMALY_CEILINGS = {"excellent": 1, "good": 5, "acceptable": 10}

DAILY_LAYOUT = Layout(
    "year_month", "date", sort_by=("date", "device_id", "location_id"), rebalance=True
)
PERFORMANCE_LAYOUT = Layout(sort_by=("device_id", "location_id"))

_DEVICE_COLUMNS = ("device_name", "device_type", "manufacturer")
_LOCATION_COLUMNS = ("location_name", "region", "city", "country")
_PERFORMANCE_ATTRIBUTES = (*_DEVICE_COLUMNS, "model", *_LOCATION_COLUMNS)

_COMMON_MEASURES = {
    "readings": "count(*)",
    "sum_kwh": "sum(energy_kwh)",
    "min_energy_kwh": "min(energy_kwh)",
    "max_energy_kwh": "max(energy_kwh)",
    "avg_voltage": "avg(voltage)",
    "avg_current": "avg(current_amp)",
    "avg_power_factor": "avg(power_factor)",
    "avg_temperature": "avg(temperature)",
    "avg_humidity": "avg(humidity)",
    **{
        f"{event}_rows": f"count_if({column} = {literal(event)})"
        for event, column in EVENTS.items()
    },
}
_SUMMARY_MEASURES = {
    **_COMMON_MEASURES,
    "active_days": "count(DISTINCT CAST(timestamp AS DATE))",
    "first_measurement": "min(timestamp)",
    "last_measurement": "max(timestamp)",
}


def _event_columns(count_suffix: str) -> list[Column]:
    """Return a percentage-of-readings column for each event type, followed by a count column for each."""
    percentages = {
        f"{event}_percent": percent(f"{event}_rows", "readings") for event in EVENTS
    }
    counts = {f"{event}_{count_suffix}": f"{event}_rows * copies" for event in EVENTS}
    return aliased_columns({**percentages, **counts})


def build_daily_consumption(detail: Detail | StoredDetail) -> DataFrame:
    """Compute energy totals, averages, anomaly percentages and calendar attributes per day, device and location."""
    daily_df = detail.summarise(
        BY_DATE, [*_DEVICE_COLUMNS, *_LOCATION_COLUMNS], _COMMON_MEASURES
    )
    energy_measures = {
        "measurements_count": "readings * copies",
        "total_energy_kwh": "sum_kwh * copies",
        "avg_energy_kwh": "sum_kwh / readings",
    }
    calendar_attributes = {
        "day_of_week": iso_weekday("date"),
        "month": "month(date)",
        "year": "year(date)",
        "day_category": day_category("date"),
        "season": season("date"),
    }
    return daily_df.select(
        "date",
        "device_id",
        "location_id",
        *_DEVICE_COLUMNS,
        *_LOCATION_COLUMNS,
        *aliased_columns(energy_measures),
        "min_energy_kwh",
        "max_energy_kwh",
        "avg_voltage",
        "avg_current",
        "avg_power_factor",
        "avg_temperature",
        "avg_humidity",
        *_event_columns("count"),
        *aliased_columns(calendar_attributes),
    )


def build_device_performance(detail: Detail | StoredDetail) -> DataFrame:
    """Compute lifetime totals, anomaly percentages, daily rates and three ratings per device and location."""
    return rate_devices(summarise_devices(detail, {}))


def summarise_devices(
    detail: Detail | StoredDetail, time_grain: Expressions
) -> DataFrame:
    """Aggregate the performance mart's input measures per device and location at the given ``time_grain``."""
    return detail.summarise(time_grain, _PERFORMANCE_ATTRIBUTES, _SUMMARY_MEASURES)


def merge_summaries(summaries_df: DataFrame) -> DataFrame:
    """Roll up per-period :func:`summarise_devices` output into lifetime summaries. Periods must not share a day."""

    def build_rollup_expr(name: str, measure: str) -> str:
        agg_fn = measure.partition("(")[0]
        if agg_fn == "avg":
            return f"sum({name} * readings) / sum(readings)"
        return f"{agg_fn if agg_fn in ('min', 'max') else 'sum'}({name})"

    grouped = summaries_df.groupBy(
        "device_id", "location_id", *_PERFORMANCE_ATTRIBUTES, "copies"
    )
    return grouped.agg(
        *aliased_columns(
            {
                name: build_rollup_expr(name, measure)
                for name, measure in _SUMMARY_MEASURES.items()
            }
        )
    )


def rate_devices(summaries_df: DataFrame) -> DataFrame:
    """Build the performance mart from one summary row per device and location.

    Daily rates divide by the ``datediff`` between the first and last reading, and are 0 if both are on the same day.
    """
    devices_df = summaries_df.selectExpr(
        "*", "datediff(last_measurement, first_measurement) AS measurement_period_days"
    )
    totals = {
        "total_measurements": "readings * copies",
        "active_days": "active_days",
        "total_energy_consumed_kwh": "sum_kwh * copies",
        "avg_energy_per_measurement_kwh": "sum_kwh / readings",
        "peak_energy_kwh": "max_energy_kwh",
        "min_energy_kwh": "min_energy_kwh",
    }
    daily_rates = {
        "avg_daily_energy_kwh": "coalesce(try_divide(sum_kwh * copies, measurement_period_days), 0D)",
        "avg_measurements_per_day": "coalesce(try_divide(readings * copies, measurement_period_days), 0D)",
    }
    ratings = {
        "power_factor_rating": rate_by_lower_bound(
            "avg_power_factor", POWER_FACTOR_FLOORS, "poor"
        ),
        "consumption_stability_rating": rate_by_upper_bound(
            "high_consumption_percent", HIGH_CONSUMPTION_CEILINGS, "poor"
        ),
        "voltage_stability_rating": rate_by_upper_bound(
            "voltage_anomaly_percent", VOLTAGE_ANOMALY_CEILINGS, "poor"
        ),
    }
    return devices_df.select(
        "device_id",
        *_DEVICE_COLUMNS,
        "model",
        "location_id",
        *_LOCATION_COLUMNS,
        *aliased_columns(totals),
        "avg_power_factor",
        "avg_voltage",
        "avg_current",
        "avg_temperature",
        "avg_humidity",
        *_event_columns("events"),
        "first_measurement",
        "last_measurement",
        "measurement_period_days",
        *aliased_columns(daily_rates),
    ).withColumns(ratings)


def cdm_energy_consumption_daily(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the mart of energy consumption and anomaly rates per day, device and location."""
    table = (warehouse or Warehouse.scratch(spark)).table(
        "cdm", "cdm_energy_consumption_daily", DAILY_LAYOUT
    )
    return table.replace(
        build_daily_consumption(Detail.from_sources(spark, data_dir))
    ).read()


def cdm_device_performance(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the mart of lifetime ratings per device and location, used to identify devices that need inspection."""
    table = (warehouse or Warehouse.scratch(spark)).table(
        "cdm", "cdm_device_performance", PERFORMANCE_LAYOUT
    )
    return table.replace(
        build_device_performance(Detail.from_sources(spark, data_dir))
    ).read()
