"""Readings aggregated to one row per device and hour, used as training data for the models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lower, xxhash64

from wattshed.functions.sql import aliased_columns
from wattshed.plans.detail import BY_HOUR, Detail


def aggregate_device_hours(
    detail: Detail, measures: Sequence[str] = (), extremes: Sequence[str] = ()
) -> DataFrame:
    """Aggregate readings by device and ``hour_start``.

    The result has ``readings``, ``peak_kwh``, and the means of ``energy_kwh`` and ``measures``. Each column in
    ``extremes`` adds ``min_<name>`` and ``max_<name>``.

    ``kind`` and ``zone`` are hashes of the device type (case-insensitive) and the time zone. Each device has at
    most one row per hour, regardless of how often it reports.
    """
    hashed_detail = replace(
        detail,
        devices=detail.devices.withColumn("kind", xxhash64(lower("device_type"))),
        locations=detail.locations.withColumn("zone", xxhash64("timezone")),
    )
    min_max_specs = {
        f"{function}_{name}": (function, name)
        for name in extremes
        for function in ("min", "max")
    }
    subtotals_df = hashed_detail.subtotals(
        BY_HOUR,
        ["kind", "zone"],
        {f"sum_{name}": name for name in measures},
        min_max_specs,
    )
    aggregations = {
        "kind": "min(kind)",
        "zone": "min(zone)",
        "readings": "sum(readings)",
        "peak_kwh": "max(peak_kwh)",
        "energy_kwh": "sum(sum_kwh) / sum(readings)",
        **{name: f"sum(sum_{name}) / sum(readings)" for name in measures},
        **{
            alias: f"{function}({alias})"
            for alias, (function, _) in min_max_specs.items()
        },
    }
    return subtotals_df.groupBy("device_id", "hour_start").agg(
        *aliased_columns(aggregations)
    )
