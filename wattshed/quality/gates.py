"""Row-level and month-level quality gates for promoting readings to the next layer."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from wattshed.functions.sql import literal, aliased_columns
from wattshed.functions.times import month_or_zero, period_key
from wattshed.plans.ods import IS_INVALID_READING, IS_VALID_READING, rejected_readings
from wattshed.plans.raw import READINGS_LAYOUT
from wattshed.sources.tables import READINGS, read_source
from wattshed.storage import Table, Warehouse
from wattshed.storage.scratch import materialize

log = logging.getLogger(__name__)

# Minimum quality score required for promotion to each layer.
LAYER_MIN_SCORES = {"ods": 0.7, "dds": 0.8, "marts": 0.9}

# Maximum fraction of invalid rows per environment. Unlisted environments use the default.
ENVIRONMENT_THRESHOLDS = {"dev": 0.1, "test": 0.2, "prod": 0.05}
DEFAULT_THRESHOLD = 0.1

# SQL predicate for each row-level quality flag.
ROW_FLAGS = {
    "energy_consumption_completeness": "energy_kwh IS NOT NULL",
    "energy_consumption_range_check": "energy_kwh BETWEEN 0 AND 10000",
    "timestamp_format_check": "timestamp IS NOT NULL",
}

_MAX_FINDINGS_IN_MESSAGE = 20


class QualityError(RuntimeError):
    """Raised when data violates a quality threshold in a fail-fast run."""


def raise_on_findings(findings: DataFrame) -> None:
    """Raise :class:`QualityError` with the first few rows if ``findings`` is not empty."""
    if sample_rows := findings.take(_MAX_FINDINGS_IN_MESSAGE):
        raise QualityError(
            f"Quality is below its limit for {[row.asDict() for row in sample_rows]}"
        )


def score_readings(readings: DataFrame, layer: str = "ods") -> DataFrame:
    """Add the quality flags, their mean as ``dq_score``, and ``passes_gate`` based on the minimum for ``layer``."""
    if layer not in LAYER_MIN_SCORES:
        raise ValueError(
            f"Unknown layer {layer!r}; choose from {tuple(LAYER_MIN_SCORES)}."
        )
    return (
        readings.withColumns(
            {flag: expr(f"IF({rule}, 1, 0)") for flag, rule in ROW_FLAGS.items()}
        )
        .withColumn("dq_score", expr(f"({' + '.join(ROW_FLAGS)}) / {len(ROW_FLAGS)}"))
        .withColumn("passes_gate", col("dq_score") >= LAYER_MIN_SCORES[layer])
    )


def count_monthly_failures(readings: DataFrame) -> DataFrame:
    """Count total rows and rows that fail ODS validation for each month."""
    by_month = readings.groupBy(month_or_zero("timestamp").alias("month"))
    return by_month.agg(
        *aliased_columns(
            {"total_rows": "count(*)", "failed_rows": f"count_if({IS_INVALID_READING})"}
        )
    )


def evaluate_publish_gates(
    monthly_counts: DataFrame, environments: Sequence[str]
) -> DataFrame:
    """Return a publish decision per environment and month from the output of :func:`count_monthly_failures`."""
    threshold_entries = ", ".join(
        f"{literal(name)}, {literal(ENVIRONMENT_THRESHOLDS.get(name, DEFAULT_THRESHOLD))}"
        for name in dict.fromkeys(environments)
    )
    return monthly_counts.selectExpr(
        "*", f"explode(map({threshold_entries})) AS (environment, threshold)"
    ).selectExpr(
        "environment",
        "month",
        "threshold",
        "total_rows",
        "failed_rows",
        "failed_rows / total_rows AS failure_share",
        "failure_share <= threshold AS published",
        "IF(published, total_rows - failed_rows, 0) AS published_rows",
    )


def publish_months(
    target: Table, readings: DataFrame, decisions: DataFrame, fail_fast: bool = False
) -> None:
    """Overwrite ``target`` with valid readings from the months approved in one environment's ``decisions``.

    With ``fail_fast``, a rejected month raises an error before anything is written. Readings with a null
    timestamp belong to no month and do not trigger this error.
    """
    if fail_fast:
        raise_on_findings(
            decisions.where("NOT published AND month <> 0").select(
                "month", "failure_share", "threshold"
            )
        )
    approved_months = [
        row.month for row in decisions.where("published").select("month").collect()
    ]
    target.replace(
        readings.where(IS_VALID_READING).where(
            period_key("timestamp").isin(approved_months)
        )
    )


def row_quality_score(
    spark: SparkSession, data_dir: str, *, layer: str = "ods"
) -> DataFrame:
    """Score each reading on timestamp and energy validity and compare it with the layer's minimum score."""
    readings = read_source(spark, data_dir, READINGS).select(
        "device_id", "timestamp", "energy_kwh"
    )
    return score_readings(readings, layer)


def dq_publish_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    environment: str = "prod",
    report_on: Sequence[str] = ("dev", "test", "prod", "staging"),
    fail_fast: bool = False,
) -> DataFrame:
    """Publish valid readings for the months that meet the quality threshold of ``environment``.

    Returns the monthly publish decisions for each environment in ``report_on``.
    """
    readings = read_source(spark, data_dir, READINGS)
    monthly_counts = materialize(count_monthly_failures(readings))
    target = (warehouse or Warehouse.scratch(spark)).table(
        "ods", "published_readings", READINGS_LAYOUT
    )
    publish_months(
        target,
        readings,
        evaluate_publish_gates(monthly_counts, [environment]),
        fail_fast,
    )
    return evaluate_publish_gates(monthly_counts, report_on)


def ods_rejected_readings(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine readings that fail ODS validation, with their rule violations, to help trace faulty meters."""
    table = (warehouse or Warehouse.scratch(spark)).table(
        "quarantine", "ods_rejected_readings"
    )
    quarantined = table.replace(
        rejected_readings(read_source(spark, data_dir, READINGS).drop("raw_data"))
    ).read()
    if rejected_count := quarantined.count():
        log.warning("%d readings were refused; see %s", rejected_count, table)
    return quarantined
