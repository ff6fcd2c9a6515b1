"""Run the configured check suite and derive scores, alerts and layer gate decisions from its results."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, row_number

from wattshed.defaults import AS_OF
from wattshed.functions.numbers import percent, rate_by_lower_bound
from wattshed.functions.sql import case_when, literal, aliased_columns, is_in
from wattshed.quality.checks import load_checks, run_checks, get_required_tables
from wattshed.quality.gates import LAYER_MIN_SCORES, raise_on_findings
from wattshed.quality.log import append_to_log
from wattshed.sources.tables import read_available_tables
from wattshed.storage import Warehouse

# Minimum percentage of passed checks for each rating. Anything lower is rated 'critical'.
RATING_FLOORS_PCT = {"excellent": 95, "good": 90, "fair": 80, "poor": 70}

ALERT_THRESHOLD = 0.95
REVIEW_THRESHOLD = 0.9
ALERT_ACTIONS = {
    "HIGH": "Immediate attention required",
    "MEDIUM": "Review recommended",
    "LOW": "No action needed",
}

# Weight and check types for each category in the weighted score.
CHECK_CATEGORIES = {
    "completeness_score": (0.4, ("completeness",)),
    "rules_score": (
        0.4,
        (
            "range_check",
            "business_rule",
            "consistency",
            "uniqueness",
            "no_duplicates",
            "referential_integrity",
        ),
    ),
    "format_score": (0.2, ("format_check", "date_format")),
}

_LATEST_RESULTS_TABLE = ("dq_checks", "suite_results")


def compute_table_scores(results: DataFrame) -> DataFrame:
    """Compute each table's check pass rate and quality rating. 'ERROR' results count only toward the total."""
    counts = {
        "total_checks": "count(*)",
        "passed_checks": "count_if(result = 'PASS')",
        "failed_checks": "count_if(result = 'FAIL')",
    }
    pass_rates = {
        "success_rate": percent("passed_checks", "total_checks"),
        "dq_score": expr("bround(passed_checks / total_checks, 3)"),
    }
    scores = (
        results.groupBy("table_name")
        .agg(*aliased_columns(counts))
        .withColumns(pass_rates)
    )
    return scores.withColumn(
        "quality_rating",
        rate_by_lower_bound("100 * dq_score", RATING_FLOORS_PCT, "critical"),
    )


def build_alerts(scores: DataFrame, severity_threshold: float) -> DataFrame:
    """Build an alert with a severity for each table that :func:`compute_table_scores` scores below the threshold."""
    severity_cases = {
        "HIGH": f"dq_score < {severity_threshold}",
        "MEDIUM": f"dq_score < {REVIEW_THRESHOLD}",
    }
    action_cases = {
        action: f"alert_severity = {literal(severity)}"
        for severity, action in ALERT_ACTIONS.items()
    }
    return (
        scores.where(col("dq_score") < ALERT_THRESHOLD)
        .selectExpr(
            "table_name",
            "'DQ ALERT' AS alert_type",
            "dq_score",
            "quality_rating",
            "total_checks",
            "failed_checks",
        )
        .withColumn("alert_severity", case_when(severity_cases, "LOW"))
        .withColumn("action_required", case_when(action_cases))
    )


def compute_weighted_scores(results: DataFrame) -> DataFrame:
    """Compute each table's pass rate per check category, the weighted mean, and a pass flag for each layer.

    A category without checks has a null score, and the remaining weights are renormalized.
    """
    pass_rates = {
        category: f"avg(IF({is_in('check_type', check_types)}, double(result = 'PASS'), NULL))"
        for category, (_, check_types) in CHECK_CATEGORIES.items()
    }
    weighted_sum = " + ".join(
        f"coalesce({weight}D * {name}, 0)"
        for name, (weight, _) in CHECK_CATEGORIES.items()
    )
    total_weight = " + ".join(
        f"nvl2({name}, {weight}D, 0)" for name, (weight, _) in CHECK_CATEGORIES.items()
    )
    return (
        results.where("check_type <> 'unknown'")
        .groupBy("table_name")
        .agg(*aliased_columns(pass_rates))
        .withColumn(
            "dq_score", expr(f"round(try_divide({weighted_sum}, {total_weight}), 6)")
        )
        .withColumns(
            {
                f"passes_{layer}": col("dq_score") >= minimum
                for layer, minimum in LAYER_MIN_SCORES.items()
            }
        )
    )


def run_suite(
    warehouse: Warehouse, data_dir: str, configuration: str | None = None
) -> DataFrame:
    """Run the checks in the TOML file ``configuration`` (default: the standard suite) and return the results."""
    checks = load_checks(configuration)
    return run_checks(
        warehouse.spark,
        read_available_tables(warehouse, data_dir, get_required_tables(checks)),
        checks,
    )


def _load_or_run_suite(
    spark: SparkSession, data_dir: str, configuration: str | None, stored: bool
) -> DataFrame:
    """Run the suite or, if ``stored``, load the latest :func:`dq_suite_run` results from warehouse ``data_dir``."""
    warehouse = Warehouse(spark, data_dir)
    return (
        warehouse.table(*_LATEST_RESULTS_TABLE).read()
        if stored
        else run_suite(warehouse, data_dir, configuration)
    )


def dq_suite_run(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    as_of: datetime = AS_OF,
    configuration: str | None = None,
    fail_fast: bool = False,
) -> DataFrame:
    """Run the configured checks and append their results to the quality log.

    With ``fail_fast``, raise an error after logging the results if any check did not pass.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    results = (
        warehouse.table(*_LATEST_RESULTS_TABLE)
        .replace(run_suite(warehouse, data_dir, configuration))
        .read()
    )
    append_to_log(warehouse, results, as_of)
    if fail_fast:
        raise_on_findings(
            results.where("result <> 'PASS'").select(
                "table_name", "column_name", "check_type"
            )
        )
    return results.select(
        "table_name",
        "column_name",
        "check_type",
        "total_rows",
        "invalid_rows",
        "error_pct",
        "result",
    )


def dq_table_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    configuration: str | None = None,
    stored: bool = False,
) -> DataFrame:
    """Score and rate each table by the pass rate of its configured checks.

    With ``stored``, ``data_dir`` is a warehouse, and the results of its last suite run are scored.
    """
    scores = compute_table_scores(
        _load_or_run_suite(spark, data_dir, configuration, stored)
    )
    return scores.selectExpr("*", f"{literal(as_of)} AS calculated_at")


def dq_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    configuration: str | None = None,
    stored: bool = False,
    severity_threshold: float = 0.8,
) -> DataFrame:
    """Return alerts and recommended actions for low-scoring tables, ranked by ascending score."""
    alerts = build_alerts(
        compute_table_scores(
            _load_or_run_suite(spark, data_dir, configuration, stored)
        ),
        severity_threshold,
    )
    # The unpartitioned window runs in a single task, but there is at most one row per configured table.
    return alerts.withColumn(
        "rank_no", row_number().over(Window.orderBy("dq_score", "table_name"))
    )


def dq_weighted_layer_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    configuration: str | None = None,
    stored: bool = False,
) -> DataFrame:
    """Determine which layers each table qualifies for based on its weighted quality score.

    Check categories have fixed weights, so many passing checks in one category can't mask failures in another.
    """
    return compute_weighted_scores(
        _load_or_run_suite(spark, data_dir, configuration, stored)
    )
