"""Dashboards built from the data quality log."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, lit, row_number, when

from wattshed.defaults import AS_OF
from wattshed.functions.numbers import percent, rate_by_lower_bound
from wattshed.functions.sql import aliased_columns
from wattshed.functions.times import seconds_between
from wattshed.operators.sequences import find_flagged_runs
from wattshed.quality.suite import RATING_FLOORS_PCT
from wattshed.sources.tables import QUALITY_LOG, read_source

WEEK_DAYS = 7
MONTH_DAYS = 30

_RESULT_COUNTS = {
    "total_tests": "count(result)",
    "passed_tests": "count_if(result = 'PASS')",
    "failed_tests": "count_if(result = 'FAIL')",
}


def _filter_recent(log_df: DataFrame, today: date, days: int) -> DataFrame:
    return log_df.where(col("test_date") >= today - timedelta(days=days))


def _aggregate_results(log_df: DataFrame, *keys: str) -> DataFrame:
    """Count total, passed and failed tests by ``keys`` and compute the ``success_rate``."""
    counts_df = log_df.groupBy(*keys).agg(*aliased_columns(_RESULT_COUNTS))
    return counts_df.withColumn("success_rate", percent("passed_tests", "total_tests"))


def weekly_overview(log_df: DataFrame, today: date) -> DataFrame:
    """Summarise the last week's results overall and by test type, table and day in a single scan of the log.

    In the table and daily breakdowns, the failure rate covers all non-passing results, including errors.
    """
    overall_labels = f"'Overall DQ Statistics', 'Last {WEEK_DAYS} Days'"
    breakdowns_sql = (
        f"stack(4, {overall_labels}, 'Test Type Breakdown', test_type, 'Table Breakdown', table_name,"
        " 'Daily Trend', string(test_date)) AS (metric_type, time_period)"
    )
    # A null result is not counted, but guarantees an overall row for a week with no tests.
    placeholder_df = log_df.sparkSession.sql(f"SELECT {overall_labels}, string(NULL)")
    stacked_df = (
        _filter_recent(log_df, today, WEEK_DAYS)
        .selectExpr(breakdowns_sql, "result")
        .union(placeholder_df)
    )
    failure_rate = when(
        col("metric_type").isin("Table Breakdown", "Daily Trend"),
        expr("bround(100 - success_rate, 2)"),
    ).otherwise(percent("failed_tests", "total_tests"))
    columns = {
        "failed_tests": "IF(metric_type = 'Daily Trend', total_tests - passed_tests, failed_tests)",
        "overall_success_rate": "success_rate",
        "overall_failure_rate": failure_rate,
    }
    summary_df = _aggregate_results(stacked_df, "metric_type", "time_period")
    return summary_df.select(
        "metric_type",
        "time_period",
        "total_tests",
        "passed_tests",
        *aliased_columns(columns),
    )


def monthly_trends(log_df: DataFrame, today: date) -> DataFrame:
    """Summarise daily success rates and their volatility by table over a month, and last week's rate by test type."""
    daily_rates_df = _aggregate_results(
        _filter_recent(log_df, today, MONTH_DAYS),
        "test_date",
        "table_name",
        "test_type",
    )
    table_aggs = {
        "avg_success_rate": "avg(success_rate)",
        "min_success_rate": "min(success_rate)",
        "max_success_rate": "max(success_rate)",
        "success_rate_volatility": "stddev_samp(success_rate)",
        "days_checked": "count(DISTINCT test_date)",
    }
    table_stats_df = daily_rates_df.groupBy(
        lit("table_performance").alias("data_type"), "table_name"
    ).agg(*aliased_columns(table_aggs))
    test_type_stats_df = _aggregate_results(
        _filter_recent(log_df, today, WEEK_DAYS), "test_type"
    ).selectExpr(
        "'check_type_performance' AS data_type",
        "test_type AS table_name",
        *(
            f"success_rate AS {statistic}_success_rate"
            for statistic in ("avg", "min", "max")
        ),
        "0D AS success_rate_volatility",
        "total_tests AS days_checked",
    )
    rating = rate_by_lower_bound("avg_success_rate", RATING_FLOORS_PCT, "critical")
    return table_stats_df.unionByName(test_type_stats_df).withColumn(
        "overall_quality_rating", rating
    )


def table_statistics(
    log_df: DataFrame, today: date, days: int = WEEK_DAYS
) -> DataFrame:
    """Aggregate recent results by table and test type, ranked within each table by descending success rate."""
    rank_window = Window.partitionBy("table_name").orderBy(
        desc("success_rate"), "test_type"
    )
    summary_df = _aggregate_results(
        _filter_recent(log_df, today, days), "table_name", "test_type"
    )
    return summary_df.withColumn("rank_no", row_number().over(rank_window))


def find_incidents(log_df: DataFrame) -> DataFrame:
    """Group each check's consecutive failed runs into incidents, with the time until the next passing run, if any."""
    check_keys = ["table_name", "column_name", "test_type"]
    runs_df = (
        log_df.where("result IN ('PASS', 'FAIL')")
        .groupBy(*check_keys, "test_time")
        .agg(expr("bool_or(result = 'FAIL') AS failed"))
    )
    columns = {
        "opened_at": "run_start",
        "failed_runs": "moments",
        "fixed_at": "followed_at",
        "seconds_to_fix": seconds_between("run_start", "followed_at"),
    }
    return find_flagged_runs(runs_df, check_keys, "test_time", "failed").select(
        *check_keys, *aliased_columns(columns)
    )


def dq_dashboard_week(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarise last week's quality log overall and by test type, table and day."""
    return weekly_overview(read_source(spark, data_dir, QUALITY_LOG), as_of.date())


def dq_dashboard_month(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Report 30-day quality trends by table and last week's success rate by test type."""
    return monthly_trends(read_source(spark, data_dir, QUALITY_LOG), as_of.date())


def dq_table_statistics(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    days: int = WEEK_DAYS,
) -> DataFrame:
    """Rank each table's test types by success rate over the last ``days`` days to identify problem areas."""
    return table_statistics(
        read_source(spark, data_dir, QUALITY_LOG), as_of.date(), days
    )


def dq_time_to_fix(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the incidents (consecutive failures of a check) in the quality log and their time to resolution."""
    return find_incidents(read_source(spark, data_dir, QUALITY_LOG))
