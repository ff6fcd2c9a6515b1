"""Operational reports: job runs, data freshness and reconciliation between layers."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, asc_nulls_last, broadcast, col, desc, expr, lit

from wattshed.defaults import AS_OF
from wattshed.functions.sql import (
    case_when,
    literal,
    aliased_columns,
    is_in,
    all_not_null,
)
from wattshed.functions.times import month_or_zero, seconds_between, whole_seconds
from wattshed.operators.shaping import union_by_name, rank_top_n
from wattshed.plans.detail import join_dimensions
from wattshed.plans.feeds import RIVER
from wattshed.plans.ods import (
    IS_INVALID_READING,
    load_valid_devices,
    load_valid_locations,
)
from wattshed.sources.tables import (
    JOB_RUNS,
    MARKET_DATA,
    READINGS,
    RIVER_FLOW,
    read_source,
)

RUN_STATES = ("success", "failed", "running", "queued")
MAX_FAILING_JOBS_LISTED = 5

# Reconciliation outcomes for a raw reading. The first matching condition applies.
_RECONCILIATION_CONDITIONS = {
    "failed_gate": "refused",
    "no_device": "active_rows IS NULL",
    "inactive_device": "active_rows = 0",
    "no_location": "location_rows IS NULL",
    "matched": "true",
}


def count_runs_by_state(runs: DataFrame) -> DataFrame:
    """Count runs by state, per job and overall, and rank the first few failing jobs in name order."""
    counts = {
        "total_runs": "count(*)",
        **{
            f"{state}_runs": f"count_if(state = {literal(state)})"
            for state in RUN_STATES
        },
        "other_runs": f"count_if(({is_in('state', RUN_STATES)}) IS NOT TRUE)",
    }
    job_counts = runs.groupBy(lit("job").alias("scope"), "dag_id").agg(
        *aliased_columns(counts)
    )
    totals = runs.select(
        *aliased_columns({"scope": "'total'", "dag_id": "'all'", **counts})
    )
    failing_jobs = runs.where("state = 'failed'").select("dag_id").distinct()
    ranked_failures = rank_top_n(
        failing_jobs, MAX_FAILING_JOBS_LISTED, [asc("dag_id")], "failing_rank"
    )
    return totals.unionByName(
        job_counts.join(broadcast(ranked_failures), "dag_id", "left"),
        allowMissingColumns=True,
    )


def compute_freshness(
    df: DataFrame, source_column: str, as_of: datetime, stale_after_seconds: int
) -> DataFrame:
    """Compute row count, data age and maximum ingestion delay per ``source_column`` value, up to ``as_of``."""
    metrics = {
        "row_count": "count(*)",
        "last_timestamp": "max(timestamp)",
        "age_seconds": seconds_between("max(timestamp)", literal(as_of)),
        "max_delay_seconds": whole_seconds("max(received_at - timestamp)"),
    }
    return (
        df.where(f"{all_not_null(source_column)} AND timestamp <= {literal(as_of)}")
        .groupBy(source_column)
        .agg(*aliased_columns(metrics))
        .withColumn("is_stale", col("age_seconds") > stale_after_seconds)
    )


def reconcile(
    raw_readings: DataFrame, devices: DataFrame, locations: DataFrame
) -> DataFrame:
    """Count readings dropped or duplicated between the raw and detail layers, by month and cause."""
    reading_totals = raw_readings.groupBy(
        *aliased_columns(
            {"month": month_or_zero("timestamp"), "refused": IS_INVALID_READING}
        ),
        "device_id",
        "location_id",
    ).agg(*aliased_columns({"readings": "count(*)", "energy_kwh": "sum(energy_kwh)"}))
    classified = join_dimensions(
        reading_totals,
        devices.groupBy("device_id").agg(
            expr("count_if(status = 'active') AS active_rows")
        ),
        locations.groupBy("location_id").agg(expr("count(*) AS location_rows")),
        "left",
        aggregated=True,
    ).withColumn("fate", case_when(_RECONCILIATION_CONDITIONS))
    fanout = "active_rows * location_rows"
    metrics = {
        "raw_rows": "sum(readings)",
        **{
            outcome: f"sum(IF(fate = {literal(outcome)}, readings, 0))"
            for outcome in _RECONCILIATION_CONDITIONS
        },
        "dds_rows": f"sum(IF(fate = 'matched', readings * {fanout}, 0))",
        "multiplied_rows": f"sum(IF(fate = 'matched', readings * ({fanout} - 1), 0))",
        "multiplied_kwh": f"sum(IF(fate = 'matched', energy_kwh * ({fanout} - 1), 0))",
    }
    return classified.groupBy("month").agg(*aliased_columns(metrics))


def run_status_report(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF, hours: int = 24
) -> DataFrame:
    """Summarize run states over the last ``hours`` hours, per job and overall, for on-call engineers.

    The first five failing jobs in name order are ranked for use in a short notification.
    """
    runs = read_source(spark, data_dir, JOB_RUNS)
    return count_runs_by_state(
        runs.where(f"start_date >= {literal(as_of - timedelta(hours=hours))}")
    )


def slowest_job_runs(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Return the slowest completed runs as candidates for tuning."""
    completed_runs = read_source(spark, data_dir, JOB_RUNS).where(
        all_not_null("start_date", "end_date")
    )
    duration_sql = "(end_date - start_date) DIV INTERVAL '0.001' SECOND AS duration_ms"
    run_durations = completed_runs.selectExpr(
        "run_id", "dag_id", "state", "start_date", duration_sql
    )
    return rank_top_n(run_durations, count, [desc("duration_ms"), asc("run_id")])


def latest_river_readings(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """Return the latest river readings and the table's row count as a quick health check of the stream."""
    river = read_source(spark, data_dir, RIVER_FLOW)
    tiebreakers = ("ges_name", "river_name", *RIVER.measures)
    timestamped = river.where(all_not_null("timestamp")).select(
        "timestamp", *tiebreakers
    )
    latest = rank_top_n(
        timestamped, count, [desc("timestamp"), *map(asc_nulls_last, tiebreakers)]
    )
    return latest.withColumn("table_rows", river.selectExpr("count(*)").scalar())


def data_freshness(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    stale_after_seconds: int = 86_400,
) -> DataFrame:
    """Report freshness per device, plant and trading zone to detect stale or late-arriving data."""

    def build_table_report(table: str, source_column: str) -> DataFrame:
        report = compute_freshness(
            read_source(spark, data_dir, table),
            source_column,
            as_of,
            stale_after_seconds,
        )
        device_sql, name_sql = (
            (source_column, "NULL")
            if source_column == "device_id"
            else ("NULL", source_column)
        )
        return report.selectExpr(
            f"{literal(table)} AS table_name",
            f"bigint({device_sql}) AS device_id",
            f"string({name_sql}) AS source_name",
            f"* EXCEPT ({source_column})",
        )

    return union_by_name(
        [
            build_table_report(READINGS, "device_id"),
            build_table_report(RIVER_FLOW, "ges_name"),
            build_table_report(MARKET_DATA, "trading_zone"),
        ]
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly row counts between the raw readings and the detail layer."""
    return reconcile(
        read_source(spark, data_dir, READINGS),
        load_valid_devices(spark, data_dir),
        load_valid_locations(spark, data_dir),
    )
