"""Built-in source table checks, with one report per data quality dimension."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from wattshed.functions.json import is_json_object
from wattshed.functions.numbers import percent, check_tolerance, pass_or_fail
from wattshed.functions.sql import literal, aliased_columns, quote
from wattshed.operators.shaping import aggregate_to_rows, union_by_name
from wattshed.plans.feeds import MARKET, RIVER
from wattshed.quality import checks
from wattshed.quality.checks import (
    DEFAULT_TOLERANCE_PCT,
    Check,
    run_checks,
    get_required_tables,
)
from wattshed.session import create_literal_df
from wattshed.sources.tables import (
    DEVICES,
    DEVICE_UPDATES,
    JOB_RUNS,
    LANDING_LAYERS,
    LOCATIONS,
    MARKET_DATA,
    PRICE_RESPONSES,
    READINGS,
    RIVER_FLOW,
    WEATHER,
    read_source,
    read_sources,
)

# Minimum uniqueness or referential integrity percentage, after rounding, for a ratio check to pass.
RATIO_FLOOR_PCT = 99

IDENTIFIERS = (
    (DEVICES, "device_id"),
    (DEVICES, "device_name"),
    (LOCATIONS, "location_id"),
    (WEATHER, "weather_id"),
    (DEVICE_UPDATES, "serial_number"),
    (JOB_RUNS, "run_id"),
)

BUSINESS_KEYS = {
    READINGS: ("device_id", "timestamp"),
    RIVER_FLOW: RIVER.key,
    MARKET_DATA: MARKET.key,
    DEVICE_UPDATES: ("device_id", "updated_at"),
}

# Each entry is (child table, foreign key column, parent table).
FOREIGN_KEYS = (
    (READINGS, "device_id", DEVICES),
    (DEVICE_UPDATES, "device_id", DEVICES),
    (READINGS, "location_id", LOCATIONS),
    (DEVICES, "location_id", LOCATIONS),
    (WEATHER, "location_id", LOCATIONS),
)

# The inclusive bounds of each measure.
VALUE_RANGES = {
    READINGS: {
        "energy_kwh": (0, 10_000),
        "voltage": (180, 250),
        "power_factor": (0.5, 1),
        "temperature": (-50, 100),
        "humidity": (0, 100),
    },
    RIVER_FLOW: {
        "water_level_m": (0, 1_000),
        "flow_rate_m3_s": (0, 10_000),
        "power_output_mw": (0, 10_000),
    },
    MARKET_DATA: {"price_eur_mwh": (0, 10_000), "volume_mwh": (0, 100_000)},
    WEATHER: {"temperature_c": (-50, 60)},
}

FORMATS = (
    checks.format_check(WEATHER, "weather_id", pattern="WX-[0-9]{9}"),
    checks.format_check(DEVICE_UPDATES, "serial_number", pattern="[0-9]{10}"),
    checks.format_check(
        LOCATIONS, "timezone", pattern="UTC|[A-Z][A-Za-z_]*/[A-Z][A-Za-z_]*"
    ),
    checks.format_check(READINGS, "raw_data", rule=is_json_object("raw_data")),
    checks.date_format(PRICE_RESPONSES, "request_date"),
)

# Business rules can span columns, so they are identified by rule name instead of column name.
BUSINESS_RULES = (
    checks.business_rule(READINGS, "positive_energy", "energy_kwh > 0"),
    checks.business_rule(READINGS, "not_from_future", "timestamp <= received_at"),
    checks.business_rule(
        DEVICES, "serviced_after_install", "last_maintenance_date >= installation_date"
    ),
    checks.business_rule(
        DEVICE_UPDATES,
        "next_service_later",
        "next_maintenance_date > last_maintenance_date",
    ),
    checks.business_rule(
        DEVICE_UPDATES, "updated_after_created", "updated_at >= created_at"
    ),
    checks.business_rule(JOB_RUNS, "ends_after_start", "end_date >= start_date"),
)


def count_by_range(
    table: str, df: DataFrame, ranges: Mapping[str, tuple[float, float]]
) -> DataFrame:
    """Count null, below-range, above-range and in-range values for each column in ``ranges``."""
    return aggregate_to_rows(
        df,
        [
            {
                "table_name": literal(table),
                "column_name": literal(column),
                "total_rows": "count(*)",
                "null_rows": f"count(*) - count({quote(column)})",
                "below_rows": f"count_if({quote(column)} < {literal(low)})",
                "above_rows": f"count_if({quote(column)} > {literal(high)})",
                "valid_rows": f"count_if({quote(column)} BETWEEN {literal(low)} AND {literal(high)})",
            }
            for column, (low, high) in ranges.items()
        ],
    )


def profile_columns(
    table: str, df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute counts, mean, min, max and sample standard deviation of ``columns`` (default: all double columns)."""
    columns = columns or [name for name, dtype in df.dtypes if dtype == "double"]
    return aggregate_to_rows(
        df,
        [
            {
                "table_name": literal(table),
                "column_name": literal(column),
                "total_rows": "count(*)",
                "non_null_rows": f"count({quote(column)})",
                "avg_value": f"double(avg({quote(column)}))",
                "min_value": f"double(min({quote(column)}))",
                "max_value": f"double(max({quote(column)}))",
                "stddev_value": f"stddev_samp({quote(column)})",
            }
            for column in columns
        ],
    )


def _run_source_checks(
    spark: SparkSession, data_dir: str, selected_checks: Sequence[Check]
) -> DataFrame:
    return run_checks(
        spark,
        read_sources(spark, data_dir, get_required_tables(selected_checks)),
        selected_checks,
    )


def dq_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the completeness of each landing table column; a column passes if it is at least 95% non-null."""
    tables = read_sources(spark, data_dir, LANDING_LAYERS)
    completeness_checks = [
        checks.completeness(name, column)
        for name, df in tables.items()
        for column in df.columns
    ]
    metrics = {
        "non_null_rows": "valid_rows",
        "null_rows": "invalid_rows",
        "completeness_pct": percent("valid_rows", "total_rows"),
    }
    results = run_checks(spark, tables, completeness_checks)
    return results.select(
        "table_name", "column_name", "total_rows", *aliased_columns(metrics), "result"
    )


def dq_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check identifier columns for duplicates, which would cause join fan-out.

    Reports a strict result and a result with 1% tolerance. Every null counts as a duplicate.
    """
    results = _run_source_checks(
        spark,
        data_dir,
        [checks.uniqueness(table, column) for table, column in IDENTIFIERS],
    )
    metrics = {
        "unique_values": "valid_rows",
        "duplicate_rows": "invalid_rows",
        "uniqueness_pct": percent("valid_rows", "total_rows"),
        "strict_result": "result",
    }
    report = results.select(
        "table_name", "column_name", "total_rows", *aliased_columns(metrics)
    )
    return report.withColumn(
        "ratio_result", pass_or_fail(f"uniqueness_pct >= {RATIO_FLOOR_PCT}")
    )


def dq_no_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows beyond the first per business key in each large table, treating nulls as equal."""
    results = _run_source_checks(
        spark,
        data_dir,
        [checks.no_duplicates(table, key) for table, key in BUSINESS_KEYS.items()],
    )
    metrics = {
        "unique_rows": "valid_rows",
        "surplus_rows": "invalid_rows",
        "max_copies": "max_copies",
        "uniqueness_pct": percent("valid_rows", "total_rows"),
    }
    return results.select(
        "table_name", "total_rows", *aliased_columns(metrics), "result"
    )


def dq_referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows that reference an unknown device or location and would be dropped by inner joins."""
    results = _run_source_checks(
        spark, data_dir, [checks.referential_integrity(*fk) for fk in FOREIGN_KEYS]
    )
    foreign_keys = create_literal_df(
        spark,
        FOREIGN_KEYS,
        "table_name string, column_name string, parent_table string",
    )
    metrics = {
        "null_rows": "unknown_rows",
        "orphan_rows": "invalid_rows",
        "orphan_keys": "failing_keys",
        "integrity_pct": percent("valid_rows", "total_rows"),
    }
    return (
        results.join(foreign_keys, ["table_name", "column_name"])
        .select(
            *foreign_keys.columns, "total_rows", "valid_rows", *aliased_columns(metrics)
        )
        .withColumn("result", pass_or_fail(f"integrity_pct >= {RATIO_FLOOR_PCT}"))
    )


def dq_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, below-range and above-range values for each measure to help identify the type of fault.

    Reports a strict result and a result with 5% tolerance.
    """
    counts = union_by_name(
        count_by_range(table, read_source(spark, data_dir, table), ranges)
        for table, ranges in VALUE_RANGES.items()
    )
    invalid_count = "total_rows - valid_rows"
    return counts.withColumns(
        {
            "error_pct": percent(invalid_count, "total_rows"),
            "strict_result": check_tolerance(invalid_count, "total_rows", 0),
            "tolerant_result": check_tolerance(
                invalid_count, "total_rows", DEFAULT_TOLERANCE_PCT
            ),
        }
    )


def dq_format_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed IDs, time zones, gateway JSON payloads and date strings."""
    return _run_source_checks(spark, data_dir, FORMATS).select(
        "table_name",
        "column_name",
        "total_rows",
        "valid_rows",
        "invalid_rows",
        "unknown_rows",
        "error_pct",
        "result",
    )


def dq_business_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that can't be true, such as a run that ends before it starts.

    Rows in which a null leaves a rule open are counted apart. They only fail the strict consistency verdict.
    """
    result_columns = {
        "business_result": "result",
        "consistency_result": check_tolerance(
            "total_rows - valid_rows", "total_rows", 0
        ),
    }
    results = _run_source_checks(spark, data_dir, BUSINESS_RULES).withColumnRenamed(
        "column_name", "rule_name"
    )
    return results.select(
        "rule_name",
        "table_name",
        "total_rows",
        "valid_rows",
        "invalid_rows",
        "unknown_rows",
        "error_pct",
        *aliased_columns(result_columns),
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for every measure, including out-of-range values."""
    tables = read_sources(spark, data_dir, (READINGS, RIVER_FLOW, MARKET_DATA, WEATHER))
    return union_by_name(profile_columns(name, df) for name, df in tables.items())
