"""Data quality log with one row per check execution, used by the dashboards."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from wattshed.functions.sql import case_when, literal, aliased_columns
from wattshed.sources.tables import QUALITY_LOG, get_landing_layer
from wattshed.storage import Batch, Layout, Table, Warehouse

_LAYOUT = Layout.monthly("test_date", "test_date", "test_time", rebalance=True)


def get_quality_log(warehouse: Warehouse) -> Table:
    return warehouse.table(get_landing_layer(QUALITY_LOG), QUALITY_LOG, _LAYOUT)


def to_log_entries(results: DataFrame, checked_at_sql: str) -> DataFrame:
    """Map check results to the log schema, using the SQL expression ``checked_at_sql`` as the check timestamp."""
    error_message_sql = (
        "CASE WHEN result = 'PASS' THEN '' WHEN check_type = 'unknown' THEN 'The check type is not supported'"
        " WHEN result = 'ERROR' THEN 'The table, the column or the rule is not valid'"
        " WHEN total_rows = 0 THEN 'The table is empty'"
        " ELSE concat(failing_rows, ' of ', total_rows, ' rows fail') END"
    )
    columns = {
        "test_name": "concat(check_type, '_', column_name)",
        "test_date": f"CAST({checked_at_sql} AS DATE)",
        "test_time": checked_at_sql,
        "table_name": "table_name",
        "column_name": "column_name",
        "test_type": "check_type",
        "expected_value": "concat('<= ', tolerance_pct, '%')",
        "actual_value": "coalesce(concat(error_pct, '%'), '')",
        "result": "result",
        "severity": case_when(
            {"info": "result = 'PASS'", "warn": "result = 'FAIL'"}, "error"
        ),
        "error_message": error_message_sql,
    }
    return results.select(*aliased_columns(columns))


def append_to_log(
    warehouse: Warehouse,
    results: DataFrame,
    checked_at: datetime | str,
    batch: Batch | None = None,
) -> None:
    """Append check results to the log, creating it if needed. ``checked_at`` is a datetime or a column name."""
    checked_at_sql = (
        literal(checked_at) if isinstance(checked_at, datetime) else checked_at
    )
    get_quality_log(warehouse).append(to_log_entries(results, checked_at_sql), batch)
