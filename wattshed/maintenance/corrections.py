"""Delete or update rows that match a condition. Partitions with no matching rows are left untouched."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wattshed.functions.sql import quote
from wattshed.incremental.strategies import get_affected_partitions
from wattshed.sources.history import resolve_table
from wattshed.sources.tables import READINGS
from wattshed.storage import Partition, Table, Warehouse

# Readings from meters that had no power supply or recorded no energy.
INVALID_READINGS_FILTER = "voltage < 180 OR energy_kwh <= 0"

# Some gateways send the power factor as a percentage.
POWER_FACTOR_IS_PERCENTAGE = "power_factor BETWEEN 50 AND 100"
PERCENTAGE_CORRECTION = {
    "power_factor": "power_factor / 100",
    "raw_data": "'corrected'",
}


def delete_where(table: Table, condition: str) -> set[Partition]:
    """Delete rows where the SQL ``condition`` is true, and return the affected partitions."""
    return _rewrite_matching(
        table, condition, lambda df: df.where(f"({condition}) IS NOT TRUE")
    )


def update_where(
    table: Table, condition: str, assignments: Mapping[str, str]
) -> set[Partition]:
    """Set columns to SQL expressions where ``condition`` is true, and return the partitions with matches.

    The condition and expressions are evaluated against pre-update values. A row whose timestamp changes moves to
    the corresponding partition.
    """
    column_types = dict(table.read().dtypes)
    if unknown_columns := assignments.keys() - column_types.keys():
        raise ValueError(f"{table} has no column {sorted(unknown_columns)}.")
    update_exprs = {
        column: expr(
            f"IF({condition}, CAST({value} AS {column_types[column]}), {quote(column)})"
        )
        for column, value in assignments.items()
    }
    return _rewrite_matching(table, condition, lambda df: df.withColumns(update_exprs))


def _rewrite_matching(
    table: Table, condition: str, transform: Callable[[DataFrame], DataFrame]
) -> set[Partition]:
    affected_partitions = get_affected_partitions(table, table.read().where(condition))
    if affected_partitions:
        table.rewrite(affected_partitions, transform).sweep()
    return affected_partitions


def delete_rows_where(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    table_name: str = READINGS,
    condition: str = INVALID_READINGS_FILTER,
) -> DataFrame:
    """Delete a table's matching rows (default: invalid readings) and return the remaining rows."""
    table = resolve_table(warehouse or Warehouse.scratch(spark), data_dir, table_name)
    delete_where(table, condition)
    return table.read()


def update_rows_where(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    table_name: str = READINGS,
    condition: str = POWER_FACTOR_IS_PERCENTAGE,
    assignments: Mapping[str, str] = PERCENTAGE_CORRECTION,
) -> DataFrame:
    """Update a table's matching rows (default: power factors sent as percentages) and return all rows."""
    table = resolve_table(warehouse or Warehouse.scratch(spark), data_dir, table_name)
    update_where(table, condition, assignments)
    return table.read()
