"""Drop monthly partitions that are older than the retention period."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from wattshed.defaults import AS_OF
from wattshed.maintenance.inventory import record_leftover_folders, unused_folders
from wattshed.sources.history import resolve_table
from wattshed.sources.tables import READINGS
from wattshed.storage import Table, Warehouse
from wattshed.storage.scratch import materialize

log = logging.getLogger(__name__)

RETENTION_DAYS = 90


def find_expired_months(
    table: Table, as_of: datetime, retention_days: int = RETENTION_DAYS
) -> list[int]:
    """Return the monthly partitions that end before the retention cutoff. Undated rows never expire."""
    layout = table.layout
    if layout.derived_column != "month":
        raise ValueError(f"{table} is not partitioned by month.")
    cutoff = as_of - timedelta(days=retention_days)
    dated_partitions = table.partitions().keys() - {layout.undated}
    return sorted(
        month for month in dated_partitions if month < cutoff.year * 100 + cutoff.month
    )


def drop_expired_months(
    table: Table,
    as_of: datetime,
    retention_days: int = RETENTION_DAYS,
    *,
    dry_run: bool = True,
) -> list[int]:
    """Drop and return the months from :func:`find_expired_months` without scanning data. A dry run only lists them."""
    expired = find_expired_months(table, as_of, retention_days)
    if expired and not dry_run:
        table.drop_partitions(expired)
        if orphaned_folders := table.sweep():
            log.warning(
                "Dropped from %s, but left on storage as earlier runs wrote them: %s",
                table,
                orphaned_folders,
            )
    return expired


def retention_drop_partitions(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    table_name: str = READINGS,
    as_of: datetime = AS_OF,
    retention_days: int = RETENTION_DAYS,
    dry_run: bool = False,
) -> DataFrame:
    """Drop a table's monthly partitions that fall entirely before the retention cutoff.

    Returns each month's row counts before and after. A ``dry_run`` only marks expired months as 'to_drop'. Files in
    dropped partitions are deleted if this run wrote them, and otherwise recorded in ``audit.leftover_folders``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    table = resolve_table(warehouse, data_dir, table_name)

    def count_rows_by_month(output_col: str) -> DataFrame:
        return (
            table.read(with_period=True)
            .groupBy("month")
            .agg(count("*").alias(output_col))
        )

    counts_before = materialize(count_rows_by_month("rows_before"))
    expired = drop_expired_months(table, as_of, retention_days, dry_run=dry_run)
    if not dry_run and (orphaned_folders := unused_folders(warehouse)):
        record_leftover_folders(warehouse, orphaned_folders, as_of)
    action = when(
        col("month").isin(expired), "to_drop" if dry_run else "dropped"
    ).otherwise("kept")
    report = counts_before.withColumn("action", action).join(
        count_rows_by_month("rows_after"), "month", "left"
    )
    return report.fillna({"rows_after": 0})
