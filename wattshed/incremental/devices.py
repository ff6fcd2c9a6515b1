"""Build a current-state table, an SCD Type 2 history and a diff from the device catalogue's change feed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from wattshed.defaults import AS_OF
from wattshed.functions.sql import all_not_null
from wattshed.incremental.loads import Load, get_pending_loads
from wattshed.incremental.strategies import (
    delete_and_insert,
    scd2_layout,
    filter_newer_than_target,
    merge_scd2,
    with_audit_columns,
)
from wattshed.operators.compare import diff_by_key
from wattshed.operators.dedup import first_per_key, newest_first
from wattshed.plans.raw import DEVICES_LAYOUT
from wattshed.sources.tables import DEVICES, DEVICE_UPDATES, read_source
from wattshed.storage import Table, Warehouse

# Attributes tracked over time, in tie-breaking order for updates with the same timestamp.
TRACKED_COLUMNS = (
    "status",
    "location_id",
    "power_rating_max",
    "last_maintenance_date",
    "device_name",
)

# Attributes shared by the saved device register and the catalogue.
COMPARED_COLUMNS = (
    "device_name",
    "location_id",
    "manufacturer",
    "model",
    "installation_date",
    "last_maintenance_date",
    "status",
)

_OUTPUT_COLUMNS = (
    "device_name",
    "location_id",
    "power_rating_max",
    "status",
    "last_maintenance_date",
)


def get_latest_updates(updates_df: DataFrame) -> DataFrame:
    """Return the latest update for each device, ignoring rows with a null ``device_id`` or ``updated_at``."""
    valid_df = updates_df.where(all_not_null("device_id", "updated_at"))
    tracked_df = valid_df.select(
        "device_id", *_OUTPUT_COLUMNS, "created_at", "updated_at"
    )
    return first_per_key(
        tracked_df,
        ["device_id"],
        [newest_first("updated_at"), *TRACKED_COLUMNS, "created_at"],
    )


def upsert_devices(
    target: Table, updates_df: DataFrame, load: Load, as_of: datetime
) -> None:
    """Upsert updates newer than the table-wide high-water mark. Late-arriving older updates are dropped."""
    changes_df = get_latest_updates(
        filter_newer_than_target(load.seen(updates_df), target, "updated_at")
    )
    delete_and_insert(
        target,
        with_audit_columns(changes_df, load.number, target.name, as_of),
        ["device_id"],
        load.batch,
    )


def snapshot_devices(history_table: Table, updates_df: DataFrame, load: Load) -> None:
    """Merge the catalogue's current state into the history table. Only this load's new updates can change it."""
    snapshot_df = (
        get_latest_updates(load.delivered(updates_df))
        .drop("created_at")
        .withColumn("snapshot_run", lit(load.number))
    )
    merge_scd2(history_table, snapshot_df, ["device_id"], "updated_at", load.batch)


def diff_register(register_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Diff the catalogue's current state against the saved register to find added, removed and changed devices."""
    saved_df = first_per_key(
        register_df.where(all_not_null("device_id")).select(
            "device_id", *COMPARED_COLUMNS
        ),
        ["device_id"],
        COMPARED_COLUMNS,
    )
    current_df = first_per_key(
        updates_df.where(all_not_null("device_id")).select(
            "device_id", "updated_at", *COMPARED_COLUMNS
        ),
        ["device_id"],
        [newest_first("updated_at"), *COMPARED_COLUMNS],
    )
    return diff_by_key(
        saved_df, current_df, ["device_id"], COMPARED_COLUMNS
    ).selectExpr(
        "device_id",
        "change_type",
        "changed_columns",
        "saved.status AS saved_status",
        "current.status AS current_status",
    )


def device_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    as_of: datetime = AS_OF,
    cutoffs: Sequence[datetime] = (),
) -> DataFrame:
    """Upsert each device's latest catalogue entry, with audit columns identifying the run that wrote it."""
    warehouse = warehouse or Warehouse.scratch(spark)
    target = warehouse.table("dds", "devices_current", DEVICES_LAYOUT)
    updates_df = read_source(spark, data_dir, DEVICE_UPDATES)
    for load in get_pending_loads(warehouse, target, updates_df, cutoffs):
        upsert_devices(target, updates_df, load, as_of)
    return target.read().drop("created_at")


def device_snapshot_history(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    cutoffs: Sequence[datetime] = (),
) -> DataFrame:
    """Maintain an SCD Type 2 history of the device catalogue, taking one snapshot per load."""
    warehouse = warehouse or Warehouse.scratch(spark)
    history_table = warehouse.table(
        "snapshots", "devices_history", scd2_layout(["device_id"])
    )
    updates_df = read_source(spark, data_dir, DEVICE_UPDATES)
    for load in get_pending_loads(warehouse, history_table, updates_df, cutoffs):
        snapshot_devices(history_table, updates_df, load)
    return history_table.read().select(
        "device_id", "valid_from", "valid_to", *_OUTPUT_COLUMNS, "snapshot_run"
    )


def device_table_diff(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compare the saved register with the catalogue by device ID.

    Writes the diff to ``audit.device_diff`` and the device count per change type to ``device_diff_totals``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    changes_df = diff_register(
        read_source(spark, data_dir, DEVICES),
        read_source(spark, data_dir, DEVICE_UPDATES),
    )
    diff_df = warehouse.table("audit", "device_diff").replace(changes_df).read()
    totals_df = diff_df.groupBy("change_type").agg(count("*").alias("devices"))
    warehouse.table("audit", "device_diff_totals").replace(totals_df)
    return diff_df
