"""Warehouse administration commands. Unlike jobs, they operate on any tables the warehouse contains."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattshed.defaults import AS_OF
from wattshed.maintenance import compaction, inventory
from wattshed.maintenance.backup import (
    BACKUP_RETENTION_COUNT,
    BackupError,
    BackupStore,
    read_source_tables,
    snapshot_warehouse_tables,
)
from wattshed.quality.audit import audit
from wattshed.quality.catalogue import sync_catalogue
from wattshed.session import create_literal_df
from wattshed.sources.csv_files import load_seeds, read_csv_lines
from wattshed.sources.tables import list_sources
from wattshed.storage import Warehouse, catalog
from wattshed.streaming.recovery import recover_topic_loads
from wattshed.streaming.topics import KNOWN_TOPICS

log = logging.getLogger(__name__)


def sql(warehouse: Warehouse, query: str) -> DataFrame:
    """Run a Spark SQL query that references stored tables and views as {layer.name}."""
    return warehouse.sql(query)


def register(
    warehouse: Warehouse, *, prefix: str = "", names: Sequence[str] | None = None
) -> DataFrame:
    """Register all tables and views, or those given as layer.name, as Spark catalog views that reflect every load."""
    return _single_column_df(
        warehouse.spark, "view_name", catalog.register(warehouse, prefix, names)
    )


def upload(warehouse: Warehouse, folder: str) -> DataFrame:
    """Load device type, device and location CSV files from a folder, and list the rejected lines."""
    return load_seeds(warehouse, read_csv_lines(warehouse.spark, folder)).read()


def backup(
    warehouse: Warehouse,
    store: str,
    as_of: datetime,
    *,
    data_dir: str | None = None,
    keep: int = BACKUP_RETENTION_COUNT,
) -> DataFrame:
    """Create a dated, verified backup of all tables, and retain only the most recent backups.

    With ``data_dir``, the backup also includes sources not yet landed in the warehouse. Expired backups are recorded
    in ``audit.leftover_folders``.
    """
    snapshots = snapshot_warehouse_tables(warehouse)
    if data_dir:
        unlanded_sources = set(list_sources(warehouse.spark, data_dir)) - {
            snapshot.name for snapshot in snapshots
        }
        snapshots += read_source_tables(
            warehouse.spark, data_dir, sorted(unlanded_sources)
        )
    if not snapshots:
        raise BackupError(
            f"{warehouse.root} holds no table, and an empty backup would push out a good one."
        )
    backup_store = BackupStore(warehouse.spark, store)
    report_df = backup_store.back_up(snapshots, as_of, keep)
    if expired_folders := backup_store.unused_folders():
        inventory.record_leftover_folders(warehouse, expired_folders, as_of)
    return report_df


def restore(
    warehouse: Warehouse, store: str, *, name: str | None = None, force: bool = False
) -> DataFrame:
    """Restore missing or changed tables from a backup (the latest by default); with force, restore all tables."""
    report_df = BackupStore(warehouse.spark, store).restore(warehouse, name, force)
    if streams := warehouse.streams():
        log.warning(
            "These streams won't repeat what they loaded after the backup; see 'recover': %s",
            streams,
        )
    return report_df


def recover(
    warehouse: Warehouse,
    store: str,
    data_dir: str,
    *,
    tables: Sequence[str] | None = None,
    name: str | None = None,
) -> DataFrame:
    """Restore all tables loaded from topics, or those given as layer.name, and replay their missing messages."""
    specs_by_table = {f"{spec.layer}.{spec.table}": spec for spec in KNOWN_TOPICS}
    if unknown_tables := set(tables or ()) - specs_by_table.keys():
        raise ValueError(
            f"No known topic feeds {sorted(unknown_tables)}; choose from {sorted(specs_by_table)}."
        )
    selected_specs = [specs_by_table[table] for table in tables or specs_by_table]
    return recover_topic_loads(
        warehouse, BackupStore(warehouse.spark, store), data_dir, selected_specs, name
    )


def backups(spark: SparkSession, store: str) -> DataFrame:
    """List the complete backups, oldest first."""
    return _single_column_df(spark, "backup_name", BackupStore(spark, store).names())


def compact(
    warehouse: Warehouse,
    table: str,
    *,
    partitions: Sequence[int] | None = None,
    target_file_bytes: int = compaction.TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact small files in a table, given as layer.name, or in selected partitions."""
    return compaction.compact(warehouse.find(table), partitions, target_file_bytes)


def truncate(warehouse: Warehouse, table: str) -> DataFrame:
    """Remove all rows of a table, given as layer.name, but keep its schema."""
    target_table = warehouse.find(table)
    target_table.truncate()
    return target_table.read()


def unused_folders(
    warehouse: Warehouse, *, store: str | None = None, as_of: datetime = AS_OF
) -> DataFrame:
    """List unreferenced folders and their sizes in the warehouse and, optionally, a backup store."""
    expired_folders = (
        BackupStore(warehouse.spark, store).unused_folders() if store else []
    )
    return inventory.record_leftover_folders(
        warehouse, [*inventory.unused_folders(warehouse), *expired_folders], as_of
    )


def _single_column_df(
    spark: SparkSession, column: str, values: Iterable[str]
) -> DataFrame:
    return create_literal_df(spark, [(value,) for value in values], f"{column} string")


COMMANDS = {
    command.__name__: command
    for command in (
        sql,
        register,
        upload,
        audit,
        sync_catalogue,
        backup,
        restore,
        recover,
        backups,
        compact,
        truncate,
        unused_folders,
    )
}
