"""Warehouse inventory: the largest tables and orphaned data folders."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, desc

from wattshed.functions.numbers import format_bytes
from wattshed.functions.sql import literal
from wattshed.operators.shaping import rank_top_n
from wattshed.session import map_concurrently, create_literal_df
from wattshed.sources.history import ingest_historical_sources
from wattshed.storage import Table, Warehouse
from wattshed.storage.files import FileStore
from wattshed.storage.table import LOAD_COLUMN


def get_largest_tables(warehouse: Warehouse, count: int = 10) -> DataFrame:
    """Return the ``count`` largest tables with their row count, number of dated monthly partitions and size."""

    def get_table_stats(table: Table) -> tuple:
        layout = table.layout
        footprints = table.footprints()
        month_count = (
            len(footprints.keys() - {layout.undated})
            if layout.derived_column == "month"
            else 0
        )
        total_bytes = sum(footprint.bytes for footprint in footprints.values())
        return table.layer, table.name, table.read().count(), month_count, total_bytes

    stats_df = create_literal_df(
        warehouse.spark,
        map_concurrently(warehouse.spark, get_table_stats, warehouse.tables()),
        "layer string, table_name string, row_count bigint, month_count int, total_bytes bigint",
    ).withColumn("readable_size", format_bytes("total_bytes"))
    order = [desc("total_bytes"), asc("table_name"), asc("layer")]
    return rank_top_n(stats_df, count, order, "size_rank").select(
        *stats_df.columns, "size_rank"
    )


def unused_folders(warehouse: Warehouse) -> list[str]:
    """List orphaned data folders, either superseded by a later run or left by an interrupted one.

    A run only deletes what it wrote itself, so these need manual cleanup. In-progress loads are also
    listed, so call this only when no jobs are running.
    """
    referenced = {
        folder
        for table in warehouse.tables()
        for paths in table.partitions().values()
        for folder in paths
    }
    referenced_parents = {folder.rpartition("/")[0] for folder in referenced}

    def list_subfolders(folder: str, marker: str) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in warehouse.files.names(folder)
            if marker in name
        ]

    table_folders = [
        f"{warehouse.root}/{layer}/{name}" for layer, name in warehouse.entries()
    ]
    loads = [
        load
        for folder in table_folders
        for load in list_subfolders(folder, f"{LOAD_COLUMN}=")
    ]
    folders = [
        folder
        for load in loads
        for folder in (
            list_subfolders(load, "=") if load in referenced_parents else [load]
        )
    ]
    return [folder for folder in folders if folder not in referenced]


def record_leftover_folders(
    warehouse: Warehouse, folders: Sequence[str], as_of: datetime
) -> DataFrame:
    """Note in ``audit.leftover_folders`` those of ``folders`` that it lacks, and return the notes on all of them.

    A note has the ``folder``, its ``files`` and ``bytes``, and when it was ``noted_at``.
    """
    spark = warehouse.spark
    audit_table = warehouse.table("audit", "leftover_folders")
    folders_df = create_literal_df(
        spark, [(folder,) for folder in folders], "folder string"
    )
    unrecorded_df = (
        folders_df.join(audit_table.read(), "folder", "left_anti")
        if audit_table.exists()
        else folders_df
    )
    folder_sizes = [
        (folder, *FileStore(spark, folder).footprint([folder]))
        for (folder,) in unrecorded_df.collect()
    ]
    if folder_sizes or not audit_table.exists():
        sizes_df = create_literal_df(
            spark, folder_sizes, "folder string, files bigint, bytes bigint"
        )
        audit_table.append(
            sizes_df.selectExpr("*", f"{literal(as_of)} AS noted_at").coalesce(1)
        )
    return audit_table.read().join(folders_df, "folder", "left_semi")


def table_inventory(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    count: int = 10,
) -> DataFrame:
    """Ingest any missing sources, then report storage usage for the warehouse's largest tables."""
    warehouse = warehouse or Warehouse.scratch(spark)
    ingest_historical_sources(warehouse, data_dir)
    return get_largest_tables(warehouse, count)
