"""Compact the small files produced by frequent loads."""

from __future__ import annotations

import math
from collections.abc import Collection

from pyspark.sql import DataFrame

from wattshed.functions.sql import aliased_columns
from wattshed.session import map_concurrently, create_literal_df
from wattshed.storage import Partition, Table
from wattshed.storage.files import FileStore

TARGET_FILE_BYTES = 256 * 1024**2

# Once a partition reaches this many folders, streaming jobs merge the smaller half of them.
MAX_FOLDERS_PER_PARTITION = 40


def compact(
    table: Table,
    partitions: Collection[Partition] | None = None,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Rewrite ``partitions`` (default: all) into sorted files of roughly the target size.

    Each partition is committed independently, and those at or below their target file count are skipped, so an
    interrupted run can resume. Concurrent streaming appends are safe. Returns ``partition``,
    ``files_before`` and ``files_after``.
    """
    before = {
        key: size
        for key, size in table.footprints().items()
        if partitions is None or key in partitions
    }
    target_file_counts = {
        key: max(1, math.ceil(size.bytes / target_file_bytes))
        for key, size in before.items()
    }

    def compact_partition(partition: Partition) -> None:
        table.merge_folders(
            table.partitions()[partition], target_file_counts[partition]
        )

    map_concurrently(
        table.spark,
        compact_partition,
        [key for key in before if before[key].files > target_file_counts[key]],
    )
    table.sweep()
    after = table.footprints()
    return create_literal_df(
        table.spark,
        [(key, size.files, after[key].files) for key, size in before.items()],
        "partition bigint, files_before bigint, files_after bigint",
    )


def merge_small_loads(table: Table) -> None:
    """Merge small load folders to bound the folder count of a table that is appended to on every batch.

    Large folders are skipped, so this is much cheaper than compacting the whole partition.
    """
    partitions = table.partitions() if table.exists() else {}
    for folders in partitions.values():
        if len(folders) >= MAX_FOLDERS_PER_PARTITION:
            file_store = FileStore(table.spark, folders[0])
            sizes = {folder: file_store.footprint([folder]).bytes for folder in folders}
            small_folders = sorted(folders, key=sizes.get)[: len(folders) // 2 + 1]
            table.merge_folders(
                small_folders,
                max(
                    1, math.ceil(sum(map(sizes.get, small_folders)) / TARGET_FILE_BYTES)
                ),
            )


def compact_river_months(
    table: Table, months: Collection[int] | None = None
) -> DataFrame:
    """Compact the river landing table and return each month's control totals and file counts."""
    file_counts = compact(table, months).withColumnRenamed("partition", "month")
    totals = {
        "row_count": "count(*)",
        "plant_count": "count(DISTINCT ges_name)",
        "first_time": "min(timestamp)",
        "last_time": "max(timestamp)",
        "power_sum": "sum(power_output_mw)",
    }
    return (
        table.read(months, with_period=True)
        .groupBy("month")
        .agg(*aliased_columns(totals))
        .join(file_counts, "month")
    )
