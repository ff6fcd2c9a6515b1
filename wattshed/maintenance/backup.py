"""Create and restore timestamped, verified table backups.

Each backup is a self-contained warehouse. It is added to the store's index only after every table has been
copied and verified, so an incomplete backup can never be restored.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wattshed.operators.compare import RowDifference, fingerprint, diff_rows
from wattshed.session import map_concurrently, create_literal_df, run_concurrently
from wattshed.sources.tables import get_landing_layer, read_as_stored
from wattshed.storage import Contents, Table, Warehouse
from wattshed.storage.files import VersionedDocument, FileStore

log = logging.getLogger(__name__)

BACKUP_RETENTION_COUNT = 7
NAME_PREFIX = "backup_local_"

_BACKUP_REPORT_SCHEMA = """
    table_name string, backup_name string, source_rows bigint, backup_rows bigint, verified boolean,
    backups_kept int, oldest_kept string"""
_RESTORE_REPORT_SCHEMA = """
    table_name string, backup_rows bigint, live_rows_before bigint, missing_rows bigint, extra_rows bigint,
    restored boolean, live_rows_after bigint"""


class BackupError(RuntimeError):
    """Raised when a copy fails verification or the requested backup doesn't exist."""


class BackupSource(NamedTuple):
    """A table to back up, with the layer and name to restore it to."""

    layer: str
    name: str
    contents: Contents


def snapshot_warehouse_tables(warehouse: Warehouse) -> list[BackupSource]:
    """Snapshot all warehouse tables so that later loads don't affect the backup."""
    return [
        BackupSource(table.layer, table.name, table.contents())
        for table in warehouse.tables()
    ]


def read_source_tables(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> list[BackupSource]:
    """Read the named sources for backup, including every column in their files."""
    source_dfs = map_concurrently(
        spark, lambda name: read_as_stored(spark, data_dir, name), names
    )
    return [
        BackupSource(get_landing_layer(name), name, Contents(df))
        for name, df in zip(names, source_dfs)
    ]


class BackupStore:
    """Manages the backups under a root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = str(root).rstrip("/")
        self._files = FileStore(spark, self._root)
        self._index = VersionedDocument(self._files, f"{self._root}/_index")

    def names(self) -> list[str]:
        """Return the names of completed backups, oldest first."""
        return sorted(self._folders())

    def open(self, name: str | None = None) -> Warehouse:
        """Open the named backup (default: the latest) as a warehouse."""
        folders = self._folders()
        name = name or max(folders, default=None)
        if name not in folders:
            raise BackupError(
                f"{self._root} holds no backup{f' named {name}' if name else ''}."
            )
        return Warehouse(self._spark, f"{self._root}/{folders[name]}")

    def back_up(
        self,
        sources: Sequence[BackupSource],
        taken_at: datetime,
        keep: int = BACKUP_RETENTION_COUNT,
    ) -> DataFrame:
        """Copy and verify ``sources``, retain the latest ``keep`` backups, and return one report row per table."""
        if keep < 1:
            raise ValueError("At least one backup must be kept.")
        name = f"{NAME_PREFIX}{taken_at:%Y%m%d_%H%M%S}"
        backup = Warehouse(self._spark, self._files.new_path(self._root, f"{name}."))
        row_counts = map_concurrently(
            self._spark, partial(_copy_and_verify, backup), sources
        )
        retained = self._register(name, backup.root, keep)
        report = [
            (source.name, name, *counts, True, len(retained), retained[0])
            for source, counts in zip(sources, row_counts)
        ]
        return create_literal_df(self._spark, report, _BACKUP_REPORT_SCHEMA)

    def restore(
        self,
        warehouse: Warehouse,
        name: str | None = None,
        force: bool = False,
        tables: Sequence[str] | None = None,
    ) -> DataFrame:
        """Restore tables that are missing or differ from the backup, or all tables if ``force`` is set.

        ``tables`` limits the restore to the given 'layer.name' tables, which must exist in the backup. Returns one
        report row per table.
        """
        backup = self.open(name)
        backup_tables = (
            backup.tables()
            if tables is None
            else [backup.find(table) for table in tables]
        )
        if missing := [str(table) for table in backup_tables if not table.exists()]:
            raise BackupError(f"{backup.root} holds no copy of {', '.join(missing)}.")
        report = map_concurrently(
            self._spark, partial(_restore_table, warehouse, force=force), backup_tables
        )
        return create_literal_df(self._spark, report, _RESTORE_REPORT_SCHEMA)

    def unused_folders(self) -> list[str]:
        """List expired and incomplete backup folders from earlier runs, which need manual cleanup."""
        unindexed = set(self._files.names(self._root)) - set(self._folders().values())
        return [
            f"{self._root}/{name}"
            for name in sorted(unindexed)
            if name.startswith(NAME_PREFIX)
        ]

    def _folders(self) -> dict[str, str]:
        return self._index.load() or {}

    def _register(self, name: str, path: str, keep: int) -> list[str]:
        """Add a verified backup to the index, expire all but the latest ``keep``, and return the retained names."""
        version = self._index.version()
        previous = self._index.load(version) or {}
        retained = dict(
            sorted({**previous, name: path.rpartition("/")[2]}.items())[-keep:]
        )
        self._index.save(retained, after=version)
        for folder in sorted(set(previous.values()) - set(retained.values())):
            if not self._files.remove_own(f"{self._root}/{folder}"):
                log.warning(
                    "%s has expired, but stays on storage as an earlier run wrote it",
                    folder,
                )
        return list(retained)


def _copy_and_verify(backup: Warehouse, original: BackupSource) -> tuple[int, int]:
    """Copy a table into the backup, verify its fingerprint, and return the source and backup row counts."""
    table = backup.table(original.layer, original.name)
    source_fingerprint, backup_fingerprint = run_concurrently(
        backup.spark,
        lambda: fingerprint(original.contents.rows),
        lambda: fingerprint(table.set_contents(original.contents).read()),
    )
    if backup_fingerprint != source_fingerprint:
        raise BackupError(
            f"The copy of {table} is {backup_fingerprint}, but its source is {source_fingerprint}."
        )
    return source_fingerprint.rows, backup_fingerprint.rows


def _restore_table(warehouse: Warehouse, saved: Table, force: bool) -> tuple:
    """Compare a live table with its backup, restore it if needed, and return its report row.

    Checksums identify the changed partitions, so only those need to be diffed row by row and rewritten.
    """
    live = warehouse.table(saved.layer, saved.name)
    backup_df = saved.read()
    live_df = live.salvage() if live.exists() else None
    if live_df is None or (live_df.dtypes, live.layout) != (
        backup_df.dtypes,
        saved.layout,
    ):
        counts = backup_df.count(), 0 if live_df is None else live_df.count()
        difference = counts if live_df is None else diff_rows(backup_df, live_df)
        live.set_contents(saved.contents()).sweep()
        return saved.name, *counts, *difference, True, live.read().count()

    fingerprint_partitions = partial(
        fingerprint, section=saved.layout.partition_value()
    )
    expected, actual = map_concurrently(
        warehouse.spark, fingerprint_partitions, [backup_df, live_df]
    )
    changed = expected.differing_sections(actual) | (
        live.partitions().keys() - saved.partitions().keys()
    )
    difference = (
        diff_rows(saved.read(changed), live.salvage(changed))
        if changed
        else RowDifference(0, 0)
    )
    if force:
        live.set_contents(saved.contents()).sweep()
    elif changed:
        live.set_contents(
            saved.contents(changed), kept=actual.sections.keys() - changed
        ).sweep()
    return (
        saved.name,
        expected.rows,
        actual.rows,
        *difference,
        force or bool(changed),
        live.read().count(),
    )
