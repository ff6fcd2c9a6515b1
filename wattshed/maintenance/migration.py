"""Schema migrations and table renames. Data is rewritten at most once, regardless of the number of changes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattshed.functions.sql import quote
from wattshed.sources.history import get_landing_table, resolve_table
from wattshed.sources.tables import READINGS
from wattshed.storage import Batch, Contents, Layout, Table, Warehouse


def _get_column_index(df: DataFrame, column: str) -> int:
    if column not in df.columns:
        raise ValueError(f"There is no column {column!r} among {df.columns}.")
    return df.columns.index(column)


@dataclass(frozen=True)
class AddColumn:
    """Add a column, null for existing rows, positioned ``after`` the given column or last by default."""

    name: str
    type_name: str
    after: str | None = None

    def apply(self, df: DataFrame) -> DataFrame:
        if self.name in df.columns:
            raise ValueError(f"The column {self.name!r} exists already.")
        columns = [quote(column) for column in df.columns]
        position = _get_column_index(df, self.after) + 1 if self.after else len(columns)
        columns.insert(
            position, f"CAST(NULL AS {self.type_name}) AS {quote(self.name)}"
        )
        return df.selectExpr(*columns)


@dataclass(frozen=True)
class DropColumn:
    name: str

    def apply(self, df: DataFrame) -> DataFrame:
        _get_column_index(df, self.name)
        return df.drop(self.name)


@dataclass(frozen=True)
class ChangeType:
    """Cast a column to a new type. Values that can't be cast become null instead of failing the migration."""

    name: str
    type_name: str

    def apply(self, df: DataFrame) -> DataFrame:
        _get_column_index(df, self.name)
        return df.withColumn(self.name, col(quote(self.name)).try_cast(self.type_name))


@dataclass(frozen=True)
class RenameColumn:
    name: str
    new_name: str

    def apply(self, df: DataFrame) -> DataFrame:
        _get_column_index(df, self.name)
        return df.withColumnRenamed(self.name, self.new_name)


@dataclass(frozen=True)
class RenameTable:
    new_name: str


Change = AddColumn | DropColumn | ChangeType | RenameColumn | RenameTable

CHANGE_KINDS = {
    "add_column": AddColumn,
    "drop_column": DropColumn,
    "change_type": ChangeType,
    "rename_column": RenameColumn,
    "rename_table": RenameTable,
}

READINGS_MIGRATION = (
    AddColumn("quality_note", "string", after="energy_kwh"),
    DropColumn("raw_data"),
    ChangeType("humidity", "tinyint"),
    RenameTable("energy_readings"),
)


def parse_change(text: str) -> Change:
    """Parse a change from its kind and arguments, such as 'change_type humidity tinyint'."""
    kind, *arguments = text.split()
    if kind not in CHANGE_KINDS:
        raise ValueError(f"Unknown change {kind!r}; choose from {tuple(CHANGE_KINDS)}.")
    return CHANGE_KINDS[kind](*arguments)


def resolve_final_name(table: Table, changes: Sequence[Change]) -> str:
    """Return the name of ``table`` after applying ``changes``."""
    return next(
        (
            change.new_name
            for change in changes[::-1]
            if isinstance(change, RenameTable)
        ),
        table.name,
    )


def migrate(warehouse: Warehouse, table: Table, changes: Sequence[Change]) -> Table:
    """Apply ``changes`` in order and return the migrated table.

    The new table is committed before the old one is dropped, so one of them is always readable. If a run is
    interrupted between the two steps, the next run completes the migration.
    """
    column_changes = [
        change for change in changes if not isinstance(change, RenameTable)
    ]
    df, layout, batches = table.contents()
    for change in column_changes:
        df = change.apply(df)
        layout = _follow(layout, change)

    target = warehouse.table(table.layer, resolve_final_name(table, changes), layout)
    if target.name == table.name:
        if column_changes:
            target.replace(df).sweep()
    elif not column_changes:
        table.rename(target)
    else:
        migration_batch = Batch(f"migration of {table}", table.version())
        if not target.exists():
            target.set_contents(Contents(df, layout, [*batches, migration_batch]))
        elif not target.has_taken(migration_batch):
            raise ValueError(f"{target} exists already.")
        table.drop()
        table.sweep()
    return target


def _follow(layout: Layout, change: Change) -> Layout:
    """Return ``layout`` updated for any column that ``change`` renames or drops."""
    if not isinstance(change, RenameColumn | DropColumn):
        return layout
    new_name = change.new_name if isinstance(change, RenameColumn) else None
    if new_name is None and change.name in (layout.time_column, layout.partition_by):
        raise ValueError(
            f"The table is partitioned by {change.name!r}, which can't be dropped."
        )

    def remap_column(column: str | None) -> str | None:
        return new_name if column == change.name else column

    return replace(
        layout,
        partition_by=remap_column(layout.partition_by),
        time_column=remap_column(layout.time_column),
        sort_by=tuple(filter(None, map(remap_column, layout.sort_by))),
        bloom_filters=tuple(filter(None, map(remap_column, layout.bloom_filters))),
    )


def schema_migration(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    table_name: str = READINGS,
    changes: Sequence[Change] = READINGS_MIGRATION,
) -> DataFrame:
    """Migrate a table and return its rows. By default, migrates the readings to their more compact schema.

    The migration is skipped if an earlier run has already renamed the table.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    table = (
        warehouse.find(table_name)
        if "." in table_name
        else get_landing_table(warehouse, table_name)
    )
    migrated = warehouse.table(table.layer, resolve_final_name(table, changes))
    if table.exists() or not migrated.exists():
        migrate(warehouse, resolve_table(warehouse, data_dir, table_name), changes)
    return migrated.read()
