"""Register a warehouse in Spark's catalog, so that BI tools and SQL clients can read it without this library.

Each table is exposed as a view over its current directories, and the view is replaced whenever the table changes.
Replacing a view is atomic and metadata-only, and it fails rather than overwrite an existing table of the same name.
"""

from __future__ import annotations

from collections.abc import Collection
from typing import TYPE_CHECKING

from wattshed.functions.sql import literal, quote
from wattshed.storage.table import LOAD_COLUMN, MissingTableError, Table

if TYPE_CHECKING:
    from wattshed.storage.warehouse import Warehouse

# Name of the document that lists the registered tables for each prefix.
_REGISTERED_TABLES = "catalog_tables"


def register(
    warehouse: Warehouse, prefix: str = "", names: Collection[str] | None = None
) -> list[str]:
    """Register tables and views as ``<prefix><layer>.<name>`` and return those names. They are then kept in sync.

    ``names`` selects a subset by 'layer.name'. Registering a view also registers its source tables.
    """
    tables = {str(table): table for table in warehouse.tables()}
    views = {".".join(entry): view for entry, view in warehouse.views().items()}
    sources = {
        name: {key: ".".join(source) for key, source in view.sources.items()}
        for name, view in views.items()
    }
    views = {
        name: view
        for name, view in views.items()
        if set(sources[name].values()) <= tables.keys()
    }
    if names is not None:
        if missing := set(names) - tables.keys() - views.keys():
            raise MissingTableError(f"There is no table or view {min(missing)}.")
        views = {name: view for name, view in views.items() if name in names}
        required_names = {
            *names,
            *(source for name in views for source in sources[name].values()),
        }
        tables = {
            name: table for name, table in tables.items() if name in required_names
        }

    registry = warehouse.document(_REGISTERED_TABLES)
    registered_tables = registry.load() or {}
    if not tables.keys() <= set(registered_tables.get(prefix, ())):
        registry.save(
            {
                **registered_tables,
                prefix: sorted({*registered_tables.get(prefix, ()), *tables}),
            }
        )

    for name, table in tables.items():
        _create_or_replace_view(
            warehouse, prefix + name, _build_snapshot_query(warehouse, table)
        )
    for name, view in views.items():
        query = view.query.format(
            **{
                key: _quote_qualified_name(prefix + source)
                for key, source in sources[name].items()
            }
        )
        _create_or_replace_view(warehouse, prefix + name, query)
    return [prefix + name for name in (*tables, *views)]


def follow_change(warehouse: Warehouse, table: Table) -> None:
    """Sync the catalog with a table's current state, if this or an earlier run registered the table."""
    for prefix, names in (warehouse.document(_REGISTERED_TABLES).load() or {}).items():
        if str(table) in names and table.exists():
            _create_or_replace_view(
                warehouse, f"{prefix}{table}", _build_snapshot_query(warehouse, table)
            )
        elif str(table) in names:
            warehouse.spark.sql(
                f"DROP VIEW IF EXISTS {_quote_qualified_name(f'{prefix}{table}')}"
            )


def _quote_qualified_name(name: str) -> str:
    return ".".join(map(quote, name.split(".")))


def _create_or_replace_view(warehouse: Warehouse, name: str, query: str) -> None:
    warehouse.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quote(name.partition('.')[0])}")
    warehouse.spark.sql(
        f"CREATE OR REPLACE VIEW {_quote_qualified_name(name)} AS {query}"
    )


def _build_snapshot_query(warehouse: Warehouse, table: Table) -> str:
    """Build a SQL query over the directories in the table's current snapshot."""
    dtypes = table.read([], with_period=True).dtypes
    paths = [
        path
        for partition_paths in table.partitions().values()
        for path in partition_paths
    ]
    if not paths:
        return f"SELECT {', '.join(f'CAST(NULL AS {dtype}) AS {quote(name)}' for name, dtype in dtypes)} WHERE false"

    base_path = paths[0].rpartition(f"/{LOAD_COLUMN}=")[0]
    relative_paths = ",".join(path.removeprefix(f"{base_path}/") for path in paths)
    base_path = warehouse.files.qualified(base_path)
    columns = ", ".join(
        f"CAST({quote(name)} AS {dtype}) AS {quote(name)}" for name, dtype in dtypes
    )
    options = f"basePath = {literal(base_path)}, mergeSchema = true"
    return f"SELECT {columns} FROM parquet.{quote(f'{base_path}/{{{relative_paths}}}')} WITH ({options})"
