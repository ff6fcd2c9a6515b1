"""Ingest historical source tables into the warehouse unchanged, for use by later loads and maintenance jobs."""

from __future__ import annotations

from functools import partial

from wattshed.session import map_concurrently
from wattshed.sources.tables import (
    DEVICES,
    LANDING_LAYERS,
    LOCATIONS,
    READINGS,
    read_source,
)
from wattshed.storage import Batch, Layout, Table, Warehouse

# Month partition for rows with a null timestamp. It never expires.
UNDATED_MONTH = 0

_MONTHLY_LAYOUT = Layout.monthly("timestamp", "timestamp", undated=UNDATED_MONTH)
_LAYOUTS = {
    READINGS: Layout.monthly(
        "timestamp", "device_id", "timestamp", undated=UNDATED_MONTH
    ),
    DEVICES: Layout(sort_by=("device_id",)),
    LOCATIONS: Layout(sort_by=("location_id",)),
}


def get_landing_table(warehouse: Warehouse, name: str) -> Table:
    """Return a source's table in its landing layer, partitioned by month for time series sources."""
    return warehouse.table(
        LANDING_LAYERS[name], name, _LAYOUTS.get(name, _MONTHLY_LAYOUT)
    )


def store_history(warehouse: Warehouse, data_dir: str, name: str) -> Table:
    """Copy a source into its landing table, unless it is already ingested or ``data_dir`` is the warehouse root."""
    table = get_landing_table(warehouse, name)
    history_batch = Batch("history", 1)
    is_warehouse_root = warehouse.files.qualified(
        str(data_dir)
    ) == warehouse.files.qualified(warehouse.root)
    if is_warehouse_root or table.has_taken(history_batch):
        return table
    return table.append(
        read_source(warehouse.spark, data_dir, name), history_batch, widen=True
    )


def resolve_table(warehouse: Warehouse, data_dir: str, name: str) -> Table:
    """Resolve 'layer.name' to a warehouse table. An unqualified name is a source, ingested first if needed."""
    return (
        warehouse.find(name)
        if "." in name
        else store_history(warehouse, data_dir, name)
    )


def ingest_historical_sources(warehouse: Warehouse, data_dir: str) -> list[Table]:
    """Run :func:`store_history` concurrently for all measurement and master data sources."""
    return map_concurrently(
        warehouse.spark, partial(store_history, warehouse, data_dir), LANDING_LAYERS
    )
