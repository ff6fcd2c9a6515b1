"""Warehouse storage: Parquet directories grouped by layer, with atomic commits."""

from wattshed.storage.layout import Layout
from wattshed.storage.table import Batch, Contents, Partition, Table
from wattshed.storage.warehouse import Warehouse

__all__ = ["Batch", "Contents", "Layout", "Partition", "Table", "Warehouse"]
