"""Streaming aggregates maintained incrementally in the warehouse.

Each batch appends its partial aggregates to the table ``<name>_parts``, and the view ``<name>`` merges them. Unlike
Spark's state store this needs no watermark, so late-arriving rows are always counted, and a batch doesn't have to
read existing data. Each monthly partition is compacted periodically to keep the view fast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from wattshed.functions.sql import aliased_columns
from wattshed.storage import Batch, Layout, Warehouse

MAX_PARTS_PER_MONTH = 60


class RunningTotals:
    """A persistent view grouped by ``keys``. The first key is the time column used for monthly partitioning.

    Args:
        merged_by: Maps each measure to the function ('sum', 'min' or 'max') that merges its partial aggregates.
        derived: SQL for columns computed from the measures, such as means, which can't be merged directly.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        layer: str,
        name: str,
        *,
        keys: Sequence[str],
        merged_by: Mapping[str, str],
        derived: Mapping[str, str] | None = None,
    ):
        self._warehouse = warehouse
        self._name = name
        self._keys = keys
        self._measures = {
            measure: f"{agg_func}({measure})" for measure, agg_func in merged_by.items()
        }
        self._parts = warehouse.table(
            layer, f"{name}_parts", Layout.monthly(keys[0], *keys, rebalance=True)
        )

        totals_sql = f"SELECT {', '.join(keys)}{_format_extra_columns(self._measures)} FROM {{parts}} GROUP BY ALL"
        query = f"SELECT *{_format_extra_columns(derived or {})} FROM ({totals_sql})"
        warehouse.define_view(layer, name, query, parts=self._parts)

    def add(self, batch_totals_df: DataFrame, batch: Batch | None) -> None:
        """Append a batch's partial aggregates, unless that batch was already applied."""
        partitions = self._parts.partitions() if self._parts.exists() else {}
        if months_to_compact := [
            month
            for month, folders in partitions.items()
            if len(folders) >= MAX_PARTS_PER_MONTH
        ]:
            self._parts.rewrite(
                months_to_compact,
                lambda df: df.groupBy(*self._keys).agg(
                    *aliased_columns(self._measures)
                ),
            )
        self._parts.append(batch_totals_df, batch)

    def read(self) -> DataFrame:
        """Return the totals across all batches applied so far."""
        return self._warehouse.view(self._parts.layer, self._name)


def _format_extra_columns(expressions: Mapping[str, str]) -> str:
    return "".join(
        f", {expression} AS {name}" for name, expression in expressions.items()
    )
