"""Pipelines for the river and market feeds across the warehouse layers.

Producers resend unacknowledged messages (at-least-once delivery), so the landing tables contain duplicate keys.
The clean tables keep one row per business key.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattshed.defaults import AS_OF
from wattshed.functions.sql import literal, aliased_columns, all_not_null
from wattshed.functions.times import to_calendar_date
from wattshed.incremental.refresh import (
    compute_partition_checksums,
    filter_to_partitions,
    refresh,
)
from wattshed.operators.dedup import first_per_key
from wattshed.plans.raw import HISTORY_START, filter_since, stamp
from wattshed.sources.tables import MARKET_DATA, RIVER_FLOW, read_as_stored, read_source
from wattshed.storage import Layout, Table, Warehouse

# The ``source`` value that downstream consumers use to identify deduplicated rows.
CLEAN_SOURCE = "dbt_clean"


@dataclass(frozen=True)
class Feed:
    """A telemetry feed, defined by its landing table, business key and measures."""

    name: str
    key: tuple[str, ...]
    measures: tuple[str, ...]

    @property
    def clean_name(self) -> str:
        return f"dds_{self.name}_clean"

    @property
    def view_name(self) -> str:
        return f"dds_{self.name}_view"

    @property
    def view_query(self) -> str:
        """SQL template that selects from the clean table, newest rows first."""
        secondary_sort = ", ".join(
            column for column in self.key if column != "timestamp"
        )
        return f"SELECT * FROM {{{self.clean_name}}} ORDER BY timestamp DESC, {secondary_sort}"

    @property
    def layout(self) -> Layout:
        return Layout.monthly("timestamp", *self.key)

    @property
    def clean_layout(self) -> Layout:
        """Layout of the clean table, clustered because deduplication shuffles each month across all tasks."""
        return replace(self.layout, clustered=True)

    def standardise(self, source_df: DataFrame) -> DataFrame:
        """Cast the measures to double; unparseable values become null."""
        return source_df.withColumns(
            {name: col(name).try_cast("double") for name in self.measures}
        )

    def deduplicate(
        self, source_df: DataFrame, totals: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Keep the row with the smallest measures for each fully non-null key, regardless of arrival order."""
        valid_df = source_df.where(all_not_null(*self.key)).select(
            *self.key, *self.measures
        )
        return first_per_key(valid_df, self.key, self.measures, totals)

    def clean(self, source_df: DataFrame, as_of: datetime) -> DataFrame:
        """Deduplicate the feed and add the audit columns for the clean table."""
        return stamp(self.deduplicate(source_df), as_of, CLEAN_SOURCE)

    def publish(
        self, warehouse: Warehouse, source_df: DataFrame, as_of: datetime
    ) -> Table:
        """Rebuild the clean table's monthly partitions that changed in ``source_df``, and create its view."""
        layout = self.clean_layout
        table = warehouse.table("dds", self.clean_name)
        checksums = compute_partition_checksums(source_df, layout)
        refresh(
            table,
            layout,
            checksums,
            lambda months: self.clean(
                filter_to_partitions(source_df, layout, months), as_of
            ),
        )
        warehouse.create_view(
            "dds", self.view_name, self.view_query, **{self.clean_name: table}
        )
        return table

    def serve(self, warehouse: Warehouse, data_dir: str, as_of: datetime) -> DataFrame:
        """Return the view's rows, building the clean table first only if it does not exist."""
        table = warehouse.table("dds", self.clean_name, self.clean_layout)
        if not table.exists():
            table.replace(
                self.clean(read_source(warehouse.spark, data_dir, self.name), as_of)
            )
        warehouse.define_view(
            "dds", self.view_name, self.view_query, **{self.clean_name: table}
        )
        return warehouse.view("dds", self.view_name)


RIVER = Feed(
    RIVER_FLOW,
    ("ges_name", "timestamp", "river_name"),
    ("water_level_m", "flow_rate_m3_s", "power_output_mw"),
)
MARKET = Feed(
    MARKET_DATA, ("timestamp", "trading_zone"), ("price_eur_mwh", "volume_mwh")
)
FEEDS = (RIVER, MARKET)

RIVER_DAILY_MEANS = {
    "avg_water_level": "avg(water_level_m)",
    "avg_flow_rate": "avg(flow_rate_m3_s)",
    "avg_power_output": "avg(power_output_mw)",
}
RIVER_DAILY_LAYOUT = Layout(sort_by=("date", "ges_name", "river_name"))


def aggregate_by_plant_and_day(
    river_df: DataFrame, measures: Mapping[str, str]
) -> DataFrame:
    """Compute ``record_count`` and ``measures`` per date, plant and river."""
    grouped = river_df.groupBy(
        to_calendar_date("timestamp").alias("date"), "ges_name", "river_name"
    )
    return grouped.agg(*aliased_columns({"record_count": "count(*)", **measures}))


def summarise_river_days(
    source_df: DataFrame, as_of: datetime, start_date: date = HISTORY_START
) -> DataFrame:
    """Compute daily averages and min/max water levels of the deduplicated river telemetry since ``start_date``."""
    measures = {
        **RIVER_DAILY_MEANS,
        "max_water_level": "max(water_level_m)",
        "min_water_level": "min(water_level_m)",
        "calculated_at": literal(as_of),
    }
    return aggregate_by_plant_and_day(
        RIVER.deduplicate(RIVER.standardise(filter_since(source_df, start_date))),
        measures,
    )


def raw_river_flow(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    as_of: datetime = AS_OF,
    start_date: date = HISTORY_START,
) -> DataFrame:
    """Rebuild the raw layer's copy of the river telemetry since ``start_date``."""
    df = filter_since(read_source(spark, data_dir, RIVER_FLOW), start_date)
    table = (warehouse or Warehouse.scratch(spark)).table(
        "raw", "raw_river_flow", RIVER.layout
    )
    return table.replace(
        df.selectExpr(*RIVER.key, *RIVER.measures, f"{literal(as_of)} AS loaded_at")
    ).read()


def ods_river_flow(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    as_of: datetime = AS_OF,
    start_date: date = HISTORY_START,
) -> DataFrame:
    """Rebuild the ODS table of river rows since ``start_date`` with no null key columns. Duplicates are kept."""
    df = RIVER.standardise(
        filter_since(read_as_stored(spark, data_dir, RIVER_FLOW), start_date)
    ).where(all_not_null(*RIVER.key))
    table = (warehouse or Warehouse.scratch(spark)).table(
        "ods", "ods_river_flow", RIVER.layout
    )
    return table.replace(
        df.selectExpr(*RIVER.key, *RIVER.measures, f"{literal(as_of)} AS processed_at")
    ).read()


def dds_river_flow_clean(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Rebuild the deduplicated river table and its view.

    For each plant, timestamp and river, the row with the smallest measures is kept.
    """
    return RIVER.publish(
        warehouse or Warehouse.scratch(spark),
        read_source(spark, data_dir, RIVER_FLOW),
        as_of,
    ).read()


def dds_market_data_clean(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Rebuild the deduplicated market table and its view.

    For each timestamp and trading zone, the quote with the lowest price is kept.
    """
    source_df = read_source(spark, data_dir, MARKET_DATA)
    return MARKET.publish(
        warehouse or Warehouse.scratch(spark), source_df, as_of
    ).read()


def dds_river_flow_view(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return the deduplicated river measurements, newest first."""
    return RIVER.serve(warehouse or Warehouse.scratch(spark), data_dir, as_of)


def dds_market_data_view(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return the deduplicated market quotes, newest first."""
    return MARKET.serve(warehouse or Warehouse.scratch(spark), data_dir, as_of)


def river_flow_daily_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    as_of: datetime = AS_OF,
    start_date: date = HISTORY_START,
) -> DataFrame:
    """Rebuild each plant's daily averages and min/max water levels from deduplicated telemetry."""
    table = (warehouse or Warehouse.scratch(spark)).table(
        "cdm", "river_flow_daily_summary", RIVER_DAILY_LAYOUT
    )
    return table.replace(
        summarise_river_days(
            read_as_stored(spark, data_dir, RIVER_FLOW), as_of, start_date
        )
    ).read()
