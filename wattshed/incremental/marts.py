"""Propagate each batch of readings to the data marts, which BI tools query by stable table names."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattshed.defaults import AS_OF
from wattshed.functions.sql import literal
from wattshed.incremental.loads import get_last_load, get_pending_loads
from wattshed.incremental.refresh import refresh
from wattshed.operators.shaping import union_by_name
from wattshed.plans import cdm
from wattshed.plans.detail import BY_MONTH, Detail, StoredDetail
from wattshed.plans.ods import valid_readings
from wattshed.plans.raw import READINGS_LAYOUT, stamp
from wattshed.session import run_concurrently
from wattshed.sources.tables import READINGS, read_source
from wattshed.storage import Batch, Layout, Table, Warehouse, catalog
from wattshed.storage.scratch import materialize, scratch_scope

# Published table name -> (time column used to derive the month, energy column).
PUBLISHED_TABLES = {
    "ods.ods_energy_consumption": ("timestamp", "energy_kwh"),
    "dds.dds_energy_consumption": ("timestamp", "energy_kwh"),
    "cdm.cdm_energy_consumption_daily": ("date", "total_energy_kwh"),
    "cdm.cdm_device_performance": ("last_measurement", "total_energy_consumed_kwh"),
}

_MONTHS_LAYOUT = Layout.monthly(
    "month_start", "device_id", "location_id", rebalance=True
)


def get_ods_readings_table(warehouse: Warehouse) -> Table:
    return warehouse.table("ods", "ods_energy_consumption", READINGS_LAYOUT)


def ingest_batch(warehouse: Warehouse, batch_detail: Detail, batch: Batch) -> None:
    """Append valid readings to the ODS layer unless ``batch`` is already committed, then refresh the marts."""
    get_ods_readings_table(warehouse).append(batch_detail.readings, batch)
    refresh_marts(warehouse, batch_detail)


def refresh_marts(warehouse: Warehouse, reference_data: Detail) -> None:
    """Recompute the detail layer and the daily mart for the months that changed in the ODS layer.

    The performance mart holds lifetime metrics. It is merged from monthly summaries to avoid rereading old readings.
    Changes to ``reference_data`` only affect the recomputed months.
    """
    readings_table, detail_table, daily_table, performance_table = map(
        warehouse.find, PUBLISHED_TABLES
    )
    device_months_table = warehouse.table("cdm", "device_months")

    def refresh_from_source(
        target: Table,
        layout: Layout,
        source: Table,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        refresh(
            target,
            layout,
            source.partitions(),
            lambda months: transform(source.read(months)),
        )

    def refresh_performance() -> None:
        refresh_from_source(
            device_months_table,
            _MONTHS_LAYOUT,
            detail_table,
            lambda df: cdm.summarise_devices(StoredDetail(df), BY_MONTH),
        )
        performance_df = cdm.rate_devices(
            cdm.merge_summaries(device_months_table.read())
        )
        refresh(
            performance_table,
            cdm.PERFORMANCE_LAYOUT,
            {None: device_months_table.version()},
            lambda _: performance_df,
        )

    with scratch_scope():
        refresh_from_source(
            detail_table,
            READINGS_LAYOUT,
            readings_table,
            lambda df: replace(reference_data, readings=df).rows(),
        )
    run_concurrently(
        warehouse.spark,
        lambda: refresh_from_source(
            daily_table,
            cdm.DAILY_LAYOUT,
            detail_table,
            lambda df: cdm.build_daily_consumption(StoredDetail(df)),
        ),
        refresh_performance,
    )


def get_published_totals(spark: SparkSession, load_run: int) -> DataFrame:
    """Return each published table's monthly row count, device count and total energy, as visible to BI tools."""
    return union_by_name(
        spark.sql(
            f"""SELECT {load_run} AS load_run, {literal(table_name)} AS table_name,
                    year({time_column}) * 100 + month({time_column}) AS month,
                    count(*) AS row_count, count(DISTINCT device_id) AS devices, sum({energy_column}) AS energy_kwh
                FROM {table_name} GROUP BY 3"""
        )
        for table_name, (time_column, energy_column) in PUBLISHED_TABLES.items()
    )


def bi_marts_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    as_of: datetime = AS_OF,
    cutoffs: Sequence[datetime] = (),
) -> DataFrame:
    """Refresh the marts with the readings received since the last run and publish them to BI tools.

    The four tables are registered in the Spark catalog as ``<layer>.<name>`` and reflect all later loads. Returns
    their monthly totals after each load in this run, or the current totals if no load was pending.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    target = get_ods_readings_table(warehouse)
    readings_df = read_source(spark, data_dir, READINGS)
    reference_data = Detail.from_sources(spark, data_dir, as_of)
    if target.exists() and get_last_load(target).number == 0:
        raise ValueError(
            f"{target} was built whole, so which readings it holds isn't known. Use another warehouse."
        )

    totals_dfs = []
    for load in get_pending_loads(warehouse, target, readings_df, cutoffs) or [None]:
        if load:
            valid_df = valid_readings(stamp(load.delivered(readings_df), as_of))
            ingest_batch(
                warehouse, replace(reference_data, readings=valid_df), load.batch
            )
        else:
            refresh_marts(warehouse, reference_data)
        if not totals_dfs:
            catalog.register(warehouse, names=PUBLISHED_TABLES)
        totals_dfs.append(
            materialize(get_published_totals(spark, get_last_load(target).number))
        )
    return union_by_name(totals_dfs)
