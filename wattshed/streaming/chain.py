"""A multi-hop streaming pipeline that processes the river topic through all warehouse layers.

Each stage streams from the previous stage's output table and has its own checkpoint. All stages are
idempotent, so the pipeline can be stopped at any point and its tables can be compacted while it runs.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattshed.functions.sql import aliased_columns, all_not_null
from wattshed.functions.times import to_calendar_date
from wattshed.incremental.strategies import (
    delete_and_insert,
    insert_absent,
    read_matching_days,
)
from wattshed.operators.dedup import first_per_key, count_rows_per_key
from wattshed.operators.joins import lookup_join
from wattshed.plans.feeds import RIVER
from wattshed.plans.raw import HISTORY_START, filter_since
from wattshed.storage import Batch, Layout, Table, Warehouse
from wattshed.storage.scratch import staged
from wattshed.streaming.dedup import get_live_layout
from wattshed.streaming.ingest import ingest_topic, get_topic_tables
from wattshed.streaming.runner import (
    MULTI_BATCH_OPTIONS,
    StreamOptions,
    run_table_stream,
)
from wattshed.streaming.topics import RIVER_TOPIC

_MESSAGE_KEY = ("partition_no", "message_offset")
_COLUMNS = (*RIVER.key, *_MESSAGE_KEY, *RIVER.measures)
_PLANT_DAY_KEY = ["date", "ges_name"]


class RiverPipeline:
    """The pipeline's four warehouse tables and the three streaming stages between them."""

    def __init__(self, warehouse: Warehouse, start_date: date = HISTORY_START):
        self._warehouse = warehouse
        self._start_date = start_date
        self.raw, _ = get_topic_tables(warehouse, RIVER_TOPIC)
        self.operational = warehouse.table(
            "ods", "river_messages", get_live_layout(RIVER)
        )
        self.clean = warehouse.table(
            "dds", "river_messages_clean", get_live_layout(RIVER)
        )
        self.totals = warehouse.table(
            "cdm",
            "river_plant_days",
            Layout.monthly("date", *_PLANT_DAY_KEY, rebalance=True),
        )

    def catch_up(self) -> None:
        """Run each stage in order on the new rows in its upstream table."""
        self._follow(self.raw, self._gate, self.operational)
        self._follow(self.operational, self._deduplicate, self.clean)
        self._follow(self.clean, self._summarise, self.totals)

    def report(self) -> DataFrame:
        """Return each deduplicated row with its key's ODS row count (``ods_rows``) and its plant's daily totals."""
        key_counts_df = count_rows_per_key(
            self.operational.read(), RIVER.key
        ).withColumnRenamed("copies", "ods_rows")
        clean_df = self.clean.read().withColumn("date", to_calendar_date("timestamp"))
        return (
            lookup_join(clean_df, self.totals.read(), _PLANT_DAY_KEY)
            .join(key_counts_df, list(RIVER.key))
            .selectExpr(
                *_COLUMNS,
                "ods_rows",
                "record_count AS day_record_count",
                "avg_water_level AS day_avg_water_level",
            )
        )

    def _follow(
        self,
        source: Table,
        write_batch: Callable[[DataFrame, Batch | None], None],
        target: Table,
    ) -> None:
        run_table_stream(
            self._warehouse, target.name, source, write_batch, growing=[target]
        )

    def _gate(self, batch_df: DataFrame, batch: Batch | None) -> None:
        valid_df = (
            filter_since(batch_df, self._start_date)
            .where(all_not_null(*RIVER.key, *_MESSAGE_KEY))
            .select(*_COLUMNS)
        )
        insert_absent(self.operational, valid_df, ["timestamp", *_MESSAGE_KEY], batch)

    def _deduplicate(self, batch_df: DataFrame, batch: Batch | None) -> None:
        insert_absent(
            self.clean,
            first_per_key(batch_df, RIVER.key, [*RIVER.measures, *_MESSAGE_KEY]),
            RIVER.key,
            batch,
        )

    def _summarise(self, batch_df: DataFrame, batch: Batch | None) -> None:
        """Recompute the totals for each affected plant and day, rather than incrementing them.

        If the set of affected keys is small enough to broadcast, Spark filters by it before aggregating.
        """
        measures = {"record_count": "count(*)", "avg_water_level": "avg(water_level_m)"}
        clean_df = read_matching_days(self.clean, batch_df).withColumn(
            "date", to_calendar_date("timestamp")
        )
        with staged(
            batch_df.select(
                to_calendar_date("timestamp").alias("date"), "ges_name"
            ).distinct()
        ) as affected_keys_df:
            daily_df = (
                clean_df.groupBy(*_PLANT_DAY_KEY)
                .agg(*aliased_columns(measures))
                .join(affected_keys_df, _PLANT_DAY_KEY, "left_semi")
            )
            delete_and_insert(self.totals, daily_df, _PLANT_DAY_KEY, batch)


def stream_layer_chain(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    start_date: date = HISTORY_START,
    options: StreamOptions = MULTI_BATCH_OPTIONS,
) -> DataFrame:
    """Stream river messages from their topic through the raw, operational and clean tables into daily totals.

    Each micro-batch passes through the whole pipeline before the next is read.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    pipeline = RiverPipeline(warehouse, start_date)
    ingest_topic(
        warehouse, data_dir, RIVER_TOPIC, options, after_batch=pipeline.catch_up
    )
    pipeline.catch_up()
    return pipeline.report()
