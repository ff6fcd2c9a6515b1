"""Recovery of tables populated by topic ingestion.

Restoring a backup isn't enough: the stream checkpoints have advanced since it was taken, so the messages in between
won't be redelivered. They are replayed from the message log, up to exactly where each stream will resume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wattshed.functions.sql import aliased_columns
from wattshed.incremental.strategies import insert_absent
from wattshed.maintenance.backup import BackupStore
from wattshed.operators.shaping import repartition_small_input, union_by_name
from wattshed.session import map_concurrently
from wattshed.sources.tables import MESSAGES, SCHEMAS, read_source
from wattshed.storage import Warehouse
from wattshed.storage.scratch import materialize
from wattshed.streaming.ingest import get_valid_records, ingest_topic, get_topic_tables
from wattshed.streaming.runner import get_consumed_files
from wattshed.streaming.topics import KNOWN_TOPICS, TopicSpec, parse_messages


def replay_consumed_messages(warehouse: Warehouse, spec: TopicSpec) -> None:
    """Backfill valid, already consumed messages missing from a topic's table. The quarantine table is unchanged."""
    table, _ = get_topic_tables(warehouse, spec)
    files, last_batch = get_consumed_files(warehouse, spec.stream, table)
    if files:
        messages_df = (
            warehouse.spark.read.schema(SCHEMAS[MESSAGES])
            .parquet(*files)
            .where(col("topic") == spec.topic)
        )
        valid_df = get_valid_records(
            parse_messages(repartition_small_input(messages_df), spec)
        )
        insert_absent(
            table, valid_df, ["timestamp", "partition_no", "message_offset"], last_batch
        )


def recover_topic_loads(
    warehouse: Warehouse,
    backup_store: BackupStore,
    data_dir: str,
    specs: Sequence[TopicSpec] = KNOWN_TOPICS,
    backup_name: str | None = None,
) -> DataFrame:
    """Restore the tables in ``specs`` from a backup (latest by default), replay missing messages and resume ingestion.

    Returns a reconciliation report per topic and partition, in which ``messages`` equals ``rows_after`` plus
    ``quarantined_rows``. An interrupted recovery is safe to rerun.
    """
    backup_store.restore(
        warehouse, backup_name, tables=[f"{spec.layer}.{spec.table}" for spec in specs]
    )

    def recover_topic(spec: TopicSpec) -> DataFrame:
        table, quarantine = get_topic_tables(warehouse, spec)
        restored_counts = materialize(_count_by_partition(table.read(), "restored"))
        replay_consumed_messages(warehouse, spec)
        reloaded_counts = materialize(_count_by_partition(table.read(), "reloaded"))
        ingest_topic(warehouse, data_dir, spec)
        messages_df = read_source(warehouse.spark, data_dir, MESSAGES).where(
            col("topic") == spec.topic
        )
        final_counts = (
            _count_by_partition(table.read(), "final"),
            _count_by_partition(quarantine.read(), "quarantined"),
            _count_by_partition(messages_df, "received"),
        )
        return union_by_name(
            [restored_counts, reloaded_counts, *final_counts]
        ).withColumn("topic", lit(spec.topic))

    def row_count_sql(stage: str) -> str:
        return f"sum(IF(moment = '{stage}', row_count, 0))"

    aggregations = {
        "messages": row_count_sql("received"),
        "restored_rows": row_count_sql("restored"),
        "reloaded_rows": f"{row_count_sql('reloaded')} - {row_count_sql('restored')}",
        "resumed_rows": f"{row_count_sql('final')} - {row_count_sql('reloaded')}",
        "rows_after": row_count_sql("final"),
        "quarantined_rows": row_count_sql("quarantined"),
        "last_timestamp": "max(latest)",
    }
    return (
        union_by_name(map_concurrently(warehouse.spark, recover_topic, specs))
        .groupBy("topic", "partition_no")
        .agg(*aliased_columns(aggregations))
    )


def _count_by_partition(df: DataFrame, stage: str) -> DataFrame:
    max_timestamp_sql = (
        "max(timestamp)" if "timestamp" in df.columns else "CAST(NULL AS TIMESTAMP_NTZ)"
    )
    aggregations = {
        "moment": lit(stage),
        "row_count": "count(*)",
        "latest": max_timestamp_sql,
    }
    return (
        df.where("partition_no IS NOT NULL")
        .groupBy("partition_no")
        .agg(*aliased_columns(aggregations))
    )
