"""Helpers for reading streaming sources and writing their micro-batches to warehouse tables."""

from __future__ import annotations

import json
import math
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from os.path import commonprefix
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from wattshed.functions.sql import literal
from wattshed.functions.times import EPOCH
from wattshed.maintenance.compaction import merge_small_loads
from wattshed.sources.tables import (
    MESSAGES,
    SCHEMAS,
    find_landing_table,
    get_source_path,
)
from wattshed.storage import Batch, Table, Warehouse
from wattshed.storage.files import FileStore
from wattshed.storage.scratch import scratch_scope

# Cap the micro-batch size so that a failed batch is cheap to retry, even with a large backlog.
MAX_FILES_PER_BATCH = 2_000
MAX_MESSAGES_PER_BATCH = 500_000_000

_MIN_ROWS_PER_TASK = 25_000


@dataclass(frozen=True)
class StreamOptions:
    """Source and trigger settings for a stream.

    Attributes:
        backlog_batches: Number of micro-batches to split the existing backlog into.
        every_seconds: Trigger interval for a long-running stream. By default the stream stops
            once it has processed all available data.
        brokers: Read messages from these Kafka brokers instead of the message log.
    """

    backlog_batches: int = 1
    every_seconds: int | None = None
    brokers: str | None = None


SINGLE_BATCH_OPTIONS = StreamOptions()
MULTI_BATCH_OPTIONS = StreamOptions(backlog_batches=3)


def stream_source(
    warehouse: Warehouse,
    stream_name: str,
    data_dir: str,
    source_name: str,
    options: StreamOptions,
) -> DataFrame:
    """Read a source table as a streaming DataFrame for the stream ``stream_name``.

    A directory source is monitored for new files. A single-file source is staged by :func:`_stage_source_file`.
    """
    spark = warehouse.spark
    path = get_source_path(data_dir, source_name)
    if landing_table := find_landing_table(spark, data_dir, source_name):
        raise ValueError(
            f"The stream {stream_name} would count rows of {landing_table} twice once those are compacted."
        )
    if FileStore(spark, path).is_file(path):
        path = _stage_source_file(
            warehouse, stream_name, path, SCHEMAS[source_name], options.backlog_batches
        )
    files_per_batch = MAX_FILES_PER_BATCH
    if options.backlog_batches > 1 and options.every_seconds is None:
        file_count = len(
            spark.read.schema(SCHEMAS[source_name]).parquet(path)._jdf.inputFiles()
        )
        files_per_batch = min(
            files_per_batch, max(1, math.ceil(file_count / options.backlog_batches))
        )
    return (
        spark.readStream.schema(SCHEMAS[source_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def get_consumed_files(
    warehouse: Warehouse, stream_name: str, table: Table
) -> tuple[list[str], Batch | None]:
    """Return the input files of committed batches not yet applied to ``table``, and the last committed batch.

    Both are read from the stream's checkpoint.
    """
    checkpoint = warehouse.stream_checkpoint(stream_name)
    file_store = warehouse.files
    committed_ids = [
        int(name)
        for name in file_store.names(f"{checkpoint}/commits")
        if name.isdigit()
    ]
    if not committed_ids:
        return [], None
    last_committed = Batch(
        f"{stream_name} {json.loads(file_store.read_text(f'{checkpoint}/metadata'))['id']}",
        max(committed_ids),
    )
    last_applied = table.last_batch(last_committed.writer) or last_committed._replace(
        number=-1
    )
    source_log_df = (
        warehouse.spark.read.schema("path string, batchId long")
        .json(f"{checkpoint}/sources/0")
        .dropna()
    )
    if source_log_df.isEmpty():
        raise ValueError(
            f"The stream {stream_name} doesn't read files, so its batches can't be read again from here."
        )
    pending_df = (
        source_log_df.where(
            source_log_df.batchId.between(
                last_applied.number + 1, last_committed.number
            )
        )
        .select("path")
        .distinct()
    )
    return [unquote(path) for (path,) in pending_df.collect()], last_committed


def _stage_source_file(
    warehouse: Warehouse, stream_name: str, path: str, schema: str, num_batches: int
) -> str:
    """Stage a single-file source for streaming and return a glob of its staging directories.

    Spark would otherwise read the file in one batch and ignore later changes. The file is treated as a snapshot: when
    it is modified or replaced, rows not in earlier snapshots are copied to a new staging directory for this stream.
    """
    state_doc = warehouse.document(f"{stream_name}_inbox")
    reader = warehouse.spark.read.schema(schema)
    state = state_doc.load() or {"snapshot": None, "folders": []}
    signature = FileStore(warehouse.spark, path).signature(path)
    folders = state["folders"]
    if signature != state["snapshot"]:
        new_rows_df = (
            reader.parquet(path).exceptAll(reader.parquet(*folders))
            if folders
            else reader.parquet(path)
        )
        folders.append(
            warehouse.files.new_path(f"{warehouse.root}/inbox.d", f"{stream_name}-")
        )
        _write_batch_files(new_rows_df, folders[-1], num_batches)
        state_doc.save({"snapshot": signature, "folders": folders})
    return _build_folder_glob(folders)


def _build_folder_glob(folders: Sequence[str]) -> str:
    """Build a glob matching ``folders``, since a file stream accepts only one path."""
    base = commonprefix(folders).rpartition("/")[0]
    return (
        f"{base}/{{{','.join(folder.removeprefix(f'{base}/') for folder in folders)}}}"
    )


def _write_batch_files(df: DataFrame, folder: str, num_batches: int) -> None:
    """Write at least one file per batch, and enough files to use all cores if the batches are large."""
    rows_per_batch = math.ceil(df.count() / num_batches)
    rows_per_core = math.ceil(
        rows_per_batch / df.sparkSession.sparkContext.defaultParallelism
    )
    rows_per_file = min(rows_per_batch, max(rows_per_core, _MIN_ROWS_PER_TASK))
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)


def to_message_log(kafka_df: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the message log schema."""
    return kafka_df.selectExpr(
        "topic",
        "bigint(partition) AS partition_no",
        "offset AS message_offset",
        f"{literal(EPOCH)} + unix_micros(timestamp) * INTERVAL '0.000001' SECOND AS received_at",
        "string(value) AS payload",
    )


def read_kafka_stream(
    spark: SparkSession, brokers: str, topics: Sequence[str]
) -> DataFrame:
    """Stream ``topics`` (all topics if empty) from the earliest offsets. Requires Spark's Kafka connector."""
    subscription = (
        {"subscribe": ",".join(topics)} if topics else {"subscribePattern": "(?!__).*"}
    )
    options = {
        "kafka.bootstrap.servers": brokers,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": MAX_MESSAGES_PER_BATCH,
        # Split the offset range of a hot partition across multiple tasks.
        "minPartitions": spark.sparkContext.defaultParallelism,
        **subscription,
    }
    return to_message_log(spark.readStream.format("kafka").options(**options).load())


def stream_messages(
    warehouse: Warehouse,
    stream_name: str,
    data_dir: str,
    options: StreamOptions,
    topics: Sequence[str] = (),
) -> DataFrame:
    """Stream ``topics`` (all topics if empty) from Kafka if brokers are configured, otherwise from the message log."""
    if options.brokers:
        return read_kafka_stream(warehouse.spark, options.brokers, topics)
    messages_df = stream_source(warehouse, stream_name, data_dir, MESSAGES, options)
    return messages_df.where(messages_df.topic.isin(*topics)) if topics else messages_df


def run_stream(
    warehouse: Warehouse,
    stream_name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, Batch | None], object],
    options: StreamOptions = SINGLE_BATCH_OPTIONS,
    growing: Sequence[Table] = (),
) -> None:
    """Pass each micro-batch to ``write_batch`` until the backlog is processed, or indefinitely with a trigger interval.

    On restart, Spark replays the uncommitted batch with the same rows and batch ID. For idempotent writes,
    ``write_batch`` passes the :class:`Batch` to every table it modifies, and tables that already applied it skip it.
    A new stream with no input writes an empty batch so that its tables are created. ``growing`` lists the tables
    that every batch appends to; their small loads are compacted periodically.
    """
    sc = warehouse.spark.sparkContext

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        for table in growing:
            merge_small_loads(table)
        with scratch_scope():
            write_batch(
                batch_df,
                Batch(
                    f"{stream_name} {sc.getLocalProperty('sql.streaming.queryId')}",
                    batch_id,
                ),
            )

    trigger = (
        {"processingTime": f"{options.every_seconds} seconds"}
        if options.every_seconds
        else None
    )
    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", warehouse.stream_checkpoint(stream_name))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not warehouse.files.names(f"{warehouse.stream_checkpoint(stream_name)}/commits"):
        write_batch(warehouse.spark.createDataFrame([], stream_df.schema), None)


def run_table_stream(
    warehouse: Warehouse,
    stream_name: str,
    table: Table,
    write_batch: Callable[[DataFrame, Batch | None], object],
    every_seconds: int | None = None,
    growing: Sequence[Table] = (),
) -> None:
    """Stream a warehouse table through :func:`run_stream`, processing each published file once.

    The stream reads only the directories that the table lists, so it never sees a partial write, and restarts to pick
    up later loads. Compacted rows are delivered again, so ``write_batch`` must skip rows it has already written.
    """
    while True:
        empty_df = table.read([])
        if folders := [
            folder
            for partition_folders in table.partitions().values()
            for folder in partition_folders
        ]:
            reader = warehouse.spark.readStream.options(
                maxFilesPerTrigger=MAX_FILES_PER_BATCH, ignoreMissingFiles=True
            )
            run_stream(
                warehouse,
                stream_name,
                reader.schema(empty_df.schema).parquet(_build_folder_glob(folders)),
                write_batch,
                growing=growing,
            )
        else:
            write_batch(empty_df, None)
        if not every_seconds:
            return
        time.sleep(every_seconds)
