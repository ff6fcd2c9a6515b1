"""Spark session setup and shared helpers for caching, task sizing and concurrent actions."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

import pyarrow
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# Tuning only: job results do not depend on these settings.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

MAX_CONCURRENT_ACTIONS = 8

# Spark sizes tasks by compressed bytes, and telemetry expands by 20x or more in memory.
MAX_TASK_INPUT_BYTES = 16 * 1024**2
_TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)

# Per session: the reference count of active small_tasks contexts and the original settings to restore.
_task_size_overrides: dict[SparkSession, tuple[int, dict[str, str]]] = {}
_task_size_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; ``settings`` override them."""
    builder = SparkSession.builder.appName("wattshed")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap task input at about :data:`MAX_TASK_INPUT_BYTES`, so the task count scales with input size.

    Partition size settings are session-scoped, so concurrent contexts share them and the last one to exit restores
    the original values. Settings already below the cap are unchanged, and a Parquet row group is never split.
    """
    with _task_size_lock:
        ref_count, original_sizes = _task_size_overrides.get(spark) or (
            0,
            _lower_task_sizes(spark),
        )
        _task_size_overrides[spark] = ref_count + 1, original_sizes
    try:
        yield
    finally:
        with _task_size_lock:
            ref_count, _ = _task_size_overrides.pop(spark)
            if ref_count > 1:
                _task_size_overrides[spark] = ref_count - 1, original_sizes
            else:
                for name, size in original_sizes.items():
                    spark.conf.set(name, size)


def _lower_task_sizes(spark: SparkSession) -> dict[str, str]:
    """Cap partition size settings at :data:`MAX_TASK_INPUT_BYTES` and return the original values of those changed."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    sizes = {name: spark.conf.get(name) for name in _TASK_SIZE_SETTINGS}
    oversized = {
        name: size
        for name, size in sizes.items()
        if parse_bytes(size) > MAX_TASK_INPUT_BYTES
    }
    for name in oversized:
        spark.conf.set(name, MAX_TASK_INPUT_BYTES)
    return oversized


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``, which is based on file sizes and ignores filters."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(*dfs: DataFrame) -> bool:
    """Whether each of ``frames`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = dfs[0].sparkSession._jconf.autoBroadcastJoinThreshold()
    return all(estimate_size_bytes(df) <= threshold for df in dfs)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces small ones."""
    return spark._jconf.numShufflePartitions()


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of configuration or metadata rows via Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


@contextmanager
def action_pool(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits Spark actions to a thread pool, and wait for all of them on exit."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        yield lambda action, *args: pool.submit(
            copy_context().run, inheritable_thread_target(spark)(action), *args
        )


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark action per item concurrently, so straggler tasks don't leave the cluster idle.

    Results preserve the order of ``items``. The first failure is raised after all actions have finished.
    """
    with action_pool(spark) as submit:
        futures = [submit(action, item) for item in items]
    return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run zero-argument actions concurrently using :func:`map_concurrently`."""
    return map_concurrently(spark, lambda action: action(), actions)
