"""DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, spark_partition_id, struct

from wattshed.functions.sql import literal, quote
from wattshed.session import get_shuffle_partitions
from wattshed.storage.scratch import materialize, scratch_path, scratch_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Shuffle partitions are sized for document text, which is larger than its metadata by far more than this factor.
_PARTITIONS_PER_NARROW_FILE = 12


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and let Spark clean up its upstream shuffle files.

    Losing an executor then only recomputes the current step, and a job's peak disk usage is that of its largest step.
    """
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df)


def checkpoint_narrow(df: DataFrame) -> DataFrame:
    """Run :func:`checkpoint` on narrow rows (a few numbers per document) with fewer partitions to avoid small files."""
    return checkpoint(
        df.repartition(
            math.ceil(
                get_shuffle_partitions(df.sparkSession) / _PARTITIONS_PER_NARROW_FILE
            )
        )
    )


def checkpoint_stage(spark: SparkSession, stage: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``stage`` as in :func:`checkpoint`, then delete its intermediate tables."""
    path = scratch_path(spark, "stage")
    with scratch_scope(), _shuffle_cleanup_enabled(spark):
        stage().write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def constant_sql(value: Sequence, data_type: str) -> str:
    """Return a SQL expression for a lookup table that Catalyst constant-folds into a single literal."""
    return f"from_json({literal(json.dumps(value))}, {literal(data_type)})"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return ``name``, appending underscores as needed to avoid colliding with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def align_columns(model: DataFrame, df: DataFrame) -> DataFrame:
    """Select exactly the columns of ``model`` from ``df``, in the same order."""
    return df.select(*map(quote, model.columns))


def sample_by_id(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, with the sampling key in [0, 1) as ``draw``."""
    hashed = df.withColumn(
        "draw", expr("shiftrightunsigned(xxhash64('sample', doc_id), 11) / pow(2, 53)")
    )
    # Pre-filter so that the single task applying the limit doesn't receive max_rows rows from every partition.
    fraction = (2 * max_rows + 50) / max(df.count(), 1)
    return (
        hashed.where(col("draw") < fraction).orderBy("draw", "doc_id").limit(max_rows)
    )


def aggregate_group_totals(df: DataFrame, key: str, *aggs: Column) -> DataFrame:
    """Compute ``count`` and ``aggs`` per ``key``, for joining back to rows that may be skewed on that key.

    Spark would normally run the join in the aggregation's tasks, sending all rows of a hot key to one task. Grouping
    by a struct of the key forces another shuffle, so AQE can split the skewed key or broadcast the aggregates.
    """
    totals = df.groupBy(struct(key).alias(key)).agg(count("*").alias("count"), *aggs)
    return totals.withColumn(key, col(key)[key])


def with_group_totals(df: DataFrame, key: str, *aggs: Column) -> DataFrame:
    """Join the result of :func:`aggregate_group_totals` to ``df``. A window would send a hot key to a single task."""
    return df.join(aggregate_group_totals(df, key, *aggs), key)


def with_running_total(
    df: DataFrame,
    name: str,
    value: Column,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive cumulative sum of ``value``, ordered by ``order_by`` within each ``group_by`` group.

    Groups are range-partitioned and summed in parallel, so they can be of any size. Rows should be narrow.
    """
    partitioned = df.repartitionByRange(*group_by, *order_by)
    tagged = checkpoint_narrow(
        partitioned.withColumn(
            "_range", struct(spark_partition_id().alias("_number"), *group_by)
        )
    )
    group_window = Window.partitionBy(
        *(f"_range.{column}" for column in group_by)
    ).orderBy("_range._number")
    totals = tagged.groupBy("_range").agg(F.sum(value).alias("_total"))
    offsets = totals.select(
        "_range", (F.sum("_total").over(group_window) - col("_total")).alias("_offset")
    )
    range_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    result = tagged.join(offsets, "_range").withColumn(
        name, col("_offset") + F.sum(value).over(range_window)
    )
    return result.drop("_range", "_offset")
