"""Skew-aware joins, where either side may be too large to broadcast and one key may hold a third of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    expr,
    least,
    lit,
    struct,
)

from wattshed.session import fits_broadcast, get_shuffle_partitions
from wattshed.storage.scans import estimate_scan_tasks
from wattshed.storage.scratch import materialize

# Maximum number of rows of one key that a single task should process.
MAX_ROWS_PER_TASK = 250_000

# Maximum number of skewed keys to salt, which bounds the broadcast list. Any remaining key holds
# at most 1/100,000 of the rows and is joined without salting.
MAX_SALTED_KEYS = 100_000

# Expected number of sampled rows for a key that is exactly at the row limit.
_SAMPLED_ROWS = 200

# Salts are hash-partitioned across tasks, so using several per task evens out collisions.
_SALTS_PER_TASK = 4


def estimate_group_sizes(
    df: DataFrame, keys: Sequence[str], max_rows: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Estimate the row ``count`` of frequent ``keys`` from a random sample, with minimal shuffling.

    The estimates are only used to choose between exact strategies, so they never affect results.
    """
    sample_rate = min(1.0, _SAMPLED_ROWS / max_rows)
    return (
        df.select(*keys)
        .sample(sample_rate, seed=0)
        .groupBy(*keys)
        .agg((count("*") / sample_rate).alias("count"))
    )


def lookup_join(
    facts_df: DataFrame,
    register: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    sizes: DataFrame | None = None,
    max_rows: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Join a large fact table to a lookup table (``register``) that grows with it. ``how`` is 'inner' or 'left'.

    A small lookup table is broadcast. A large one is shuffled and skewed keys are salted: their fact rows are split
    across tasks and their lookup rows replicated. The salt comes from the input partition ID, so it splits even
    identical rows and is stable across task retries. Each task sorts all of its fact rows, so the partition count
    is raised when the fact files are too large for the session's shuffle partitions.

    ``sizes`` gives the fact row ``count`` per key. If omitted, ``facts_df`` is evaluated once more to sample it.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A lookup is an 'inner' or a 'left' join, not {how!r}.")
    if fits_broadcast(register):
        return facts_df.join(broadcast(register), list(keys), how)
    default_partitions = get_shuffle_partitions(facts_df.sparkSession)
    num_partitions = max(default_partitions, estimate_scan_tasks(facts_df))

    def shuffle_join(
        left_df: DataFrame, right_df: DataFrame, on: list[str]
    ) -> DataFrame:
        if num_partitions > default_partitions:
            left_df = left_df.repartition(num_partitions, *on)
            right_df = right_df.repartition(num_partitions, *on)
        return left_df.join(right_df, on, how)

    skewed_keys_df = _find_large_groups(facts_df, keys, sizes, max_rows)
    if skewed_keys_df is None:
        return shuffle_join(facts_df, register, list(keys))

    num_tasks = least(ceil(col("_size") / max_rows), lit(num_partitions))
    top_keys_df = skewed_keys_df.orderBy(desc("_size"), "_group").limit(MAX_SALTED_KEYS)
    salts_df = broadcast(
        top_keys_df.select(
            col("_group").alias("_busy"), (_SALTS_PER_TASK * num_tasks).alias("_salts")
        )
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = df.join(salts_df, struct(*keys) == col("_busy"), "left").fillna(
            {"_salts": 1}
        )
        return joined_df.withColumn("_salt", expr(salt_expr)).drop("_busy", "_salts")

    salted_df = add_salt(facts_df, "spark_partition_id() % _salts")
    replicated_df = add_salt(register, "explode(sequence(0, _salts - 1))")
    return shuffle_join(salted_df, replicated_df, [*keys, "_salt"]).drop("_salt")


def mark_large_groups(
    df: DataFrame,
    keys: Sequence[str],
    max_rows: int = MAX_ROWS_PER_TASK,
    sizes: DataFrame | None = None,
) -> DataFrame | None:
    """Add the keys as a ``_group`` struct and an ``in_large_group`` flag, or return None if no group is large."""
    large_groups_df = _find_large_groups(df, keys, sizes, max_rows)
    if large_groups_df is None:
        return None
    joined_df = lookup_join(
        df.withColumn("_group", struct(*keys)), large_groups_df, ["_group"], "left"
    )
    return joined_df.withColumn("in_large_group", col("_size").isNotNull()).drop(
        "_size"
    )


def exclude_existing_keys(
    batch_df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch_df`` whose key is not in ``existing_df``.

    Spark can't broadcast the left side of an anti join, so even a small batch would shuffle every key
    of a large table. To avoid that, a broadcast semi join first filters the table to the batch's keys.
    """
    batch_keys_df = batch_df.select(*keys)
    existing_df = existing_df.select(*keys)
    if not fits_broadcast(existing_df) and fits_broadcast(batch_keys_df):
        existing_df = existing_df.join(
            broadcast(batch_keys_df), list(keys), "left_semi"
        )
    return batch_df.join(existing_df, list(keys), "left_anti")


def _find_large_groups(
    df: DataFrame, keys: Sequence[str], sizes: DataFrame | None, max_rows: int
) -> DataFrame | None:
    """Return the ``_group`` key struct and ``_size`` of groups too large for one task, or None if there are none.

    The threshold is half of ``max_rows``, so sampling error is very unlikely to hide a group above the limit.
    """
    sizes = estimate_group_sizes(df, keys, max_rows) if sizes is None else sizes
    large_groups_df = sizes.where(col("count") > max_rows / 2)
    result_df = materialize(
        large_groups_df.select(
            struct(*keys).alias("_group"), col("count").alias("_size")
        )
    )
    return None if result_df.isEmpty() else result_df
