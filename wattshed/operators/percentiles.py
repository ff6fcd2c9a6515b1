"""Exact percentiles for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from wattshed.operators.joins import MAX_ROWS_PER_TASK, lookup_join, mark_large_groups
from wattshed.storage.scratch import materialize

_HISTOGRAM_BINS = 4096


def aggregate_with_percentile(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Column],
    *,
    value: str,
    weight: str,
    fraction: float,
    name: str,
    sizes: DataFrame | None = None,
    ranged_by: Sequence[str] = (),
    max_rows: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Group ``df`` by ``keys`` and compute ``measures`` plus an exact, linearly interpolated percentile.

    ``weight`` is each row's frequency, and ``value`` must be non-null. Groups of up to ``max_rows`` rows are sorted
    in one task; larger ones use a distributed histogram search. Pass ``sizes`` (the row ``count`` per key) to skip
    the scan that detects large groups. ``ranged_by``, a subset of the keys, switches from hash to range
    partitioning, so the output suits a sorted table without another shuffle.
    """

    def aggregate_by_sort(small_df: DataFrame) -> DataFrame:
        small_df = small_df.repartitionByRange(*ranged_by) if ranged_by else small_df
        window = Window.partitionBy(*keys).orderBy(value)
        cumulative_weight = F.sum(weight).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        total_weight = F.sum(weight).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        ranked_df = small_df.withColumns(
            {"_so_far": cumulative_weight, "_position": (total_weight - 1) * fraction}
        )
        low, high = (
            f"min(IF(_so_far > {round_fn}(_position), {value}, NULL))"
            for round_fn in ("floor", "ceil")
        )
        percentile = expr(
            f"{low} + ({high} - {low}) * max(_position - floor(_position))"
        )
        return ranked_df.groupBy(*keys).agg(*measures, percentile.alias(name))

    def aggregate_by_histogram(large_df: DataFrame) -> DataFrame:
        values_df = materialize(
            large_df.groupBy("_group", col(value).alias("value")).agg(
                F.sum(weight).alias("weight")
            )
        )
        percentiles_df = _search_percentiles(values_df, fraction).withColumnRenamed(
            "percentile", name
        )
        return (
            large_df.groupBy("_group", *keys)
            .agg(*measures)
            .join(percentiles_df, "_group")
            .drop("_group")
        )

    flagged_df = mark_large_groups(df, keys, max_rows, sizes)
    if flagged_df is None:
        return aggregate_by_sort(df)
    return aggregate_by_sort(flagged_df.where("NOT in_large_group")).unionByName(
        aggregate_by_histogram(flagged_df.where("in_large_group"))
    )


def _search_percentiles(values_df: DataFrame, fraction: float) -> DataFrame:
    """Find the two values bracketing each group's percentile by iteratively narrowing ranges, then interpolate."""
    ranges_df = materialize(
        values_df.groupBy("_group")
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            ((F.sum("weight") - 1) * fraction).alias("position"),
        )
        .selectExpr(
            "_group",
            "low",
            "high",
            "position - floor(position) AS blend",
            "posexplode(array(floor(position), ceil(position))) AS (side, place)",
        )
    )
    while not ranges_df.where("low < high").isEmpty():
        ranges_df = materialize(_narrow_search_ranges(values_df, ranges_df))
    return ranges_df.groupBy("_group").agg(
        expr("min(low) + (max(low) - min(low)) * max(blend) AS percentile")
    )


def _narrow_search_ranges(values_df: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Narrow each range to the histogram bin containing its target rank (``place``, zero-based from ``low``).

    The maximum value gets its own bin, so every iteration makes progress. Operands are halved to avoid overflow.
    """
    normalized_value = "try_divide(value / 2 - low / 2, high / 2 - low / 2)"
    bin_index = f"IF(value = high, {_HISTOGRAM_BINS + 1}, coalesce(floor({normalized_value} * {_HISTOGRAM_BINS}), 0))"
    running_window = (
        Window.partitionBy("_group", "side")
        .orderBy("bin_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        lookup_join(values_df, ranges_df, ["_group"])
        .where("value BETWEEN low AND high")
        .groupBy("_group", "side", "blend", "place", expr(bin_index).alias("bin_no"))
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.sum("weight").alias("weight"),
        )
        .withColumn(
            "place",
            col("place") - (F.sum("weight").over(running_window) - col("weight")),
        )
        .where("place >= 0 AND place < weight")
        .drop("bin_no", "weight")
    )
