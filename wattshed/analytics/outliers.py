"""Estimate each device's normal consumption range using iterative sigma clipping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, expr

from wattshed.functions.sql import let, aliased_columns
from wattshed.operators.joins import MAX_ROWS_PER_TASK, lookup_join, mark_large_groups
from wattshed.plans.ods import load_valid_readings
from wattshed.storage.scratch import materialize

MAX_PASSES = 10

# Values farther than this from the mean are outliers; the epsilon stops rounding error from clipping equal values.
_CLIP_THRESHOLD_SQL = "stddev_kwh * 3 + 0.000001D"

_INLIER_KWH_SQL = "IF(removed_in IS NULL, energy_kwh, NULL)"
_INLIER_STATS = {
    "mean_kwh": f"avg({_INLIER_KWH_SQL})",
    "stddev_kwh": f"stddev_samp({_INLIER_KWH_SQL})",
}
_LIMIT_AGGREGATES = {
    "readings": "count(*)",
    "outliers": "count(removed_in)",
    "rounds": "coalesce(max(removed_in), 0)",
    **_INLIER_STATS,
    "min_kwh": f"min({_INLIER_KWH_SQL})",
    "max_kwh": f"max({_INLIER_KWH_SQL})",
}


def compute_outlier_limits(
    readings_df: DataFrame, max_rows: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Compute the outlier count, number of clipping passes and inlier statistics for each device.

    Devices that fit in one task are shuffled once and clipped within their partition. Larger devices stay
    distributed and require one scan per pass instead.
    """
    values_df = readings_df.selectExpr(
        "device_id", "energy_kwh", "int(NULL) AS removed_in"
    )
    marked_df = mark_large_groups(values_df, ["device_id"], max_rows)
    if marked_df is None:
        return _clip_as_arrays(values_df)
    small_groups_df = marked_df.where("NOT in_large_group").select(*values_df.columns)
    large_groups_df = materialize(
        marked_df.where("in_large_group").select(*values_df.columns)
    )
    return _clip_as_arrays(small_groups_df).unionByName(
        _clip_distributed(large_groups_df)
    )


def _clip_as_arrays(values_df: DataFrame) -> DataFrame:
    """Collect each device's values into an array and clip it, stopping early when a pass removes nothing."""
    inliers = f"filter(state.kept, kwh -> abs(kwh - state.mean_kwh) <= state.{_CLIP_THRESHOLD_SQL})"
    converged = "state.rounds < pass - 1 OR state.stddev_kwh IS NULL"
    next_state = let(
        "kept",
        inliers,
        f"IF(size(kept) = size(state.kept), state, {_clip_state_sql('kept', 'pass')})",
    )
    passes = f"sequence(1, {MAX_PASSES})"
    final_state = f"aggregate({passes}, {_clip_state_sql('kwhs', '0')}, (state, pass) -> IF({converged}, state, {next_state}))"
    arrays_df = (
        values_df.repartition("device_id")
        .groupBy("device_id")
        .agg(collect_list("energy_kwh").alias("kwhs"))
    )
    return arrays_df.selectExpr(
        "device_id", "bigint(size(kwhs)) AS readings", f"inline(array({final_state}))"
    ).selectExpr(
        "device_id",
        "readings",
        "readings - size(kept) AS outliers",
        "rounds",
        *_INLIER_STATS,
        "array_min(kept) AS min_kwh",
        "array_max(kept) AS max_kwh",
    )


def _clip_state_sql(inliers: str, rounds: str) -> str:
    """Build SQL for a struct of the ``inliers`` after ``rounds`` passes, with their mean and standard deviation."""
    mean = f"aggregate({inliers}, 0D, (total, kwh) -> total + kwh) / size({inliers})"
    sum_of_squares = (
        f"aggregate({inliers}, 0D, (total, kwh) -> total + (kwh - mean) * (kwh - mean))"
    )
    stddev = f"sqrt(try_divide({sum_of_squares}, size({inliers}) - 1))"
    return let(
        "mean",
        mean,
        f"struct({inliers} AS kept, {rounds} AS rounds, mean AS mean_kwh, {stddev} AS stddev_kwh)",
    )


def _clip_distributed(values_df: DataFrame) -> DataFrame:
    """Clip with one scan per pass. Inliers always form a range, so only per-device limits carry over between passes."""
    prior_removal = expr("IF(energy_kwh BETWEEN min_kwh AND max_kwh, NULL, rounds)")
    limits_df = materialize(_aggregate_limits(values_df))
    for pass_number in range(1, MAX_PASSES + 1):
        if limits_df.where(
            f"greatest(max_kwh - mean_kwh, mean_kwh - min_kwh) > {_CLIP_THRESHOLD_SQL}"
        ).isEmpty():
            break
        with_limits_df = lookup_join(values_df, limits_df, ["device_id"]).withColumn(
            "removed_in", prior_removal
        )
        limits_df = materialize(
            _aggregate_limits(_remove_outliers(with_limits_df, pass_number))
        )
    return limits_df


def _remove_outliers(with_limits_df: DataFrame, pass_number: int) -> DataFrame:
    removed_in = f"coalesce(removed_in, IF(abs(energy_kwh - mean_kwh) > {_CLIP_THRESHOLD_SQL}, {pass_number}, NULL))"
    return with_limits_df.selectExpr(
        "device_id", "energy_kwh", f"{removed_in} AS removed_in"
    )


def _aggregate_limits(values_df: DataFrame) -> DataFrame:
    return values_df.groupBy("device_id").agg(*aliased_columns(_LIMIT_AGGREGATES))


def consumption_outlier_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each device's normal consumption range, since no fixed threshold suits devices of all sizes."""
    return compute_outlier_limits(load_valid_readings(spark, data_dir))
