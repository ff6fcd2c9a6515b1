"""Time-series operators (gaps, runs and as-of joins) that avoid sorting all of a key's events in one task.

Events are bucketed into time slices. Each slice of a key is processed independently, and only a constant-size
summary per slice goes into the cross-slice step. That step scales with the time range, not with
the number of events.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lag,
    last,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from wattshed.functions.sql import aliased_columns
from wattshed.functions.times import seconds_between, time_bucket_index

SLICE_SECONDS = 3_600


def find_gaps(
    events_df: DataFrame, keys: Sequence[str], time_col: str, threshold_seconds: int
) -> DataFrame:
    """Return ``gap_start``, ``gap_end`` and ``gap_seconds`` for each key's gaps longer than ``threshold_seconds``.

    Slices are as long as the threshold, so no such gap fits inside one and only their first and last events matter.
    """
    slices_df = events_df.groupBy(
        *keys, time_bucket_index(time_col, threshold_seconds).alias("_slice")
    ).agg(F.min(time_col).alias("gap_end"), F.max(time_col).alias("_last"))
    previous_event_time = lag("_last").over(Window.partitionBy(*keys).orderBy("_slice"))
    return (
        slices_df.select(*keys, previous_event_time.alias("gap_start"), "gap_end")
        .where(f"gap_end - gap_start > INTERVAL {threshold_seconds} SECONDS")
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
    )


def find_flagged_runs(
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    flag_col: str,
    *,
    max_pause_seconds: int | None = None,
    measures: Mapping[str, str] | None = None,
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Find each key's maximal runs of consecutive events where ``flag_col`` is true (gaps and islands).

    Args:
        events_df: At most one row per key and timestamp, with a non-null flag.
        max_pause_seconds: A longer gap between two flagged events also ends a run.
        measures: Columns to aggregate per run, each mapped to 'min', 'max' or 'sum'.

    Returns:
        The keys, ``run_start``, ``run_end``, ``moments`` (the event count), the measures, and ``followed_at``
        (the timestamp of the key's next event, or null if there is none).
    """
    measure_aggs = aliased_columns(
        {column: f"{agg_fn}({column})" for column, agg_fn in (measures or {}).items()}
    )

    def continues_run(window: Window, start_col: str, end_col: str) -> Column:
        same_run = lag(flag_col).over(window) == col(flag_col)
        if max_pause_seconds is not None:
            gap = col(start_col) - lag(end_col).over(window)
            same_run &= gap <= expr(f"INTERVAL {max_pause_seconds} SECONDS")
        return coalesce(same_run, lit(False))

    def assign_run_id(window: Window) -> Column:
        return count_if(~col("_continues")).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    slice_window = Window.partitionBy(*keys, "_slice").orderBy(time_col)
    segments_df = (
        events_df.withColumn("_slice", time_bucket_index(time_col, slice_seconds))
        .withColumns(
            {
                "_continues": continues_run(slice_window, time_col, time_col),
                "_next": lead(time_col).over(slice_window),
            }
        )
        .withColumn("_piece", assign_run_id(slice_window))
        .groupBy(*keys, "_slice", "_piece", flag_col)
        .agg(
            F.min(time_col).alias("run_start"),
            F.max(time_col).alias("run_end"),
            count("*").alias("moments"),
            max_by("_next", time_col).alias("followed_at"),
            *measure_aggs,
        )
    )

    # Only the first and last segments of a slice can extend into another slice. Interior segments are complete
    # runs, so _scope keeps them out of the key's shared window partition.
    is_first_segment = col("_piece") == 1
    is_last_segment = col("followed_at").isNull()
    cross_slice_window = Window.partitionBy(*keys, "_scope").orderBy("run_start")
    return (
        segments_df.where(col(flag_col) | is_first_segment | is_last_segment)
        .withColumn(
            "_scope", when(~(is_first_segment | is_last_segment), col("_slice"))
        )
        .withColumns(
            {
                "_continues": is_first_segment
                & continues_run(cross_slice_window, "run_start", "run_end"),
                "followed_at": coalesce(
                    "followed_at", lead("run_start").over(cross_slice_window)
                ),
            }
        )
        .withColumn("_run", assign_run_id(cross_slice_window))
        .where(flag_col)
        .groupBy(*keys, "_scope", "_run")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("moments").alias("moments"),
            *measure_aggs,
            max_by("followed_at", "run_end").alias("followed_at"),
        )
        .drop("_scope", "_run")
    )


def as_of_join(
    events_df: DataFrame,
    versions_df: DataFrame,
    keys: Sequence[str],
    event_time_col: str,
    version_time_col: str,
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Join each event to the latest version of its key at or before the event time.

    ``versions_df`` must be unique on key and timestamp, and timestamps on both sides must be non-null. Adds a
    ``version`` struct with the version's non-key columns, or null if the key had no version yet.
    Uses a union and a forward fill, so event-version pairs are never generated.
    """
    attributes = [column for column in versions_df.columns if column not in keys]
    changes_df = versions_df.select(
        *keys,
        time_bucket_index(version_time_col, slice_seconds).alias("_slice"),
        col(version_time_col).alias("_at"),
        struct(*attributes).alias("version"),
    )
    sliced_events_df = events_df.withColumns(
        {
            "_slice": time_bucket_index(event_time_col, slice_seconds),
            "_at": col(event_time_col),
            "_is_event": lit(True),
        }
    )

    prior_slices_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_start_versions_df = (
        changes_df.unionByName(
            sliced_events_df.select(*keys, "_slice").distinct(),
            allowMissingColumns=True,
        )
        .groupBy(*keys, "_slice")
        .agg(max_by("version", "_at").alias("version"))
        .withColumn(
            "version", last("version", ignorenulls=True).over(prior_slices_window)
        )
    )

    forward_fill_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(asc_nulls_first("_at"), asc_nulls_first("_is_event"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sliced_events_df.unionByName(changes_df, allowMissingColumns=True)
        .unionByName(slice_start_versions_df, allowMissingColumns=True)
        .withColumn(
            "version", last("version", ignorenulls=True).over(forward_fill_window)
        )
        .where("_is_event")
        .select(*events_df.columns, "version")
    )
