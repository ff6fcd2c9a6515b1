"""Incremental write strategies: append, insert-if-absent, upsert, partition overwrite, merge and SCD Type 2.

Each strategy creates the target if it is missing, commits atomically, and reads and rewrites only the
partitions that the new rows can affect. Passing a ``batch`` makes the write idempotent. As in SQL,
null keys never match.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    inline,
    lit,
    struct,
    when,
)

from wattshed.functions.sql import literal, quote
from wattshed.functions.times import EPOCH, day_ranges_predicate, to_calendar_date
from wattshed.operators.joins import exclude_existing_keys
from wattshed.storage import Batch, Layout, Partition, Table
from wattshed.storage.scratch import staged


def get_affected_partitions(target: Table, rows: DataFrame) -> set[Partition]:
    """Collect the partitions of ``target`` that ``rows`` belong to. The result size is bounded by the date range."""
    layout = target.layout
    if layout.partition_by is None:
        return set() if rows.isEmpty() else {None}
    return {
        row[0] for row in rows.select(layout.partition_value()).distinct().collect()
    }


def get_distinct_days(rows: DataFrame, column: str) -> list[date]:
    """Collect the distinct non-null dates in ``column``. The result size is bounded by the date range."""
    return [
        day
        for (day,) in rows.select(to_calendar_date(quote(column))).distinct().collect()
        if day
    ]


def read_matching_days(target: Table, rows: DataFrame) -> DataFrame:
    """Read a time-partitioned table, filtered to the dates present in ``rows``.

    Other partitions are pruned. If the table is sorted by time, Parquet statistics also skip the other days.
    """
    layout = target.layout
    time_column = quote(layout.time_column)
    partition_days = (
        rows.select(layout.partition_value(), to_calendar_date(time_column))
        .distinct()
        .collect()
    )
    existing_df = target.read({partition for partition, _ in partition_days})
    return existing_df.where(
        day_ranges_predicate(time_column, [day for _, day in partition_days if day])
    )


def with_audit_columns(
    rows: DataFrame, load_run: int, model_name: str, as_of: datetime
) -> DataFrame:
    """Add the run number and model name, and default missing ``created_at`` and ``updated_at`` to ``as_of``."""
    timestamp_columns = {
        name: expr(
            f"coalesce({name}, {literal(as_of)})"
            if name in rows.columns
            else literal(as_of)
        )
        for name in ("created_at", "updated_at")
    }
    return rows.withColumns(
        {**timestamp_columns, "load_run": lit(load_run), "model_name": lit(model_name)}
    )


def get_high_water_mark(target: Table, column: str) -> str | None:
    """Return the maximum timestamp in ``column`` as a SQL literal, or None if there is none.

    If the table is partitioned by that column, only its latest partition is read.
    """
    if not target.exists():
        return None
    partitions = None
    if target.layout.time_column == column:
        partitions = sorted(target.partitions().keys() - {None})[-1:]
    high_water_mark = (
        target.read(partitions).selectExpr(f"string(max({quote(column)}))").first()[0]
    )
    return high_water_mark and f"TIMESTAMP_NTZ {literal(high_water_mark)}"


def filter_newer_than_target(
    source_df: DataFrame, target: Table, column: str, lookback: timedelta = timedelta()
) -> DataFrame:
    """Return the source rows newer than the target's high-water mark, or all rows if it has none.

    The mark is a literal, so the filter is pushed down to the source scan. Late-arriving rows with an earlier
    timestamp are missed. A ``lookback`` reprocesses recent rows and is suitable for key-based strategies.
    """
    high_water_mark = get_high_water_mark(target, column)
    if high_water_mark is None:
        return source_df
    return source_df.where(col(quote(column)) > expr(high_water_mark) - lit(lookback))


def append_newer(
    target: Table, source_df: DataFrame, column: str, batch: Batch | None = None
) -> None:
    """Load all rows on the first run, then append rows newer than the high-water mark (the Unix epoch if none)."""
    if target.exists():
        source_df = source_df.where(
            f"{quote(column)} > {get_high_water_mark(target, column) or literal(EPOCH)}"
        )
    target.append(source_df, batch)


def insert_absent(
    target: Table, rows: DataFrame, keys: Sequence[str], batch: Batch | None = None
) -> None:
    """Append the rows whose key is not already in the target. Existing rows are never updated."""
    if not target.exists():
        target.append(rows, batch)
        return
    with staged(rows) as staged_df:
        existing_df = (
            read_matching_days(target, staged_df)
            if target.layout.time_column in keys
            else target.read()
        )
        target.append(exclude_existing_keys(staged_df, existing_df, keys), batch)


def delete_and_insert(
    target: Table, rows: DataFrame, keys: Sequence[str], batch: Batch | None = None
) -> None:
    """Upsert ``rows``: replace all existing rows with a matching key and insert rows with new keys."""
    if not target.exists():
        target.append(rows, batch)
        return
    with staged(rows) as staged_df:
        affected_partitions = get_affected_partitions(target, staged_df)
        if not _key_determines_partition(target.layout, keys):
            affected_partitions |= get_affected_partitions(
                target, target.read().join(staged_df, list(keys), "left_semi")
            )

        def apply_upsert(existing_df: DataFrame) -> DataFrame:
            return existing_df.join(staged_df, list(keys), "left_anti").unionByName(
                staged_df
            )

        target.rewrite(affected_partitions, apply_upsert, batch)


def overwrite_partitions(
    target: Table, rows: DataFrame, batch: Batch | None = None
) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    with staged(rows) as staged_df:
        target.replace_partitions(
            staged_df, get_affected_partitions(target, staged_df), batch
        )


def overwrite_partitions_from(
    target: Table, rows: DataFrame, start_partition: int, batch: Batch | None = None
) -> None:
    """Overwrite ``start_partition`` and all later partitions, clearing any that have no data in ``rows``."""
    existing_partitions = target.partitions().keys() - {None} if target.exists() else ()
    replacement_df = rows.where(target.layout.partition_value() >= start_partition)
    target.replace_partitions(
        replacement_df,
        {
            partition
            for partition in existing_partitions
            if partition >= start_partition
        },
        batch,
    )


def merge(
    target: Table,
    rows: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    batch: Batch | None = None,
) -> None:
    """Rewrite the affected partitions by applying ``combine`` to the union of their existing rows and ``rows``.

    ``rows`` must match the table's schema and be unique by key; ``combine`` reduces the union to one row per key.
    Pass a ``batch`` if the merge is not idempotent, as with sums.
    """
    if not target.exists():
        target.append(rows, batch)
        return
    with staged(rows) as staged_df:
        target.rewrite(
            get_affected_partitions(target, staged_df),
            lambda existing_df: combine(existing_df.unionByName(staged_df)),
            batch,
        )


def scd2_layout(keys: Sequence[str]) -> Layout:
    """Return the layout for :func:`merge_scd2`, partitioned by ``is_open`` so closed versions are never rewritten."""
    return Layout("is_open", sort_by=(*keys, "valid_from"))


def merge_scd2(
    history_table: Table,
    snapshot_df: DataFrame,
    keys: Sequence[str],
    updated_at_column: str,
    batch: Batch | None = None,
) -> None:
    """Merge a snapshot with one row per key into an SCD Type 2 history table.

    A row is inserted as a new version if its key is new or it is newer than the key's open version, which is
    then closed. Keys missing from the snapshot stay open.
    """
    incoming_df = snapshot_df.withColumnRenamed(
        updated_at_column, "valid_from"
    ).withColumns(
        {
            "valid_to": lit(None).cast(snapshot_df.schema[updated_at_column].dataType),
            "is_open": lit(1),
        }
    )
    if not history_table.exists():
        history_table.append(incoming_df, batch)
        return

    def pack_as_struct(rows: DataFrame, alias: str) -> DataFrame:
        return rows.select(*keys, struct(*map(quote, incoming_df.columns)).alias(alias))

    existing = col("stored")
    incoming = col("arrived")
    is_new_version = existing.isNull() | (incoming.valid_from > existing.valid_from)
    closed_version = existing.withField("valid_to", incoming.valid_from).withField(
        "is_open", lit(0)
    )
    versions = when(
        is_new_version, array_compact(array(closed_version, incoming))
    ).otherwise(array(existing))

    def merge_versions(open_versions_df: DataFrame) -> DataFrame:
        joined_df = pack_as_struct(open_versions_df, "stored").join(
            pack_as_struct(incoming_df, "arrived"), list(keys), "full"
        )
        return joined_df.select(inline(versions))

    history_table.rewrite([1], merge_versions, batch)


def _key_determines_partition(layout: Layout, keys: Sequence[str]) -> bool:
    return (
        layout.partition_by is None
        or (layout.time_column or layout.partition_by) in keys
    )
