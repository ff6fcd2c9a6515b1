"""Deduplication by key, using a total ordering so that results are deterministic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from wattshed.functions.sql import literal, aliased_columns, quote
from wattshed.functions.times import EPOCH


def newest_first(timestamp_expr: str) -> str:
    """Return a sort expression for :func:`first_per_key` that orders by ``timestamp_expr`` descending."""
    return f"{literal(EPOCH)} - {timestamp_expr}"


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, str] | None = None,
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by`` (ascending, nulls last).

    ``aggregates`` adds columns computed over all rows of each key. Uses an aggregation rather than a window so that
    each task reduces a key to one row before the shuffle, however many duplicates it has.
    """
    value_columns = [quote(column) for column in df.columns if column not in keys]
    sort_key = ", ".join(
        f"({expression}) IS NULL, {expression}" for expression in order_by
    )
    aggregates = aggregates or {}
    deduplicated_df = df.groupBy(*map(quote, keys)).agg(
        expr(
            f"min_by(struct({', '.join(value_columns)}), struct({sort_key})) AS _first"
        ),
        *aliased_columns(aggregates),
    )
    columns = [
        quote(column) if column in keys else f"_first.{quote(column)}"
        for column in df.columns
    ]
    return deduplicated_df.selectExpr(*columns, *map(quote, aggregates))


def count_rows_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each distinct key, including null keys, with its row count as ``copies``."""
    return df.groupBy(*map(quote, keys)).agg(count("*").alias("copies"))


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the result of :func:`count_rows_per_key` filtered to duplicate keys."""
    return count_rows_per_key(df, keys).where("copies > 1")
