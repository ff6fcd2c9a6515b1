"""DataFrame reshaping helpers shared by several jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import array, explode, expr, row_number

from wattshed.functions.sql import literal
from wattshed.session import estimate_size_bytes

_SPINE_STEPS = ("day", "week", "month", "year")
_MIN_BYTES_PER_TASK = 64 * 1024
_TYPICAL_ROW_GROUP_BYTES = 16 * 1024**2


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames in ``dfs``, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def aggregate_to_rows(
    df: DataFrame, row_specs: Sequence[Mapping[str, str]]
) -> DataFrame:
    """Compute one row per mapping in ``row_specs`` in a single scan, even if ``df`` is empty.

    Each mapping must define the same output columns, as SQL aggregates or literals. A union of
    separate aggregations would scan the table once per output row.
    """
    structs = (
        "named_struct("
        + ", ".join(
            f"{literal(name)}, {expression}" for name, expression in spec.items()
        )
        + ")"
        for spec in row_specs
    )
    return df.agg(expr(f"array({', '.join(structs)}) AS results")).selectExpr(
        "inline(results)"
    )


def with_computed_once(df: DataFrame, name: str, expression: str | Column) -> DataFrame:
    """Add an expensive column so that it is evaluated once, however often later steps reference it.

    Catalyst inlines a regular column's expression into every filter that references it, but it does not
    inline the output of a generator.
    """
    column = expr(expression) if isinstance(expression, str) else expression
    return df.withColumn(name, explode(array(column)))


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input to parallelise expensive per-row work, such as parsing.

    Spark can't split a Parquet row group, so a small input would leave most cores idle. A large one has
    enough splits and is not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    num_tasks = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_tasks)
        if num_tasks > 1 and size_bytes < num_cores * _TYPICAL_ROW_GROUP_BYTES
        else df
    )


def rank_top_n(
    df: DataFrame, n: int, order_by: Sequence[Column], rank_col: str = "rank_no"
) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, with a 1-based row number as the first column.

    Each task keeps only its top ``n`` rows, so the unpartitioned window never processes more than ``n``.
    """
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def date_spine(
    spark: SparkSession, start: date, end: date, step: str = "day"
) -> DataFrame:
    """Generate a ``date`` column from ``start`` to ``end`` inclusive, stepping by day, week, month or year."""
    if step not in _SPINE_STEPS:
        raise ValueError(f"Unknown step {step!r}; choose from {_SPINE_STEPS}.")
    if end < start:
        raise ValueError(f"The period ends on {end}, before it starts on {start}.")
    return spark.sql(
        f"SELECT explode(sequence({literal(start)}, {literal(end)}, INTERVAL 1 {step})) AS date"
    )
