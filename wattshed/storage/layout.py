"""Physical layout of a table's Parquet files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from wattshed.functions.sql import quote
from wattshed.functions.times import period_key
from wattshed.session import MAX_TASK_INPUT_BYTES, small_tasks
from wattshed.storage.scans import ensure_splittable

# The table's pointer marks a load as committed, so its directory needs no _SUCCESS marker.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(MAX_TASK_INPUT_BYTES),
    "parquet.bloom.filter.adaptive.enabled": "true",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


@dataclass(frozen=True)
class Layout:
    """Partitioning, sort order and indexes of a table.

    Attributes:
        partition_by: The integer partition column.
        time_column: If set, ``partition_by`` is a period ('hour', 'day', 'month' or 'year') and is
            derived from this column on every write, so the two stay consistent.
        undated: The partition value for rows with a null timestamp.
        sort_by: The sort order within each file, which makes Parquet's min/max statistics selective.
        bloom_filters: Columns that get a Bloom filter, for point lookups outside the sort order.
        rebalance: Rebalance each partition's rows into evenly sized files before writing. This costs a shuffle,
            so it is meant for aggregates, where each task holds a few rows of every partition.
        clustered: Range-partition by the partition and sort columns, so that a load writes few, non-overlapping
            files. This costs a sampling pass and a shuffle, and is meant for large, hash-partitioned inputs.
    """

    partition_by: str | None = None
    time_column: str | None = None
    undated: int | None = None
    sort_by: Sequence[str] = ()
    bloom_filters: Sequence[str] = ()
    rebalance: bool = False
    clustered: bool = False

    @classmethod
    def from_json(cls, data: dict) -> Layout:
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in data.items()
            }
        )

    @classmethod
    def monthly(cls, time_column: str, *sort_by: str, **options) -> Layout:
        """Create a layout partitioned by the month of ``time_column``, with files sorted by ``sort_by``."""
        return cls("month", time_column, sort_by=sort_by, **options)

    @property
    def derived_column(self) -> str | None:
        """The partition column if it is derived from ``time_column``, otherwise None."""
        return self.partition_by if self.time_column else None

    def partition_value(self) -> Column:
        """Return an expression for each row's partition value, which is null for unpartitioned tables."""
        if self.time_column is None:
            return col(self.partition_by) if self.partition_by else lit(None)
        return coalesce(
            period_key(quote(self.time_column), self.partition_by), lit(self.undated)
        )

    def arrange(self, df: DataFrame, num_files: int | None = None) -> DataFrame:
        """Prepare ``df`` for writing: add the partition column and sort within each Spark partition.

        ``num_files`` forces that many range partitions, overriding ``clustered`` and ``rebalance``.
        Input sorted without a shuffle may first be copied to scratch storage by :func:`ensure_splittable`.
        """
        sort_columns = [*self._folders, *map(quote, self.sort_by)]
        if self.time_column:
            df = df.withColumn(self.partition_by, self.partition_value())
        if num_files:
            # Use the input partition ID as a tiebreaker, so rows with identical sort keys can span ranges.
            tagged_df = df.withColumn("_origin", spark_partition_id())
            df = tagged_df.repartitionByRange(num_files, *sort_columns, "_origin").drop(
                "_origin"
            )
        elif self.clustered:
            df = df.repartitionByRange(*sort_columns)
        elif self.rebalance:
            df = df.hint("rebalance", *self._folders)
        elif sort_columns:
            df = ensure_splittable(df)
        return df.sortWithinPartitions(*sort_columns) if self.sort_by else df

    def write(self, df: DataFrame, output_dir: str) -> None:
        """Write the result of :meth:`arrange` to a directory that doesn't exist yet.

        A task buffers all of its rows to sort them, so tasks are kept small, as are the row groups that
        downstream jobs will read.
        """
        bloom_options = {
            f"parquet.bloom.filter.enabled#{column}": "true"
            for column in self.bloom_filters
        }
        with small_tasks(df.sparkSession):
            df.write.options(**_WRITE_OPTIONS, **bloom_options).partitionBy(
                self._folders
            ).parquet(output_dir)

    @property
    def _folders(self) -> list[str]:
        return [self.partition_by] if self.partition_by else []
