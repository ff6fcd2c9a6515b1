"""Limit the input size of a DataFrame's scan tasks, regardless of how its files were written.

The size estimates only select between exact execution strategies, so they never affect results.
"""

from __future__ import annotations

import math
import re
from contextlib import suppress
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from wattshed.session import MAX_TASK_INPUT_BYTES, estimate_size_bytes, small_tasks
from wattshed.storage.scratch import materialize

# A task reads whole row groups, so even small ones can push its input to twice the target size.
_OVERSIZED_TASK_BYTES = 2 * MAX_TASK_INPUT_BYTES

# Lower bound on the estimated row size: rows that compress below this don't use any less memory.
_MIN_ROW_BYTES = 16

_SMALL_FILE_WRITE_OPTIONS = {
    "maxRecordsPerFile": 250_000,
    "parquet.block.size": MAX_TASK_INPUT_BYTES,
}
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def ensure_splittable(df: DataFrame) -> DataFrame:
    """Return ``df`` in a form that :func:`wattshed.session.small_tasks` can split.

    Spark never splits a Parquet row group, and a typical 128 MB one holds ten million readings. Such input is
    rewritten to small scratch files, which needs no sort or shuffle. Other input is returned unchanged.
    """
    if estimate_size_bytes(df) <= MAX_TASK_INPUT_BYTES:
        return df
    with small_tasks(df.sparkSession):
        return (
            materialize(df, **_SMALL_FILE_WRITE_OPTIONS)
            if _has_oversized_task(_build_metadata_scan(df))
            else df
        )


def estimate_scan_tasks(df: DataFrame) -> int:
    """Estimate how many small tasks the input files of ``df`` need. Unlike Spark's estimate, joins don't inflate it."""
    return math.ceil(
        estimate_size_bytes(_build_metadata_scan(df)) / MAX_TASK_INPUT_BYTES
    )


def _has_oversized_task(scan_df: DataFrame) -> bool:
    size_bytes = estimate_size_bytes(scan_df)
    if size_bytes <= MAX_TASK_INPUT_BYTES:
        return False
    max_rows, total_rows = (
        scan_df.groupBy(spark_partition_id())
        .count()
        .agg(F.max("count"), F.sum("count"))
        .first()
    )
    return (
        bool(total_rows)
        and max_rows * max(size_bytes / total_rows, _MIN_ROW_BYTES)
        > _OVERSIZED_TASK_BYTES
    )


def _build_metadata_scan(df: DataFrame) -> DataFrame:
    """Scan the input files of ``df`` without their columns, so that counting rows reads only the Parquet footers.

    Missing and corrupt files are left for the job's own scan to skip or report.
    """
    paths = [_GLOB_CHARACTER.sub(r"\\\g<0>", unquote(uri)) for uri in df.inputFiles()]
    reader = df.sparkSession.read.schema("_nothing int").options(
        recursiveFileLookup=True, ignoreCorruptFiles=True
    )
    with suppress(AnalysisException):
        if paths:
            return reader.parquet(*paths)
    return df.sparkSession.range(0)
