"""Intermediate results, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wattshed.storage.files import FileStore

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch directory. If none is configured, only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wattshed-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the scratch directory."""
    root = scratch_root(spark)
    file_store = FileStore(spark, root)
    path = file_store.new_path(root, f"{prefix}-")
    if scope := _scope.get():
        scope.callback(file_store.remove_own, path)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories created in the block. DataFrames backed by them become unusable."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(rows: DataFrame, **options) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back. The result has no lineage and survives executor loss.

    ``options`` are passed to the Parquet writer.
    """
    path = scratch_path(rows.sparkSession, "step")
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage ``rows`` with :func:`materialize` for the duration of a ``with`` block.

    Unlike caching, this lets adaptive query execution coalesce small shuffle partitions, and the result's size is known.
    """
    with scratch_scope():
        yield materialize(rows)
