"""Tests for session and cluster requirements: shared scratch storage and recovery from executor state loss."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.support import SQL_COMPARABLE_JOBS, assert_matches_sql
from wattshed.session import map_concurrently
from wattshed.storage import Layout
from wattshed.storage.scratch import materialize, scratch_root, scratch_scope


def fake_cluster_session(conf: dict) -> SimpleNamespace:
    """Return a stub cluster session that cannot set its own checkpoint directory."""
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_scratch_root_uses_configured_checkpoint_dir():
    assert (
        scratch_root(fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"}))
        == "hdfs:///shared"
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(fake_cluster_session({}))


def test_scratch_scope_removes_only_its_own_directories(spark):
    def write_scratch_file(row_count: int) -> Path:
        return Path(urlparse(materialize(spark.range(row_count)).inputFiles()[0]).path)

    existing_file = write_scratch_file(1)
    with scratch_scope():
        scoped_files = [
            write_scratch_file(1),
            *map_concurrently(spark, write_scratch_file, [2, 3]),
        ]
        assert all(file.exists() for file in scoped_files)
    assert not any(file.exists() for file in scoped_files)
    assert existing_file.exists() and write_scratch_file(1).exists()


def test_materialized_rows_are_read_back_from_storage(spark):
    materialized_df = materialize(spark.range(10))
    assert materialized_df.inputFiles()
    assert sorted(materialized_df.collect()) == spark.range(10).collect()


def test_map_concurrently_preserves_order_and_completes_remaining_actions_on_failure(
    spark,
):
    assert map_concurrently(
        spark, lambda row_count: spark.range(row_count).count(), [300, 2, 10]
    ) == [300, 2, 10]
    completed = []
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda number: completed.append(1 / number), range(20))
    assert len(completed) == 19


@pytest.mark.parametrize(
    "name",
    ["market_api_load", "river_flow_stream_ingest", "market_clean_incremental_merge"],
)
def test_job_recovers_from_lost_shuffle_output_and_cached_blocks(
    spark, small_data, monkeypatch, name
):
    spark_env = spark.sparkContext._jsc.sc().env()
    original_write = Layout.write

    def write_after_executor_loss(*args) -> None:
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        original_write(*args)

    monkeypatch.setattr(Layout, "write", write_after_executor_loss)
    assert_matches_sql(SQL_COMPARABLE_JOBS[name](spark, small_data), small_data, name)
