from __future__ import annotations

import random
from collections import defaultdict

import pyarrow.parquet
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_edge_case_corpus,
    make_corpus,
)
from tests.support import rows_of
from wattshed.llm.queries import shard_layout
from wattshed.llm.sharding import assign_shards, write_shards


def collect_and_check_shards(df, num_shards: int, repeats: int = 1) -> dict:
    """Assert that slots are contiguous and shard byte sizes are balanced, then return the rows by shard."""
    rows, shards = df.collect(), defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert set(shards) <= set(range(num_shards))
    mean_shard_bytes = sum(row.size for row in rows) / num_shards
    max_doc_bytes = repeats * max(row.size for row in rows)
    for shard_id in range(num_shards):
        assert sorted(row.slot for row in shards[shard_id]) == list(
            range(len(shards[shard_id]))
        )
        assert (
            abs(sum(row.size for row in shards[shard_id]) - mean_shard_bytes)
            <= 1.2 * max_doc_bytes
        )
    return shards


def test_layout_is_balanced_and_sizes_match_sql(spark, medium_data):
    layout = shard_layout(spark, medium_data)
    assert all(collect_and_check_shards(layout, 40).values())
    assert_matches_sql(layout, medium_data, "stored_sizes")


def test_shards_reach_target_size_with_disjoint_bounding_boxes(spark):
    docs = make_corpus(spark, ["x" * 84] * 1600).selectExpr(
        "*", "doc_id % 40 AS east", "1000 * (doc_id DIV 40) AS north"
    )
    shards = collect_and_check_shards(
        assign_shards(docs, target_bytes=10_000, dimensions=["east", "north"]), 16
    )
    cells_per_shard = [
        {(row.east // 10, row.north // 10_000) for row in rows}
        for rows in shards.values()
    ]
    assert [len(cells) for cells in cells_per_shard] == [1] * 16


def test_skewed_duplicates_are_split_independently_of_partitioning(spark):
    rng = random.Random(0)
    docs = make_corpus(
        spark,
        ["the same text"] * 3000 + ["y" * rng.randrange(60) for _ in range(1000)],
        ["a", "b"],
    )
    sharded_df = assign_shards(docs, shards=7)
    collect_and_check_shards(sharded_df, 7)
    assert rows_of(assign_shards(docs.repartition(3, "text"), shards=7)) == rows_of(
        sharded_df
    )


def test_assigns_all_edge_case_rows_and_preserves_columns(spark):
    docs = make_edge_case_corpus(
        spark, [*EDGE_CASE_TEXTS, "long " * 200_000], ["a", None]
    )
    sharded_df = assign_shards(
        docs.withColumn("lang", lit(None).cast("string")), shards=5
    )
    assert (
        sum(map(len, collect_and_check_shards(sharded_df, 5, repeats=2).values()))
        == docs.count()
    )
    assert sorted(sharded_df.columns) == sorted(docs.columns)
    assert {row.size for row in sharded_df.where("text IS NULL").collect()} == {16}


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(make_corpus(spark, ["text"] * 90), shards=3),
        str(tmp_path / "shards"),
    )
    for shard in range(3):
        assert pyarrow.parquet.read_table(tmp_path / f"shards/shard={shard}")[
            "slot"
        ].to_pylist() == list(range(30))


def test_fewer_rows_than_shards(spark):
    assert assign_shards(make_corpus(spark, []), shards=4).collect() == []
    assert rows_of(
        assign_shards(make_corpus(spark, ["é"]), shards=4), "size", "slot"
    ) == [(18, 0)]


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(make_corpus(spark, ["text"]), shards=0)
