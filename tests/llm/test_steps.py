"""Tests for the shared pipeline steps and the scalability of the operators' physical plans."""

from __future__ import annotations

import re
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from tests.llm.support import make_documents
from tests.support import physical_plan, rows_of, collect_column
from wattshed.llm import queries, steps
from wattshed.llm.corpus import deduplicate_by_id
from wattshed.storage.scratch import materialize


def test_deduplicates_by_id_and_drops_null_ids(spark):
    rows = [
        (1, "a", "en", "x"),
        (1, "b", "de", "y"),
        (1, None, "fr", "z"),
        (2, None, None, None),
        (None, "c", "", ""),
    ]
    assert rows_of(deduplicate_by_id(make_documents(spark, rows * 2))) == [
        rows[1],
        rows[3],
    ]


def test_running_total_spans_partitions_of_skewed_group(spark, without_adaptive_plans):
    df = spark.range(3000).selectExpr("id", "IF(id % 10 = 0, 'rare', NULL) AS kind")
    totals_df = steps.with_running_total(
        df, "total", col("id"), ["id"], ["kind"]
    ).where("kind IS NULL")
    assert collect_column(totals_df, "total") == list(
        accumulate(i for i in range(3000) if i % 10)
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(5000).withColumnRenamed("id", "doc_id")
    first, second = (
        collect_column(steps.sample_by_id(input_df, 100), "doc_id")
        for input_df in (df, df.repartition(3))
    )
    assert first == second and len(first) == 100


@pytest.mark.parametrize(
    "name",
    ["source_mix", "shard_layout", "secret_findings", "host_quality", "repeated_lines"],
)
def test_plans_avoid_cross_joins_and_python_execution(
    spark, small_data, monkeypatch, name
):
    plans = []

    def materialize_spy(df):
        plans.append(physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(steps, "materialize", materialize_spy)
    materialize_spy(getattr(queries, name)(spark, small_data))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|InPandas|InArrow|ExistingRDD",
        "".join(plans),
    )
