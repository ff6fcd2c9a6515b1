from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_corpus,
    collect_by_id,
    make_corpus,
    split_words,
)
from tests.support import rows_of
from wattshed.llm.corpus import read_documents
from wattshed.llm.mixing import apply_mix, plan_mix
from wattshed.llm.queries import source_mix, build_default_mix_plan
from wattshed.session import create_literal_df


def water_filling_targets(
    sizes: dict, weights: dict, budget: float, max_copies: int
) -> dict:
    targets, remaining_budget, active_weights = (
        dict.fromkeys(sizes, 0.0),
        budget * sum(sizes.values()),
        dict(weights),
    )
    while active_weights:
        shares = {
            source: remaining_budget * weight / sum(active_weights.values())
            for source, weight in active_weights.items()
        }
        capped_sources = [
            source
            for source in active_weights
            if shares[source] > max_copies * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source], remaining_budget = (
                max_copies * sizes[source],
                remaining_budget - max_copies * sizes[source],
            )
            del active_weights[source]
    return targets


def assert_meets_targets(
    plan, weights: dict | None, budget: float, max_copies: int
) -> dict:
    """Assert that ``plan`` meets its targets and return its rows by source. Default weights cycle through 3, 1, 2."""
    rows_by_source = defaultdict(list)
    for row in collect_by_id(plan).values():
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    sorted_sources = sorted(rows_by_source, key=lambda source: (source is None, source))
    weights = weights or {
        source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    targets = water_filling_targets(sizes, weights, budget, max_copies)
    for source, rows in rows_by_source.items():
        assert all(
            row.source_size == sizes[source]
            and row.target == pytest.approx(targets[source])
            for row in rows
        )
        assert all(
            abs(row.copies - row.rate) < 1 and 0 <= row.copies <= max_copies
            for row in rows
        )
        assert sum(row.size * row.rate for row in rows) == pytest.approx(
            targets[source], rel=2e-5, abs=0.01
        )
        abs_error = abs(sum(row.size * row.copies for row in rows) - targets[source])
        assert (
            abs_error
            <= max(row.size for row in rows) / 2 + 2e-5 * targets[source] + 0.01
        )
    return rows_by_source


def test_default_mix_meets_targets(spark, medium_data):
    report = source_mix(spark, medium_data)
    for rows in assert_meets_targets(report, None, 1.5, 2).values():
        assert sum(row.taken for row in rows) == pytest.approx(rows[0].target, rel=0.02)
    sizes = {
        doc_id: len(split_words(row.text))
        for doc_id, row in collect_by_id(read_documents(spark, medium_data)).items()
    }
    assert {doc_id: row.size for doc_id, row in collect_by_id(report).items()} == sizes
    assert report.where("taken <> size * copies").count() == 0


def test_sampling_rates_follow_one_exponential_tilt_per_source(spark):
    rng = random.Random(0)
    weights = {"up": 3.0, "down": 0.05, "even": 1.0}
    docs = make_corpus(
        spark,
        ["w " * int(rng.lognormvariate(3, 1)) for _ in range(800)],
        [*weights, "unwanted"],
    )
    plan = plan_mix(
        docs,
        create_literal_df(spark, weights.items(), "source string, weight double"),
        max_copies=4,
    )
    for rows in assert_meets_targets(plan, weights, 1.0, 4).values():
        tilts = [
            math.log(row.rate) / row.size
            for row in rows
            if row.size and 1e-200 < row.rate < 3.999
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_rounding_of_skewed_duplicates_is_independent_of_partitioning(
    spark, without_broadcasts, without_adaptive_plans
):
    docs = make_corpus(spark, ["one two three"] * 3000, ["b", "b", "b", "b", "a", "c"])
    plan = build_default_mix_plan(docs)
    assert_meets_targets(plan, None, 1.5, 2)
    assert rows_of(build_default_mix_plan(docs.repartition(3))) == rows_of(plan)


def test_mix_handles_edge_cases_and_preserves_schema(spark):
    texts = [*EDGE_CASE_TEXTS, "w " * 300_000, *EDGE_CASE_TEXTS, None]
    docs = make_edge_case_corpus(spark, texts, ["z", None, "é", "", "Z", "😀", "Ａ"])
    plan = build_default_mix_plan(docs)
    assert sum(map(len, assert_meets_targets(plan, None, 1.5, 2).values())) == len(
        texts
    )
    assert plan.where("size = 0 AND copies <> 1").count() == 0
    mixed_df = apply_mix(docs, plan)
    assert mixed_df.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        {doc_id: row.copies for doc_id, row in collect_by_id(plan).items()}
    )


def test_handles_empty_corpus_and_texts_without_words(spark):
    assert build_default_mix_plan(make_corpus(spark, [])).collect() == []
    assert (
        rows_of(
            build_default_mix_plan(make_corpus(spark, [None, " "])), "target", "copies"
        )
        == [(0.0, 1)] * 2
    )
