from __future__ import annotations

import random

from pyspark.sql.functions import spark_partition_id

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_matches_sql,
    make_edge_case_corpus,
    collect_by_id,
    make_corpus,
)
from tests.support import collect_column
from wattshed.llm.line_dedup import (
    apply_bitmaps,
    build_keep_bitmaps,
    find_duplicate_occurrences,
)
from wattshed.llm.queries import repeated_lines


def brute_force(texts: list) -> dict:
    """Return the line count, dropped line count and deduplicated text for each document."""
    first_doc_ids, results = {}, {}
    for doc_id, text in enumerate(texts):
        lines = (text or "").split("\n")
        keys = [ascii_lower(line).strip(" \t\n\x0b\f\r") for line in lines]
        kept_lines = [
            line
            for line, key in zip(lines, keys)
            if len(key) < 10 or first_doc_ids.setdefault(key, doc_id) == doc_id
        ]
        results[doc_id] = (
            len(lines),
            len(lines) - len(kept_lines),
            "\n".join(kept_lines),
        )
    return results


def test_bitmaps_alternate_between_kept_and_dropped_runs(spark):
    line_a = "a shared first line"
    line_b = "a shared second line"
    texts = [
        f"{line_a}\n{line_b}\n{line_a}",
        f"{line_a}\n{line_b}\nown\n\n{line_b}",
        f"own\n{line_a}\nown",
    ]
    actual = collect_by_id(build_keep_bitmaps(make_corpus(spark, texts)))
    assert [actual[doc_id].keep_runs for doc_id in range(3)] == [
        [3],
        [0, 2, 2, 1],
        [1, 1, 1],
    ]


def test_matches_brute_force_with_hot_key_and_edge_cases(spark):
    rng = random.Random(0)
    lines = [
        "123456789",
        "1234567890",
        "😀" * 9,
        "😀" * 10,
        "École normale",
        "école normale",
        "ÉCOLE NORMALE\r",
        "",
    ]
    lines += [
        "\xa0padded line here",
        " \tpadded line here\x0b\f",
        "padded line here",
        "padded  line here",
    ]
    texts = [
        "\n".join([*rng.choices(lines, k=3), "Back to top", f"line number {n // 2}"])
        for n in range(900)
    ]
    texts += EDGE_CASE_TEXTS * 2 + [
        "\n".join(f"a very long text, line {n * step}" for n in range(60_000))
        for step in (2, 1)
    ]
    docs = make_edge_case_corpus(spark, texts)
    actual = collect_by_id(apply_bitmaps(docs, build_keep_bitmaps(docs)))
    assert {
        doc_id: (row.n_lines, row.n_dropped, row.text) for doc_id, row in actual.items()
    } == brute_force(texts)


def test_hot_key_is_distributed_across_partitions(spark, without_adaptive_plans):
    columns = (
        "xxhash64(id * (id % 2)) AS high",
        "0L AS low",
        "id AS doc_id",
        "0 AS line_no",
    )
    hashes = spark.range(40_000).selectExpr(*columns)
    partition_counts = collect_column(
        find_duplicate_occurrences(hashes).groupBy(spark_partition_id()).count(),
        "count",
    )
    assert sum(partition_counts) == 19_999 and max(partition_counts) < 8_000


def test_handles_empty_corpus(spark):
    docs = make_corpus(spark, [])
    assert apply_bitmaps(docs, build_keep_bitmaps(docs)).collect() == []


def test_report_matches_sql(spark, medium_data):
    assert_matches_sql(
        repeated_lines(spark, medium_data), medium_data, "repeated_lines"
    )
