"""Test shared operators against brute-force results, using low thresholds to trigger skew handling on small inputs."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import pairwise

import numpy
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from tests.support import assert_same_rows, physical_plan, rows_of, collect_column
from wattshed.operators import joins
from wattshed.operators.compare import fingerprint, diff_by_key, diff_rows
from wattshed.operators.dedup import first_per_key, repeated_keys
from wattshed.operators.percentiles import aggregate_with_percentile
from wattshed.operators.sequences import find_flagged_runs, find_gaps, as_of_join
from wattshed.operators.shaping import date_spine, rank_top_n
from wattshed.session import fits_broadcast, create_literal_df

# Start just before 1970 to cover negative epoch offsets, which would round in the opposite direction.
START = datetime(1969, 12, 31, 23, 50)


def random_times(rng: random.Random, count: int) -> dict[int, list[datetime]]:
    """Generate sorted, distinct timestamps for a hot key, a sparse key and a single-event key."""
    offsets = {
        key: sorted(rng.sample(range(4000), size))
        for key, size in {1: count, 2: count // 10, 3: 1}.items()
    }
    return {
        key: [START + timedelta(seconds=offset / 2) for offset in offsets[key]]
        for key in offsets
    }


def test_first_per_key_selects_whole_row_with_nulls_last(spark):
    rows = [
        ("a", None, 1),
        ("a", 2, 9),
        ("a", 2, None),
        ("a", 3, 0),
        (None, None, None),
        (None, None, 5),
    ]
    rows = create_literal_df(spark, rows, "key string, x int, y int")
    deduplicated_df = first_per_key(rows, ["key"], ["x", "y"], {"copies": "count(*)"})
    assert rows_of(deduplicated_df) == [("a", 2, 9, 4), (None, None, 5, 2)]
    assert rows_of(repeated_keys(rows, ["key", "x"])) == [("a", 2, 2), (None, None, 2)]


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("salted_keys", [1, 1000])
def test_salted_lookup_matches_unsalted_join(spark, monkeypatch, how, salted_keys):
    monkeypatch.setattr(joins, "MAX_SALTED_KEYS", salted_keys)
    fact_df = spark.range(0, 900, 1, 6).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 40 END AS key", "id"
    )
    lookup_df = create_literal_df(
        spark,
        [(7, "a"), (7, "a"), (7, "b"), (4, "c"), (None, "d")],
        "key bigint, name string",
    )
    salted_df = joins.lookup_join(fact_df, lookup_df, ["key"], how, max_rows=50)
    assert rows_of(salted_df) == rows_of(fact_df.join(lookup_df, "key", how))


@pytest.mark.usefixtures("without_broadcasts", "without_adaptive_plans")
def test_lookup_join_distributes_skewed_key_across_tasks(spark):
    fact_df = spark.range(0, 30_000, 1, 32).selectExpr("IF(id % 3 = 0, 7, id) AS key")
    joined_df = joins.lookup_join(
        fact_df, spark.range(30_000).toDF("key"), ["key"], max_rows=1_000
    )
    rows_per_task = collect_column(
        joined_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert sum(rows_per_task) == 30_000
    assert max(rows_per_task) < 6_000


def test_only_small_tables_fit_broadcast_threshold(spark):
    assert fits_broadcast(spark.range(1_000))
    assert not fits_broadcast(spark.range(10**9))


def test_small_batch_prefilters_large_table_before_anti_join(spark):
    batch_df = create_literal_df(spark, [(5,), (-5,), (-5,), (None,)], "id bigint")
    unmatched_df = joins.exclude_existing_keys(batch_df, spark.range(5_000_000), ["id"])
    assert "LeftSemi, BuildRight" in physical_plan(unmatched_df)
    assert collect_column(unmatched_df, "id") == [-5, -5, None]


def test_marks_only_large_groups_and_preserves_rows(spark):
    df = spark.range(30_000).selectExpr("IF(id % 3 = 0, -1, id % 500) AS key")
    marked_df = joins.mark_large_groups(df, ["key"], max_rows=2_000)
    assert rows_of(marked_df.groupBy("in_large_group").count()) == [
        (False, 20_000),
        (True, 10_000),
    ]
    assert joins.mark_large_groups(df, ["key"], max_rows=200_000) is None


@pytest.mark.parametrize(
    ("fraction", "max_rows"), [(0.95, 100_000), (0.95, 40), (0.5, 40), (1.0, 1)]
)
def test_percentiles_are_exact_for_groups_of_any_size(spark, fraction, max_rows):
    rng = random.Random(1)
    groups = {
        "spread": [(rng.uniform(-5, 5), rng.randint(1, 3)) for _ in range(300)],
        "far outlier": [(1 + rng.random() * 1e-9, 1) for _ in range(200)]
        + [(1e300, 1), (-1e300, 2)],
        "all equal": [(2.5, 2)] * 100,
        "single": [(7.0, 1)],
        None: [(float(value), 1) for value in range(60)],
    }
    rows = [(group, *pair) for group, pairs in groups.items() for pair in pairs]
    result_df = aggregate_with_percentile(
        create_literal_df(spark, rows, "name string, kwh double, copies bigint"),
        ["name"],
        [F.sum("copies")],
        value="kwh",
        weight="copies",
        fraction=fraction,
        name="percentile",
        max_rows=max_rows,
    )
    expanded = {group: numpy.repeat(*zip(*pairs)) for group, pairs in groups.items()}
    expected = [
        (group, len(values), float(numpy.quantile(values, fraction)))
        for group, values in expanded.items()
    ]
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("limit", [5, 60])
def test_find_gaps_matches_brute_force(spark, limit):
    times = random_times(random.Random(limit), 400)
    events_df = create_literal_df(
        spark,
        [(key, ts) for key in times for ts in times[key] * 2],
        "key int, at timestamp_ntz",
    )
    expected = [
        (key, earlier, later, int((later - earlier).total_seconds()))
        for key in times
        for earlier, later in pairwise(times[key])
        if later - earlier > timedelta(seconds=limit)
    ]
    assert_same_rows(find_gaps(events_df, ["key"], "at", limit).collect(), expected)


@pytest.mark.parametrize("slice_seconds", [1, 45, 86_400])
@pytest.mark.parametrize("max_pause", [None, 8])
def test_flagged_runs_are_independent_of_time_bucket_size(
    spark, slice_seconds, max_pause
):
    rng = random.Random(2)
    times = random_times(rng, 400)
    events = [
        (key, ts, rng.random() < 0.8, rng.randrange(9))
        for key in times
        for ts in times[key]
    ]

    expected_runs = []
    for prev_row, (key, ts, flagged, size), next_row in zip(
        [None, *events], events, [*events[1:], None]
    ):
        if flagged:
            continues_run = prev_row and prev_row[0] == key and prev_row[2]
            if not continues_run or (
                max_pause and ts - prev_row[1] > timedelta(seconds=max_pause)
            ):
                expected_runs.append((key, ts, ts, 0, 0, None))
            _, start, _, count, total, _ = expected_runs.pop()
            expected_runs.append(
                (
                    key,
                    start,
                    ts,
                    count + 1,
                    total + size,
                    next_row[1] if next_row and next_row[0] == key else None,
                )
            )

    result_df = find_flagged_runs(
        create_literal_df(
            spark, events, "key int, at timestamp_ntz, flagged boolean, size int"
        ),
        ["key"],
        "at",
        "flagged",
        max_pause_seconds=max_pause,
        measures={"size": "sum"},
        slice_seconds=slice_seconds,
    )
    assert_same_rows(result_df.collect(), expected_runs)


@pytest.mark.parametrize("slice_seconds", [1, 45, 86_400])
def test_as_of_join_matches_brute_force(spark, slice_seconds):
    rng = random.Random(3)
    times = random_times(rng, 300)
    changes = defaultdict(
        list,
        {1: rng.sample(times[1][20:], 15), 2: random_times(rng, 50)[2], 9: [START]},
    )
    events = [(key, ts) for key in times for ts in times[key] * 2]
    joined_df = as_of_join(
        create_literal_df(spark, events, "key int, at timestamp_ntz"),
        create_literal_df(
            spark,
            [(key, ts) for key in changes for ts in changes[key]],
            "key int, since timestamp_ntz",
        ),
        ["key"],
        "at",
        "since",
        slice_seconds,
    )
    expected = [
        (
            key,
            ts,
            max(
                (valid_from for valid_from in changes[key] if valid_from <= ts),
                default=None,
            ),
        )
        for key, ts in events
    ]
    assert_same_rows(joined_df.select("key", "at", "version.since").collect(), expected)


def test_fingerprint_ignores_row_order_but_detects_duplicates_and_null_positions(spark):
    def hash_rows(*rows):
        return fingerprint(create_literal_df(spark, rows, "a string, b string"))

    assert hash_rows(("x", None), ("y", "z")) == hash_rows(("y", "z"), ("x", None))
    assert hash_rows(("x", None)) != hash_rows((None, "x"))
    assert hash_rows(("x", "x"), ("x", "x"), ("y", "y")) != hash_rows(
        ("x", "x"), ("y", "y"), ("y", "y")
    )


def test_diff_rows_counts_duplicates(spark):
    expected_df = create_literal_df(spark, [(1,), (1,), (1,), (None,), (2,)], "a int")
    actual_df = create_literal_df(spark, [(1,), (None,), (None,), (2,)], "a int")
    assert diff_rows(expected_df, actual_df) == (2, 1)
    assert diff_rows(expected_df, actual_df.toDF("b")) == (5, 4)


def test_diff_by_key_reports_changed_columns(spark):
    schema = "key int, a string, b string"
    previous_df = create_literal_df(
        spark, [(1, "x", None), (2, "x", None), (3, None, None)], schema
    )
    current_df = create_literal_df(
        spark, [(1, "x", None), (2, "X", ""), (4, None, None)], schema
    )
    assert rows_of(
        diff_by_key(previous_df, current_df, ["key"], ["a", "b"]),
        "key",
        "change_type",
        "changed_columns",
    ) == [
        (1, "unchanged", None),
        (2, "changed", "a,b"),
        (3, "removed", None),
        (4, "added", None),
    ]


def test_rank_top_n_avoids_full_sort(spark):
    top_df = rank_top_n(spark.range(1000), 2, [desc("id")])
    assert "TakeOrderedAndProject" in physical_plan(top_df)
    assert rows_of(top_df) == [(1, 999), (2, 998)]


def test_date_spines(spark):
    assert date_spine(spark, date(2024, 1, 1), date(2024, 12, 31)).count() == 366
    months_df = date_spine(spark, date(2024, 1, 31), date(2024, 3, 31), "month")
    assert collect_column(months_df, "date") == [
        date(2024, 1, 31),
        date(2024, 2, 29),
        date(2024, 3, 31),
    ]
    with pytest.raises(ValueError, match="before it starts"):
        date_spine(spark, date(2024, 1, 2), date(2024, 1, 1))
