from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_edge_case_corpus,
    collect_by_id,
    make_corpus,
    generate_text,
    split_words,
)
from wattshed.llm.arrays import counts_to_offsets
from wattshed.llm.components import connected_components
from wattshed.llm.corpus import read_documents
from wattshed.llm.divide_skip import InvertedIndex
from wattshed.llm.jaccard_join import jaccard_components
from wattshed.llm.queries import near_duplicate_components
from wattshed.llm.set_search import find_similarity_links
from wattshed.session import create_literal_df


def brute_force(texts: dict, width: int, percent: int) -> dict:
    """Return the shingle count, component ID and link count for each document by comparing all pairs."""
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(ascii_lower(text))
        shingles[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, 1))
            if words
        }
    component_ids = {doc_id: doc_id for doc_id in shingles}
    link_counts = dict.fromkeys(shingles, 0)
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= percent * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            link_counts[left], link_counts[right] = (
                link_counts[left] + 1,
                link_counts[right] + 1,
            )
            low, high = sorted((component_ids[left], component_ids[right]))
            component_ids.update(
                {
                    doc_id: low
                    for doc_id, label in component_ids.items()
                    if label == high
                }
            )
    return {
        doc_id: (len(shingles[doc_id]), component_ids[doc_id], link_counts[doc_id])
        for doc_id in shingles
    }


def generate_near_duplicates(seed: int) -> list[str | None]:
    """Generate chains and clusters of edited texts with similarities above and below the thresholds.

    Also includes boilerplate pages that differ only by a suffix, exact duplicates and edge-case texts.
    """
    rng, texts = random.Random(seed), []
    for n_words, n_variants in [(8, 10), (40, 25), (90, 60), (90, 30), (400, 6)]:
        variants = [generate_text(rng, n_words).split()]
        for _ in range(n_variants):
            words = list(rng.choice([variants[0], variants[-1]]))
            position = rng.randrange(len(words))
            words[position : position + rng.randrange(2)] = generate_text(
                rng, rng.randrange(3), 12
            ).split()
            variants.append(words)
        texts += map(" ".join, variants)
    for page in (generate_text(rng, 100), generate_text(rng, 14)):
        texts += [f"{page} stamp{i // 2}" for i in range(12)]
    texts += (
        [generate_text(rng, 30, 6) for _ in range(30)]
        + [texts[0].upper()] * 40
        + EDGE_CASE_TEXTS * 2
    )
    long_text = generate_text(rng, 30_000)
    texts += [
        long_text,
        long_text + " and a little more",
        long_text[: len(long_text) // 2] + generate_text(rng, 15_000),
    ]
    rng.shuffle(texts)
    return texts


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 59), min_size=1), min_size=1, max_size=40),
    st.integers(1, 40),
)
def test_search_returns_exactly_the_sets_meeting_min_overlap(sets, min_overlap):
    sets = [
        set(range(50)),
        *sets,
        *(set(range(60)) - excluded | {0} for excluded in sets),
    ]
    index = InvertedIndex(
        np.array([token for tokens in sets for token in tokens]),
        counts_to_offsets([len(tokens) for tokens in sets]),
    )
    actual = index.search(0, min_overlap, np.arange(len(sets)) % 7 != 3)
    overlaps = {
        set_id: len(tokens & sets[0])
        for set_id, tokens in enumerate(sets)
        if set_id % 7 != 3
    }
    assert dict(zip(*actual)) == {
        set_id: overlap
        for set_id, overlap in overlaps.items()
        if overlap >= min_overlap
    }


@pytest.mark.parametrize(
    ("width", "percent", "count_links", "block_tokens"),
    [(3, 90, False, 8000), (5, 80, True, 8000), (2, 50, True, 10**6)],
)
def test_matches_brute_force_with_large_clusters_and_edge_cases(
    spark, width, percent, count_links, block_tokens
):
    texts = generate_near_duplicates(percent)
    docs = make_edge_case_corpus(spark, texts)
    options = {
        "width": width,
        "threshold": percent / 100,
        "count_links": count_links,
        "block_tokens": block_tokens,
    }
    actual = collect_by_id(jaccard_components(docs, **options))
    expected = brute_force(dict(enumerate(texts)), width, percent)
    assert {doc_id: row[1:] for doc_id, row in actual.items()} == {
        doc_id: row[: 2 + count_links] for doc_id, row in expected.items()
    }


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        "a b c d e f g h i j",
        "a b c d e f g h i",
        "k l m n o p q r s",
        "k l m n o p q r",
    ]
    actual = collect_by_id(
        jaccard_components(make_corpus(spark, texts), width=1, threshold=0.9)
    )
    assert [actual[doc_id].component_id for doc_id in range(4)] == [0, 0, 2, 3]


def test_large_near_duplicate_cluster_is_connected_with_linear_link_count(spark):
    rng = random.Random(0)
    rows = [(node, 98, 1, sorted(rng.sample(range(100), 98))) for node in range(1500)]
    sets = create_literal_df(
        spark, rows, "node long, size long, weight long, tokens array<long>"
    )
    links = find_similarity_links(
        sets, Fraction(9, 10), count_links=False, block_tokens=50_000
    )
    assert links.groupBy().sum("linked_weight").first()[0] < 20 * len(rows)
    assert (
        connected_components(links.select("node", "root"))
        .where("component = 0")
        .count()
        == len(rows) - 1
    )


def test_connected_components_of_long_shuffled_chain(spark):
    nodes = random.Random(0).sample(range(-50, 150), 200)
    links = create_literal_df(
        spark,
        [*zip(nodes, nodes[1:]), (900, 901), (901, 900), (950, 950)],
        "one long, other long",
    )
    assert dict(connected_components(links).collect()) == {
        **dict.fromkeys(range(-49, 150), -50),
        901: 900,
    }


def test_handles_empty_corpus(spark):
    assert jaccard_components(make_corpus(spark, [])).collect() == []


def test_report_matches_brute_force(spark, small_data):
    expected = brute_force(
        {
            doc_id: row.text
            for doc_id, row in collect_by_id(read_documents(spark, small_data)).items()
        },
        3,
        90,
    )
    actual = collect_by_id(near_duplicate_components(spark, small_data))
    assert {doc_id: row[1:] for doc_id, row in actual.items()} == {
        doc_id: row[:2] for doc_id, row in expected.items()
    }
