from __future__ import annotations

import hashlib
import random
from itertools import groupby, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_corpus,
    collect_by_id,
    make_corpus,
    generate_text,
)
from wattshed.llm.arrays import to_text_buffer
from wattshed.llm.corpus import read_documents
from wattshed.llm.queries import repeated_passages
from wattshed.llm.substring_dedup import remove_duplicate_substrings
from wattshed.llm.suffix_array import build_suffix_arrays


def brute_force(texts: dict, length: int) -> dict:
    """Deduplicate substrings naively, returning the byte size, removed spans and retained bytes per document ID."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id] = (
            len(data),
            [(run[0], run[-1] + 1) for run in runs],
            retained_bytes,
        )
    return results


def collect_results(df) -> dict:
    return {
        doc_id: (row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for doc_id, row in collect_by_id(df).items()
    }


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.text("ab", max_size=40).map(str.encode) | st.binary(max_size=30), max_size=6
    )
)
def test_suffix_arrays_match_sorted_suffixes(strings):
    text_buffer = to_text_buffer(pa.array(strings, pa.binary()))
    data = text_buffer.data.tobytes()
    suffix_array = build_suffix_arrays(text_buffer).tolist()
    for start, end in pairwise(text_buffer.offsets.tolist()):
        assert suffix_array[start:end] == sorted(
            range(start, end), key=lambda offset: data[offset:end]
        )


def test_duplicates_must_meet_min_length_within_one_document(spark):
    passage = generate_text(random.Random(1), 60)[:100]
    texts = [
        f"<{passage}>",
        f"[{passage}]",
        f"({passage[:99]})",
        passage[:50],
        passage[50:],
        "z" * 150,
    ]
    rows_by_id = collect_by_id(remove_duplicate_substrings(make_corpus(spark, texts)))
    assert [list(map(tuple, rows_by_id[doc_id].removed)) for doc_id in range(6)] == [
        [],
        [(1, 101)],
        [],
        [],
        [],
        [(1, 150)],
    ]
    assert rows_by_id[1].kept == b"[]"


@pytest.mark.parametrize(
    ("length", "max_group_bytes"), [(100, 8192), (30, 200), (3, 8)]
)
def test_matches_brute_force_with_frequent_passages_and_edge_cases(
    spark, length, max_group_bytes
):
    rng = random.Random(length)
    footer = generate_text(rng, 40)
    article = generate_text(rng, 300)
    texts = [
        f"{generate_text(rng, 9)} {footer} {generate_text(rng, 9)}" for _ in range(150)
    ]
    texts += [
        article[:offset] + "é" + article[offset + 3 :]
        for offset in range(0, len(article), 40)
    ] + [article] * 30
    texts += EDGE_CASE_TEXTS + [
        "ab" * 700,
        "é" * 300,
        "tick tock " * 200 + "\x00" * 120,
    ]
    rng.shuffle(texts)
    docs = make_edge_case_corpus(spark, texts)
    result = remove_duplicate_substrings(
        docs, length=length, max_group_bytes=max_group_bytes
    )
    assert collect_results(result) == brute_force(dict(enumerate(texts)), length)


def test_finds_duplicates_at_end_of_very_long_texts(spark):
    long_text = generate_text(random.Random(2), 60_000)
    texts = [
        long_text + long_text[5000:9000],
        "q" * 300_000,
        "start " + long_text[-400:],
    ]
    assert collect_results(
        remove_duplicate_substrings(make_corpus(spark, texts))
    ) == brute_force(dict(enumerate(texts)), 100)


def test_empty_corpus(spark):
    assert remove_duplicate_substrings(make_corpus(spark, [])).collect() == []


def test_report_matches_brute_force(spark, small_data):
    expected = brute_force(
        {
            doc_id: row.text
            for doc_id, row in collect_by_id(read_documents(spark, small_data)).items()
        },
        100,
    )
    assert {
        doc_id: tuple(row)[1:]
        for doc_id, row in collect_by_id(repeated_passages(spark, small_data)).items()
    } == {
        doc_id: (
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (size, spans, retained_bytes) in expected.items()
    }
