"""Tests for secret scanning. All keys and passwords are fake."""

from __future__ import annotations

import hashlib
import random
import re
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    generate_text,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
)
from wattshed.llm.corpus import read_documents
from wattshed.llm.queries import secret_findings
from wattshed.llm.secret_scan import (
    find_secrets,
    build_training_samples,
    train_randomness_model,
)

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def brute_force(text: str | None) -> list[tuple]:
    text = text or ""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        f"{generate_text(rng, 30)} {rng.randrange(10**9)} {generate_text(rng, 30)}"
        for _ in range(200)
    ]
    return train_randomness_model(
        build_training_samples(make_corpus(spark, texts + EDGE_CASE_TEXTS))
    )


def test_pattern_spans_match_brute_force(spark, model):
    parts = [
        "token",
        "Api_Key",
        "APIKEY",
        "paſsword",
        "passwd",
        "=",
        ": ",
        " ",
        '"',
        "'",
        "abc",
        "abcdef",
    ]
    parts += ["😀", "é", "\n", "AKIA", "AKIA" + "Z" * 15, "0123456789ab", "0" * 23, "7"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=count)) for count in [40] * 400 + [200_000]]
    texts += [*EDGE_CASE_TEXTS, "token: token: abcdefgh", "secret=" + "f" * 200_000]
    actual = collect_by_id(
        find_secrets(
            with_conflicting_columns(make_corpus(spark, texts).repartition(2)), model
        )
    )
    for doc_id, text in enumerate(texts):
        assert [
            tuple(span) for span in actual[doc_id].spans if span.kind != "random"
        ] == brute_force(text)


def test_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(2)
    alphabets = [
        ascii_letters + digits,
        ascii_uppercase + digits,
        ascii_lowercase + digits,
        digits + "ABCDEF",
    ]
    keys = ["".join(rng.choices(alphabet, k=32)) for alphabet in alphabets * 50]
    phrases = [generate_text(rng, 8) for _ in range(50)]
    styles = [(str.lower, "_"), (str.title, ""), (str.upper, "_")]
    identifiers = [
        convert_case(phrase).replace(" ", separator)
        for phrase in phrases
        for convert_case, separator in styles
    ]
    actual = collect_by_id(
        find_secrets(
            make_corpus(spark, [f"é {token}." for token in keys + identifiers]), model
        )
    )
    flagged = [
        ("random", 2, 2 + len(token)) in map(tuple, actual[doc_id].spans)
        for doc_id, token in enumerate(keys + identifiers)
    ]
    assert sum(flagged[: len(keys)]) >= 0.97 * len(keys) and sum(
        flagged[len(keys) :]
    ) <= 0.02 * len(identifiers)


def test_handles_duplicate_ids_null_ids_and_empty_corpus(spark, model):
    assert find_secrets(
        with_duplicate_and_null_ids(make_corpus(spark, EDGE_CASE_TEXTS)), model
    ).count() == 4 * len(EDGE_CASE_TEXTS)
    untrained_model = train_randomness_model(
        build_training_samples(make_corpus(spark, []))
    )
    assert (
        find_secrets(make_corpus(spark, ["Zq8xV2mK9pL4wN7rT1yB6"]), untrained_model)
        .first()
        .spans
        == []
    )
    assert find_secrets(make_corpus(spark, []), untrained_model).collect() == []


def test_report_matches_brute_force(spark, medium_data):
    actual = collect_by_id(secret_findings(spark, medium_data))
    for doc_id, document in collect_by_id(read_documents(spark, medium_data)).items():
        spans, row = brute_force(document.text), actual[doc_id]
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("random")
        ] == formatted_spans
        assert (row.n_random > 0) == bool(spans)
