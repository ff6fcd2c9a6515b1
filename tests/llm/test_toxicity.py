"""Tests for the toxicity classifier. Made-up words stand in for real insults."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_corpus,
    collect_by_id,
    make_corpus,
    generate_text,
    copy_with_altered_metadata,
)
from tests.support import rows_of
from wattshed.llm.arrays import mix64
from wattshed.llm.convolution import fit_convolutional_model
from wattshed.llm.corpus import read_labels
from wattshed.llm.queries import TOXICITY_HOLDOUT_FILTER, toxicity_scores
from wattshed.llm.toxicity import calibrate_thresholds, flag_toxic, train_toxicity_model
from wattshed.session import create_literal_df

LABELS_SCHEMA = "doc_id long, label int"


def make_order_dependent_texts(count: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Generate labeled texts in which tokens 1 and 2 are adjacent and only their order determines the label."""
    rng = np.random.default_rng(0)
    labels = np.arange(count) % 2
    bigrams = [(1, 2) if label else (2, 1) for label in labels]
    texts = [
        np.insert(rng.integers(3, 12, 6), rng.integers(7), bigram) for bigram in bigrams
    ]
    return [mix64(tokens.astype(np.uint64)) for tokens in texts], labels


def test_only_wide_filters_learn_word_order():
    texts, labels = make_order_dependent_texts(1200)
    for widths, min_accuracy, max_accuracy in [((1,), 0, 0.65), ((1, 2, 3), 0.97, 1)]:
        model = fit_convolutional_model(
            texts[:1000], labels[:1000], widths=widths, table_rows=4096
        )
        assert (
            min_accuracy
            <= np.mean((model.predict(texts[1000:]) > 0.5) == labels[1000:])
            <= max_accuracy
        )


def test_gradients_match_finite_differences():
    texts, labels = make_order_dependent_texts(8)
    model = fit_convolutional_model(
        texts, labels, table_rows=64, dimensions=3, steps=20, embedding_rate=5
    )
    for name in ("embeddings", "filters", "filter_bias", "output", "output_bias"):
        setattr(model, name, getattr(model, name).astype(float))
    dense_gradients, row_indices, row_gradients = model.gradients(texts, labels)
    embedding_gradient = np.zeros_like(model.embeddings)
    np.add.at(embedding_gradient, row_indices, row_gradients)

    def compute_loss() -> float:
        return -np.mean(np.log(np.abs(1 - labels - model.predict(texts))))

    for weights, gradient in zip(
        [*model.dense_weights(), model.embeddings],
        [*dense_gradients, embedding_gradient],
    ):
        max_index = np.abs(gradient).argmax()
        base_loss = compute_loss()
        weights.flat[max_index] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            gradient.flat[max_index], rel=1e-3
        )


def test_classifies_holdout_accurately_without_label_leakage(
    spark, medium_data, tmp_path
):
    scores_df = toxicity_scores(spark, medium_data)
    rows_by_id = collect_by_id(scores_df.select("doc_id", "held_out", "score"))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in rows_by_id.items()
    )
    holdout_df = scores_df.where("held_out").join(
        read_labels(spark, medium_data), "doc_id"
    )
    positive_rate_by_label = dict(
        holdout_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] >= 0.75 and positive_rate_by_label[0] <= 0.02
    rescored_df = toxicity_scores(
        spark,
        copy_with_altered_metadata(
            spark, medium_data, tmp_path, TOXICITY_HOLDOUT_FILTER
        ),
    )
    assert (
        collect_by_id(rescored_df.select("doc_id", "held_out", "score")) == rows_by_id
    )


def test_calibrates_thresholds_per_language(spark):
    cases = [
        ("de", 0.15, 0),
        ("de", 0.405, 1),
        ("fr", 0.855, 0),
        ("fr", 1.0, 1),
        ("en", 0.0, 0),
        ("en", 0.9, 1),
    ]
    rows = list(
        enumerate(
            (cases + [(None, 0.1, 0), (None, 0.2, 1)]) * 10
            + [("es", 0.1, 0), ("es", 0.2, 1)]
        )
    )
    scores_df = create_literal_df(
        spark,
        [(doc_id, *row) for doc_id, row in rows],
        "doc_id long, lang string, score double, label int",
    )
    assert rows_of(calibrate_thresholds(scores_df, scores_df, default=0.7)) == [
        ("de", 0.4),
        ("en", 0.7),
        ("fr", 0.86),
    ]


def test_scores_edge_cases_and_flags_insults_at_end_of_very_long_text(spark):
    rng = random.Random(0)
    insults = " Grobnik, snarfle FLEEM!"
    texts = [
        generate_text(rng, 80) + insults * (doc_id % 4 == 0) for doc_id in range(120)
    ]
    texts += [
        generate_text(rng, 200_000) + insults,
        generate_text(rng, 200_000),
        *EDGE_CASE_TEXTS,
    ]
    labels = create_literal_df(
        spark,
        [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(100)] * 2
        + [(None, 1), (3, None)],
        LABELS_SCHEMA,
    )
    docs = make_edge_case_corpus(spark, texts).withColumn(
        "lang", expr("IF(doc_id % 3 = 0, NULL, lang)")
    )
    predictions_df = flag_toxic(
        docs, train_toxicity_model(docs, labels, max_bytes=40_000, steps=150), labels
    )
    assert predictions_df.where("score BETWEEN 0 AND 1").count() == docs.count()
    assert {row.doc_id for row in predictions_df.where("flagged").collect()} == {
        None,
        *range(0, 121, 4),
    }


def test_empty_tables(spark):
    labels = create_literal_df(spark, [], LABELS_SCHEMA)
    model = train_toxicity_model(make_corpus(spark, []), labels)
    assert rows_of(
        flag_toxic(make_corpus(spark, ["text"]), model, labels), "score", "flagged"
    ) == [(0.5, False)]
    assert flag_toxic(make_corpus(spark, []), model, labels).collect() == []
