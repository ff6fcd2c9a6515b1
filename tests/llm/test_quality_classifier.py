from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_corpus,
    collect_by_id,
    make_corpus,
    generate_text,
    copy_with_altered_metadata,
)
from tests.support import collect_column
from wattshed.llm.additive_model import fit_additive_model
from wattshed.llm.arrays import to_text_buffer
from wattshed.llm.corpus import read_labels
from wattshed.llm.quality_classifier import score_quality, train_quality_model
from wattshed.llm.queries import QUALITY_HOLDOUT_FILTER, quality_scores
from wattshed.llm.text_features import FEATURES, extract_text_features
from wattshed.session import create_literal_df


def test_learning_an_interaction_requires_a_pairwise_term():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(int)
    main_effects, pairwise = (
        fit_additive_model(features[:3000], labels[:3000], n_pairs=count)
        for count in (0, 1)
    )
    accuracies = [
        np.mean((model.predict(features[3000:]) > 0.5) == labels[3000:])
        for model in (main_effects, pairwise)
    ]
    assert (1, 3) in pairwise.tables and accuracies[0] < 0.6 and accuracies[1] > 0.95


def test_text_features_are_independent_of_batching():
    texts = ["one", "One one two 3,5 #\nOne one two 3,5 #\n", *EDGE_CASE_TEXTS]
    batch_features = extract_text_features(to_text_buffer(pa.array(texts)))
    assert np.array_equal(
        batch_features,
        np.vstack(
            [extract_text_features(to_text_buffer(pa.array([text]))) for text in texts]
        ),
    )
    expected = {
        "capitals": 2 / 18,
        "symbols": 2 / 36,
        "doubled_words": 2 / 8,
        "commonest_word": 4 / 8,
    }
    expected |= {
        "repeated_words": 5 / 8,
        "repeated_phrases": 2 / 6,
        "repeated_lines": 1 / 2,
        "word_length": 3,
    }
    assert {
        name: batch_features[1, FEATURES.index(name)] for name in expected
    } == pytest.approx(expected)


def test_holdout_predictions_are_accurate_without_label_leakage(
    spark, medium_data, tmp_path
):
    report = quality_scores(spark, medium_data)
    actual = collect_by_id(report)
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in actual.items()
    )
    holdout_df = report.where("held_out").join(
        read_labels(spark, medium_data), "doc_id"
    )
    assert holdout_df.selectExpr("avg(int(predicted = quality))").first()[0] >= 0.97
    assert (
        collect_by_id(
            quality_scores(
                spark,
                copy_with_altered_metadata(
                    spark, medium_data, tmp_path, QUALITY_HOLDOUT_FILTER
                ),
            )
        )
        == actual
    )


def test_handles_edge_case_rows_and_labels_and_long_low_quality_suffix(spark):
    rng = random.Random(0)
    clean_texts = [generate_text(rng, rng.randrange(60, 600)) for _ in range(80)]
    texts = [
        text if doc_id % 2 else text.upper().replace(" ", "!! ")
        for doc_id, text in enumerate(clean_texts)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(80)] * 2 + [
        (None, 1),
        (1, None),
        (80, None),
        (999, 0),
    ]
    docs = make_edge_case_corpus(
        spark, [*texts, *EDGE_CASE_TEXTS, texts[1] + texts[0] * 800]
    )
    model = train_quality_model(
        docs, create_literal_df(spark, labels, "doc_id long, label int"), max_rows=60
    )
    rows = score_quality(docs, model).select("text", "score").collect()
    scores = dict(rows)
    assert len(rows) == docs.count() and all(
        0 <= score == scores[text] <= 1 for text, score in rows
    )
    assert (
        scores[None] == scores[""]
        and scores[texts[1] + texts[0] * 800] < 0.3 < scores[texts[1]]
    )


def test_handles_empty_tables(spark):
    model = train_quality_model(
        make_corpus(spark, []), create_literal_df(spark, [], "doc_id long, label int")
    )
    assert collect_column(
        score_quality(make_corpus(spark, ["text", None]), model), "score"
    ) == [0.5, 0.5]
    assert score_quality(make_corpus(spark, []), model).collect() == []
