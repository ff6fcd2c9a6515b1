"""Rating documents with an :mod:`~wattshed.llm.additive_model` over their :mod:`~wattshed.llm.text_features`.

The model is a few lookup tables, so one can read from it why a document was rejected, and scoring shuffles nothing.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from wattshed.llm import arrays
from wattshed.llm.additive_model import AdditiveModel, fit_additive_model
from wattshed.llm.corpus import sample_labelled_docs
from wattshed.llm.text_features import FEATURES, extract_text_features


def train_quality_model(
    docs: DataFrame, labels: DataFrame, *, max_rows: int = 40_000, **options
) -> AdditiveModel:
    """Train on a random sample of at most ``max_rows`` labelled documents, where a ``label`` of 1 means high quality.

    Features are extracted on the executors, so the driver collects the sample's features but not its texts.
    ``options`` are passed to :func:`fit_additive_model`. Labels are handled as in :func:`sample_labelled_docs`.
    With no labels, every score is 0.5.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        return arrays.to_list_array(
            _map_text_features(texts, np.ravel),
            len(FEATURES) * np.arange(len(texts) + 1),
        )

    features_col = arrow_udf(extract_features, "array<double>")("text").alias(
        "features"
    )
    sample = (
        sample_labelled_docs(docs, labels, max_rows)
        .select("doc_id", "label", features_col)
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(feature_matrix, sample["label"].to_numpy(), **options)


def score_quality(
    docs: DataFrame, model: AdditiveModel, output_col: str = "score"
) -> DataFrame:
    """Add or replace ``output_col`` with the probability that each document's full text is high quality.

    The score depends only on the text, so identical texts get the same score regardless of ids and other columns.
    A null text is scored as an empty string. Empty input returns no rows.
    """

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(_map_text_features(texts, model.predict))

    return docs.withColumn(output_col, arrow_udf(score, "double")("text"))


def _map_text_features(
    texts: pa.Array, transform: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    return np.concatenate(
        [
            np.empty(0),
            *(
                transform(extract_text_features(text_slice))
                for _, text_slice in arrays.iter_text_slices(texts)
            ),
        ]
    )
