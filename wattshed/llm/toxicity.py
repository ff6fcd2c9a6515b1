"""Finding toxic documents with a :mod:`~wattshed.llm.convolution` model and a threshold for each language."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    explode,
    expr,
    floor,
    least,
    lit,
    max_by,
    sequence,
    struct,
    xxhash64,
)

from wattshed.llm import arrays
from wattshed.llm.convolution import ConvolutionalModel, fit_convolutional_model
from wattshed.llm.corpus import TEXT, resolve_labels, sample_labelled_docs
from wattshed.llm.steps import checkpoint
from wattshed.llm.tokens import tokenize
from wattshed.operators.joins import lookup_join

# Candidate thresholds are multiples of 1 / _THRESHOLD_STEPS.
_THRESHOLD_STEPS = 100


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 10_000,
    max_bytes: int = 20 * 1024**2,
    **options,
) -> ConvolutionalModel:
    """Train on a random sample of untruncated, labelled documents, where a ``label`` of 1 means toxic.

    The sample is deduplicated and capped at ``max_rows`` documents and ``max_bytes`` of text. ``options`` are passed
    to :func:`fit_convolutional_model`. Labels are resolved as in :func:`sample_labelled_docs`; with no labels, the
    model always predicts 0.5.
    """
    candidates = checkpoint(
        sample_labelled_docs(docs, labels, max_rows).selectExpr(
            "*", f"octet_length({TEXT}) AS size"
        )
    )
    grouped = candidates.where(col("size") <= max_bytes).groupBy(
        xxhash64("text"), "label", "size"
    )
    deduped = grouped.agg(F.min(struct("draw", "doc_id")).alias("first"))
    capped = deduped.withColumn(
        "bytes", F.sum("size").over(Window.orderBy("first"))
    ).where(col("bytes") <= max_bytes)
    sample = (
        candidates.join(broadcast(capped.select("first.doc_id")), "doc_id")
        .toArrow()
        .sort_by("doc_id")
    )
    sequences = [
        hashes
        for _, batch in arrays.iter_text_slices(sample["text"].combine_chunks())
        for hashes in _tokenize_to_hashes(batch)
    ]
    return fit_convolutional_model(sequences, sample["label"].to_numpy(), **options)


def score_toxicity(
    docs: DataFrame, model: ConvolutionalModel, output_col: str = "score"
) -> DataFrame:
    """Add or replace ``output_col`` with the probability that each document's full text is toxic.

    Scores depend only on the text, so identical texts get the same score regardless of ID or other columns. Null
    text is scored as an empty string, and empty input returns no rows.
    """
    broadcast_params = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score(texts: pa.Array) -> pa.Array:
        local_model = ConvolutionalModel(**broadcast_params.value)
        scores = (
            local_model.predict(_tokenize_to_hashes(batch))
            for _, batch in arrays.iter_text_slices(texts)
        )
        return pa.array(np.concatenate([np.empty(0), *scores]))

    return docs.withColumn(output_col, arrow_udf(score, "double")("text"))


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, *, default: float, min_examples: int = 10
) -> DataFrame:
    """Return the ``threshold`` that maximizes F1 for each ``lang``, using all labelled rows of ``scored``.

    Ties go to the threshold closest to ``default``. Languages with fewer than ``min_examples`` of either class are
    omitted.
    """
    labelled = (
        scored.where("lang IS NOT NULL")
        .select("doc_id", "lang", "score")
        .join(resolve_labels(labels), "doc_id")
    )
    histogram = labelled.groupBy(
        "lang", floor(col("score") * _THRESHOLD_STEPS).alias("bin")
    ).agg(F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean"))
    candidates = histogram.withColumn(
        "step", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
    )
    metrics = candidates.groupBy(
        "lang", (col("step") / _THRESHOLD_STEPS).alias("threshold")
    ).agg(
        expr(
            "try_divide(2 * sum(IF(bin >= step, toxic, 0)), sum(toxic + IF(bin >= step, toxic + clean, 0))) AS f1"
        ),
        least(F.sum("toxic"), F.sum("clean")).alias("examples"),
    )
    ranking_key = struct("f1", -F.abs(col("threshold") - default), "threshold")
    best_threshold = max_by("threshold", ranking_key).alias("threshold")
    return (
        metrics.where(col("examples") >= min_examples)
        .groupBy("lang")
        .agg(best_threshold)
    )


def flag_toxic(
    docs: DataFrame,
    model: ConvolutionalModel,
    labels: DataFrame,
    *,
    default: float = 0.7,
) -> DataFrame:
    """Flag documents whose toxicity score is at or above their language's threshold.

    Returns ``doc_id``, ``lang``, ``score``, ``threshold`` and ``flagged`` for every input row. Null languages and
    languages with too few ``labels`` fall back to the ``default`` threshold.
    """
    scored = checkpoint(
        score_toxicity(docs.select("doc_id", "lang", "text"), model).drop("text")
    )
    thresholds = checkpoint(calibrate_thresholds(scored, labels, default=default))
    with_thresholds = lookup_join(scored, thresholds, ["lang"], "left").fillna(
        {"threshold": default}
    )
    return with_thresholds.selectExpr(
        "doc_id", "lang", "score", "threshold", "score >= threshold AS flagged"
    )


def _tokenize_to_hashes(texts: arrays.TextBuffer) -> list[np.ndarray]:
    tokens = tokenize(texts)
    return np.split(tokens.hashes, tokens.offsets[1:-1])
