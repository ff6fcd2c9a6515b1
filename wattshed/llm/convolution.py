"""A convolutional text classifier in NumPy (Kim, EMNLP 2014) over hashed word embeddings.

Each word vector is the sum of two rows of one embedding table, so no vocabulary is needed and words that collide on
one row remain distinguishable. Filters of several widths are convolved over the vectors, max-pooled over the whole
text, and combined by a logistic output layer.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from wattshed.llm import arrays
from wattshed.llm.additive_model import sigmoid

# Maximum number of windows convolved at a time, regardless of text length.
_WINDOW_BATCH_SIZE = 4096

# Embedding row used to pad the end of a text. It is kept at zero.
_PADDING = -1


@dataclass
class ConvolutionalModel:
    """A text CNN. ``filters`` has one row per filter, sized to the widest window and zero outside the ``reach`` mask."""

    embeddings: np.ndarray
    filters: np.ndarray
    reach: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @property
    def width(self) -> int:
        return self.filters.shape[1] // self.embeddings.shape[1]

    def rows_of(self, words: np.ndarray) -> np.ndarray:
        """Return the two embedding row indices of each word, right-padded for the trailing windows."""
        rows = np.full((2, max(len(words), 1) + self.width - 1), _PADDING, np.int32)
        rows[:, : len(words)] = words.view(np.uint32).reshape(-1, 2).T % np.uint32(
            len(self.embeddings) - 1
        )
        return rows

    def strongest_windows(self, rows: np.ndarray) -> np.ndarray:
        """Apply max pooling and return the embedding row indices of each filter's highest-response window."""
        width = self.width
        filter_ids = np.arange(len(self.filters))
        maxima = np.full(len(filter_ids), -np.inf, np.float32)
        starts = np.zeros(len(filter_ids), np.int64)
        for batch_start in range(0, rows.shape[1] - width + 1, _WINDOW_BATCH_SIZE):
            vectors = self.vectors(
                rows[:, batch_start : batch_start + _WINDOW_BATCH_SIZE + width - 1]
            )
            n_windows = len(vectors) - width + 1
            responses = (
                self.filters
                @ np.hstack(
                    [vectors[offset : offset + n_windows] for offset in range(width)]
                ).T
            )
            argmax = responses.argmax(axis=1)
            improved = responses[filter_ids, argmax] > maxima
            maxima[improved], starts[improved] = (
                responses[filter_ids, argmax][improved],
                batch_start + argmax[improved],
            )
        return rows[:, starts[:, None] + np.arange(width)]

    def vectors(self, rows: np.ndarray) -> np.ndarray:
        return self.embeddings.take(rows[0], axis=0) + self.embeddings.take(
            rows[1], axis=0
        )

    def forward(self, texts: Sequence[np.ndarray]) -> tuple[np.ndarray, ...]:
        """Return the pooled windows' rows and vectors, the activations and the scores for arrays of word hashes."""
        rows = np.stack(
            [self.strongest_windows(self.rows_of(words)) for words in texts], axis=1
        )
        windows = self.vectors(rows).reshape(len(texts), *self.filters.shape)
        activations = np.maximum(
            (windows * self.filters).sum(axis=2) + self.filter_bias, 0
        )
        log_odds = (activations * self.output).sum(
            axis=1, dtype=float
        ) + self.output_bias
        return rows, windows, activations, sigmoid(log_odds)

    def predict(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        return self.forward(texts)[-1]

    def gradients(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> tuple[list, np.ndarray, np.ndarray]:
        """Return mean log loss gradients for :meth:`dense_weights`, the embedding rows used, and their gradients."""
        rows, windows, activations, scores = self.forward(texts)
        errors = ((scores - labels) / len(labels)).astype(np.float32)
        response_grads = errors[:, None] * self.output * (activations > 0)
        filter_grads = (response_grads[:, :, None] * windows).sum(axis=0) * self.reach
        dense_grads = [
            filter_grads,
            response_grads.sum(axis=0),
            errors @ activations,
            errors.sum(keepdims=True),
        ]
        vector_grads = (response_grads[:, :, None] * self.filters).reshape(
            -1, self.embeddings.shape[1]
        )
        return dense_grads, rows.ravel(), np.vstack([vector_grads, vector_grads])

    def dense_weights(self) -> list[np.ndarray]:
        return [self.filters, self.filter_bias, self.output, self.output_bias]


def fit_convolutional_model(
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    *,
    table_rows: int = 2**19,
    dimensions: int = 16,
    widths: Sequence[int] = (1, 2, 3),
    steps: int = 600,
    batch_size: int = 32,
    learning_rate: float = 0.02,
    embedding_rate: float = 0.05,
    weight_decay: float = 0.02,
    seed: int = 0,
) -> ConvolutionalModel:
    """Train on ``texts`` (arrays of word hashes), using Adam for the dense weights and SGD for the embeddings.

    Each width has one filter per embedding dimension, initialised to respond to that dimension, and each predictive
    word is initialised along a random dimension. Several such words therefore activate several filters, so the model
    can learn how many are needed for a positive label. With no training texts the model predicts 0.5.
    """
    rng = np.random.default_rng(seed)
    filter_mask = np.repeat(
        np.arange(max(widths)) < np.repeat(widths, dimensions)[:, None],
        dimensions,
        axis=1,
    )
    identity_filters = np.tile(
        np.eye(dimensions, filter_mask.shape[1], dtype=np.float32), (len(widths), 1)
    )
    model = ConvolutionalModel(
        embeddings=0.01 * rng.standard_normal((table_rows + 1, dimensions), np.float32),
        filters=identity_filters
        + 0.05 * rng.standard_normal(filter_mask.shape, np.float32) * filter_mask,
        reach=filter_mask,
        filter_bias=np.zeros(len(filter_mask), np.float32),
        output=np.zeros(len(filter_mask), np.float32),
        output_bias=np.log(
            [(labels.sum() + 1) / (len(labels) - labels.sum() + 1)], dtype=np.float32
        ),
    )
    model.embeddings[_PADDING] = 0
    if not len(texts):
        return model
    words, word_scores = _word_label_scores(texts, labels)
    for rows in model.rows_of(words)[:, : len(words)]:
        np.add.at(
            model.embeddings,
            (rows, arrays.mix64(words).view(np.int64) % dimensions),
            word_scores / 2,
        )

    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in model.dense_weights()] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch, lr_scale = (
            rng.integers(len(texts), size=batch_size),
            1 - (step - 1) / steps,
        )
        dense_grads, rows, embedding_grads = model.gradients(
            [texts[i] for i in batch], labels[batch]
        )
        for weights, gradient, m, v in zip(
            model.dense_weights(), dense_grads, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            direction = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-6)
            weights -= lr_scale * learning_rate * (direction + weight_decay * weights)
        np.subtract.at(
            model.embeddings, rows, lr_scale * embedding_rate * embedding_grads
        )
        model.embeddings[_PADDING] = 0
    return model


def _word_label_scores(
    texts: Sequence[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return words and their association with label 1, scored from 0 to 1, for initialising the embeddings.

    Max pooling propagates gradients to only a few words per text. With random initialisation, the model would
    overfit a small sample long before reaching the predictive words.
    """
    unique_per_text = [
        ordered[arrays.find_equal_runs(ordered)[0]] for ordered in map(np.sort, texts)
    ]
    all_words = np.sort(np.concatenate(unique_per_text))
    pos_words = np.concatenate(
        [
            all_words[:0],
            *(words for words, label in zip(unique_per_text, labels) if label),
        ]
    )
    words, pos_counts = np.unique(pos_words, return_counts=True)
    neg_counts = (
        np.searchsorted(all_words, words, "right")
        - np.searchsorted(all_words, words)
        - pos_counts
    )

    prior = (labels.sum() + 1) / (len(labels) + 2)
    rate = pos_counts / (pos_counts + neg_counts)
    log_ratio = pos_counts * np.log(rate / prior) + neg_counts * np.log(
        np.maximum(1 - rate, 1e-9) / (1 - prior)
    )
    confidence = sigmoid(log_ratio - 0.7 * np.log(len(words) + 1))
    return words, (
        confidence * np.maximum((rate - prior) / (1 - prior), 0) ** 2
    ).astype(np.float32)
