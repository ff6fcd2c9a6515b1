"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, KDD 2013).

Features are binned, and the log-odds are a sum of lookup tables: one per feature and one per selected pair. The tables
are learned by cyclic boosting, which fits a shallow tree to each term in turn and adds it, scaled by the learning rate.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

# Indices of the features that a lookup table is indexed by.
Term = tuple[int, ...]

# L2 regularisation added to each leaf's Hessian, which prevents large values in leaves with few rows.
_RIDGE = 1.0


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


@dataclass(frozen=True)
class AdditiveModel:
    """A model defined by per-feature bin ``edges`` and lookup ``tables`` of log-odds added to the ``intercept``."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def bins(self, features: np.ndarray) -> np.ndarray:
        """Return the bin index of each value, with shape ``(n_features, n_samples)``."""
        return np.array(
            [
                np.searchsorted(edges, values)
                for edges, values in zip(self.edges, features.T)
            ]
        )

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of ``features``."""
        bins = self.bins(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[list(term)])]
        return sigmoid(log_odds)


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    *,
    max_bins: int = 64,
    n_pairs: int = 6,
    rounds: int = 80,
    learning_rate: float = 0.05,
) -> AdditiveModel:
    """Fit the main effects by boosting, then the ``n_pairs`` interactions that best explain the residuals.

    With no training rows the model predicts 0.5. With a single class it predicts close to that class's label.
    """
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    model = AdditiveModel(
        [_bin_edges(values, max_bins) for values in features.T], intercept, {}
    )
    bins = model.bins(features)
    log_odds = np.full(len(labels), intercept)

    def fit_tree(term: Term) -> tuple[float, np.ndarray, np.ndarray]:
        shape = tuple(len(model.edges[feature]) + 1 for feature in term)
        flat_bins = np.ravel_multi_index(bins[list(term)], shape)
        probabilities = sigmoid(log_odds)
        derivatives = (labels - probabilities, probabilities * (1 - probabilities))
        histograms = np.array(
            [
                np.bincount(flat_bins, derivative, np.prod(shape)).reshape(shape)
                for derivative in derivatives
            ]
        )
        return (
            *(
                _fit_single_feature_tree(histograms)
                if len(term) == 1
                else _fit_interaction_tree(histograms)
            ),
            flat_bins,
        )

    def boost(terms: list[Term]) -> None:
        for term in terms * rounds:
            _, values, flat_bins = fit_tree(term)
            model.tables[term] = model.tables.get(term, 0) + learning_rate * values
            log_odds[:] += learning_rate * values.ravel()[flat_bins]

    non_constant_features = [
        feature for feature, edges in enumerate(model.edges) if len(edges)
    ]
    boost([(feature,) for feature in non_constant_features])
    boost(
        sorted(
            combinations(non_constant_features, 2), key=lambda pair: -fit_tree(pair)[0]
        )[:n_pairs]
    )
    return model


def _bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return bin edges midway between observed values: half at quantiles, half uniform to resolve sparse tails."""
    unique_values = np.unique(values)
    if len(unique_values) < 2:
        return np.empty(0)
    fractions = np.linspace(0, 1, max_bins // 2, endpoint=False)
    candidate_edges = np.concatenate(
        [
            np.quantile(values, fractions),
            unique_values[0] + fractions * (unique_values[-1] - unique_values[0]),
        ]
    )
    lower_indices = (
        np.unique(
            np.minimum(
                np.searchsorted(unique_values, candidate_edges, "right"),
                len(unique_values) - 1,
            )
        )
        - 1
    )
    return (unique_values[lower_indices] + unique_values[lower_indices + 1]) / 2


def _find_best_split(
    leaf_stats: np.ndarray, valid_mask: np.ndarray | bool = True
) -> tuple[float, tuple[int, int], np.ndarray]:
    """Return the best split pair's gain, indices and leaf values, given each pair's leaf gradient and Hessian sums."""
    gradients = leaf_stats[:, 0]
    hessians = np.abs(leaf_stats[:, 1]) + _RIDGE
    gains = np.where(valid_mask, (gradients**2 / hessians).sum(axis=0), -1)
    first_split, second_split = np.unravel_index(gains.argmax(), gains.shape)
    return (
        gains[first_split, second_split],
        (first_split, second_split),
        gradients[:, first_split, second_split]
        / hessians[:, first_split, second_split],
    )


def _fit_single_feature_tree(histograms: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit the best tree with two splits on one feature. Return its gain and its value for each bin."""
    cumulative = histograms.cumsum(axis=1)
    bins = np.arange(histograms.shape[1])
    low, high = np.broadcast_arrays(cumulative[:, :, None], cumulative[:, None, :])
    leaf_stats = np.array([low, high - low, cumulative[:, -1:, None] - high])
    gain, (first_split, second_split), leaf_values = _find_best_split(
        leaf_stats, bins[:, None] <= bins
    )
    return gain, leaf_values[(bins > first_split).astype(int) + (bins > second_split)]


def _fit_interaction_tree(histograms: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit the best tree with one split on each of two features. Return its gain and its value for each bin pair."""
    cumulative = histograms.cumsum(axis=1).cumsum(axis=2)
    row_cumsum = cumulative[:, :, -1:]
    column_cumsum = cumulative[:, -1:, :]
    total = cumulative[:, -1:, -1:]
    leaf_stats = np.array(
        [
            cumulative,
            row_cumsum - cumulative,
            column_cumsum - cumulative,
            total - row_cumsum - column_cumsum + cumulative,
        ]
    )
    gain, (first_split, second_split), leaf_values = _find_best_split(leaf_stats)
    return (
        gain,
        leaf_values[
            2 * (np.arange(histograms.shape[1]) > first_split)[:, None]
            + (np.arange(histograms.shape[2]) > second_split)
        ],
    )
