"""A generalized additive model with pairwise interactions, trained by cyclic boosting.

A row's log-odds are a sum of lookup table entries, with one table per feature and one per selected
feature pair. See Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise
Interactions" (2013).
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np

_FEATURE_BINS = 64
_PAIR_BINS = 16
_TREE_DEPTH = 2
_LEAF_PENALTY = 1.0


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


class Term(NamedTuple):
    """A lookup table over the bins of a single feature or a feature pair."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened table."""
        bins = [
            np.searchsorted(e, samples[:, f]) for f, e in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)

    def histogram(self, cells: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` by table cell."""
        return np.bincount(cells, values, self.table.size).reshape(self.table.shape)


class AdditiveModel(NamedTuple):
    """A fitted model consisting of an intercept and additive terms."""

    intercept: float
    terms: list[Term]

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each sample."""
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(samples))
        return sigmoid(log_odds)


def fit_additive_model(
    samples: np.ndarray,
    labels: np.ndarray,
    num_rounds: int,
    num_pairs: int,
    learning_rate: float,
) -> AdditiveModel:
    """Boost the main effects, then the ``num_pairs`` interactions that best fit the residuals."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(labels):
        return AdditiveModel(intercept, [])
    log_odds = np.full(len(labels), intercept)

    def compute_gradients() -> tuple[np.ndarray, np.ndarray]:
        predicted = sigmoid(log_odds)
        return labels - predicted, predicted * (1 - predicted)

    def boost(terms: list[Term]) -> list[Term]:
        cells_by_term = [term.cells(samples) for term in terms]
        for _ in range(num_rounds):
            for term, cells in zip(terms, cells_by_term):
                leaf_values = _fit_tree(
                    *(term.histogram(cells, stat) for stat in compute_gradients()),
                    _TREE_DEPTH,
                )
                term.table[...] += learning_rate * leaf_values
                log_odds[...] += learning_rate * leaf_values.take(cells)
        return terms

    main_effects = boost(_init_terms(samples, 1, _FEATURE_BINS))
    gradient_stats = compute_gradients()

    def score_pair(term: Term) -> float:
        cells = term.cells(samples)
        residuals, weights = (term.histogram(cells, stat) for stat in gradient_stats)
        return (residuals * _fit_tree(residuals, weights, _TREE_DEPTH)).sum()

    top_pairs = sorted(
        _init_terms(samples, 2, _PAIR_BINS), key=score_pair, reverse=True
    )[:num_pairs]
    return AdditiveModel(intercept, main_effects + boost(top_pairs))


def _init_terms(samples: np.ndarray, order: int, num_bins: int) -> list[Term]:
    edges = [_bin_edges(column, num_bins) for column in samples.T]
    return [
        Term(
            features,
            tuple(edges[f] for f in features),
            np.zeros([len(edges[f]) + 1 for f in features]),
        )
        for features in combinations(range(len(edges)), order)
    ]


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges near the quantiles, each midway between two adjacent distinct values."""
    distinct = np.unique(values)
    lower_idx = np.searchsorted(
        distinct, np.quantile(values, np.arange(1, num_bins) / num_bins, method="lower")
    )
    lower_idx = np.unique(np.minimum(lower_idx, len(distinct) - 2))
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _fit_tree(residuals: np.ndarray, weights: np.ndarray, depth: int) -> np.ndarray:
    """Fit a regression tree on histograms and return the Newton step of each cell's leaf."""
    residual, weight = residuals.sum(), weights.sum()
    best_gain = residual**2 / (weight + _LEAF_PENALTY)
    best_split = None
    for axis in range(residuals.ndim if depth else 0):
        other_axes = tuple(other for other in range(residuals.ndim) if other != axis)
        left_residual = residuals.sum(other_axes).cumsum()[:-1]
        left_weight = weights.sum(other_axes).cumsum()[:-1]
        gains = left_residual**2 / (left_weight + _LEAF_PENALTY)
        gains += (residual - left_residual) ** 2 / (
            weight - left_weight + _LEAF_PENALTY
        )
        if gains.max(initial=0) > best_gain:
            best_gain = gains.max()
            best_split = ([gains.argmax() + 1], axis)
    if best_split is None:
        return np.full(residuals.shape, residual / (weight + _LEAF_PENALTY))
    children = zip(np.split(residuals, *best_split), np.split(weights, *best_split))
    return np.concatenate(
        [_fit_tree(*child, depth - 1) for child in children], best_split[1]
    )
