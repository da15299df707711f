"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

Tokens with the same features share a *type*. A token's emission score for a tag is a sum of weights
over its own features and those of its neighbours, and a tag sequence adds a weight per transition.
Tag 0 is the boundary tag before and after every sequence. Sequences are processed in batches:
step ``i`` takes the ``i``-th token of every sequence that has one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

_CONTEXT_OFFSETS = (-2, -1, 0, 1, 2)
_NEIGHBOUR_PENALTY = 10
_FORBIDDEN_SCORE = -1e4
_LEARNING_RATE = 0.5
_MOMENTUM = 0.8
_SEGMENT_TOKENS = 128
# Single-precision scores within this tolerance are treated as equal.
_ROUNDING_TOLERANCE = 1e-4


class TokenSequences(NamedTuple):
    """A batch of token sequences."""

    features: Sequence[Sequence[str]]
    """The features of each token type."""
    types: np.ndarray
    """The type of each token, concatenated across all sequences."""
    offsets: np.ndarray

    def steps(self) -> Iterator[np.ndarray]:
        """Yield token indices per step, longest sequence first so each keeps its batch index."""
        lengths = np.diff(self.offsets)
        starts = self.offsets[np.argsort(-lengths, kind="stable")]
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        return (
            starts[:count] + step for step, count in enumerate(batch_sizes.tolist())
        )

    def neighbours(self, distance: int) -> np.ndarray:
        """Return the type ``distance`` from each token; pad sequences with ``len(features)``."""
        shifted = np.roll(self.types, -distance)
        padding = self.offsets[:, None] + np.arange(
            min(-distance, 0), max(-distance, 0)
        )
        shifted[padding[(padding >= 0) & (padding < len(shifted))]] = len(self.features)
        return shifted

    def indicators(self, feature_index: dict[str, int]) -> np.ndarray:
        """Return the type-by-feature indicator matrix, with a final row and column for padding."""
        matrix = np.zeros((len(self.features) + 1, len(feature_index) + 1), np.float32)
        for row, features in zip(matrix, self.features):
            row[
                [
                    feature_index[feature]
                    for feature in features
                    if feature in feature_index
                ]
            ] = 1
        matrix[-1, -1] = 1
        return matrix


class CrfModel(NamedTuple):
    """Emission weights by context offset, feature and tag, and transition weights by tag pair."""

    names: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, sequences: TokenSequences) -> np.ndarray:
        """Return each token's emission score for each tag."""
        type_scores = sequences.indicators(self.names) @ self.weights
        emissions = np.zeros(
            (len(sequences.types), len(self.transitions)), self.weights.dtype
        )
        for table, distance in zip(type_scores, _CONTEXT_OFFSETS):
            emissions += table.take(sequences.neighbours(distance), axis=0)
        return emissions

    def decode(self, sequences: TokenSequences) -> np.ndarray:
        """Return each token's tag in the highest-scoring tag sequence, using Viterbi decoding.

        Decoding takes one step per token, so one very long sequence would stall its whole batch.
        Both passes therefore start from a guess in every short *segment* in parallel, and continue
        into the next segment until they converge with its stored values. The result is independent
        of the guesses; see Maleki, Musuvathi and Mytkowicz, "Parallelizing Dynamic Programming
        Through Rank Convergence" (2014).
        """
        emissions = self.scores(sequences)
        is_boundary = np.zeros(len(emissions) + 1, bool)
        is_boundary[sequences.offsets] = True
        segments = np.union1d(
            sequences.offsets, np.arange(0, len(emissions), _SEGMENT_TOKENS)
        )
        trellis = _viterbi_forward(
            emissions, self.transitions, segments[:-1], is_boundary[1:]
        )
        return _viterbi_backtrack(
            trellis, self.transitions, segments[1:] - 1, is_boundary[:-1]
        )


def _viterbi_forward(
    emissions: np.ndarray,
    transitions: np.ndarray,
    tokens: np.ndarray,
    is_end: np.ndarray,
) -> np.ndarray:
    """Compute the best path score for each tag, relative to tag 0, from ``tokens`` onwards."""
    trellis = np.full_like(emissions, np.inf)
    scores = np.repeat(transitions[0, :, None], len(tokens), axis=1)
    while len(tokens):
        scores += emissions.take(tokens, axis=0).T
        relative = scores - scores[0]
        changed = (
            np.abs(relative - trellis.take(tokens, axis=0).T).max(axis=0)
            > _ROUNDING_TOLERANCE
        )
        trellis[tokens] = relative.T
        active = changed & ~is_end[tokens]
        tokens = tokens[active] + 1
        scores = (
            relative.compress(active, axis=1)[:, None] + transitions[..., None]
        ).max(axis=0)
    return trellis


def _viterbi_backtrack(
    trellis: np.ndarray,
    transitions: np.ndarray,
    tokens: np.ndarray,
    is_start: np.ndarray,
) -> np.ndarray:
    """Backtrack from ``tokens``, choosing the best predecessor of each tag."""
    tags = np.full(len(trellis), -1, np.int8)
    next_tags = np.zeros(len(tokens), np.intp)
    while len(tokens):
        best_tags = (
            trellis.take(tokens, axis=0) + transitions.T.take(next_tags, axis=0)
        ).argmax(axis=1)
        active = (best_tags != tags[tokens]) & ~is_start[tokens]
        tags[tokens] = best_tags
        tokens = tokens[active] - 1
        next_tags = best_tags[active]
    return tags


def fit_crf(
    sequences: TokenSequences,
    tags: np.ndarray,
    allowed: np.ndarray,
    epochs: int,
    penalty: float,
) -> CrfModel:
    """Fit a CRF by maximising the log-likelihood of ``tags`` with an L2 ``penalty`` on weights.

    Uses AdaGrad with momentum. ``allowed`` is the mask of valid tag transitions.
    """
    feature_index = {
        name: i for i, name in enumerate(sorted(set().union(*sequences.features)))
    }
    weights = np.zeros((len(_CONTEXT_OFFSETS), len(feature_index) + 1, len(allowed)))
    model = CrfModel(feature_index, weights, np.where(allowed, 0.0, _FORBIDDEN_SCORE))
    indicators = sequences.indicators(feature_index)
    context = [sequences.neighbours(d) for d in _CONTEXT_OFFSETS]
    observed_tags = np.eye(len(allowed))[tags]
    observed_transitions = np.zeros(allowed.shape)
    padded_tags = np.insert(tags, np.unique(sequences.offsets), 0)
    np.add.at(observed_transitions, (padded_tags[:-1], padded_tags[1:]), 1)

    # Regularise neighbour features more strongly to avoid overfitting to chance co-occurrences.
    penalties = (
        penalty * np.where(_CONTEXT_OFFSETS, _NEIGHBOUR_PENALTY, 1)[:, None, None]
    )
    accumulators = np.ones_like(model.weights), np.ones_like(model.transitions)
    velocities = np.zeros_like(model.weights), np.zeros_like(model.transitions)
    for _ in range(epochs if len(tags) else 0):
        expected_tags, expected_transitions = compute_marginals(model, sequences)
        errors = (observed_tags - expected_tags).T.copy()
        by_type = [
            [np.bincount(types, e, len(indicators)) for e in errors]
            for types in context
        ]
        gradients = (
            (by_type @ indicators).swapaxes(1, 2) - penalties * model.weights,
            (observed_transitions - expected_transitions - penalty * model.transitions)
            * allowed,
        )
        for params, gradient, acc, velocity in zip(
            model[1:], gradients, accumulators, velocities
        ):
            acc += gradient**2
            velocity[...] = _MOMENTUM * velocity + _LEARNING_RATE * gradient / np.sqrt(
                acc
            )
            params += velocity
    return CrfModel(feature_index, *(params.astype(np.float32) for params in model[1:]))


def compute_marginals(
    model: CrfModel, sequences: TokenSequences
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token tag probabilities and expected transition counts by forward-backward."""
    emissions = model.scores(sequences)
    steps = list(sequences.steps())
    transitions = np.exp(model.transitions)
    potentials = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    first_tokens = steps[0]
    last_tokens = np.unique(sequences.offsets)[1:] - 1
    potentials[first_tokens] *= transitions[0]
    potentials[last_tokens] *= transitions[:, 0]

    forward = potentials.copy()
    backward = np.ones_like(potentials)
    expected = np.zeros_like(transitions)
    for tokens in steps:
        alpha = potentials[tokens] * (
            1 if tokens is first_tokens else forward[tokens - 1] @ transitions
        )
        forward[tokens] = alpha / alpha.sum(axis=1, keepdims=True)
    for tokens in reversed(steps[1:]):
        prev_alpha = forward[tokens - 1]
        weighted_beta = potentials[tokens] * backward[tokens]
        weighted_beta /= (prev_alpha @ transitions * weighted_beta).sum(
            axis=1, keepdims=True
        )
        backward[tokens - 1] = weighted_beta @ transitions.T
        expected += transitions * (prev_alpha.T @ weighted_beta)
    marginals = forward * backward
    expected[0] += marginals[first_tokens].sum(axis=0)
    expected[:, 0] += marginals[last_tokens].sum(axis=0)
    return marginals, expected
