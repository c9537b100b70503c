"""A linear-chain conditional random field (CRF) with binary labels.

Each item's features are packed into an integer bitmask and determine its emission score for label 1.
There are two kinds of transition between adjacent items, each with its own score matrix.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_TRANSITION_SHAPE = (2, 2, 2)


class Chain(NamedTuple):
    """A training sequence: each item's feature bitmask, incoming transition kind and label."""

    features: Sequence[int]
    kinds: Sequence[int]
    labels: Sequence[int]


class Model(NamedTuple):
    """CRF parameters: one weight per feature bit, and ``transitions[kind, previous label, label]``."""

    weights: np.ndarray
    transitions: np.ndarray


def score_items(model: Model, features: Sequence[int]) -> np.ndarray:
    """Return each item's emission score for label 1. Label 0 always scores zero."""
    return _bits(np.array(features, np.int64), len(model.weights)) @ model.weights


def viterbi(model: Model, scores: Sequence[float], kinds: Sequence[int]) -> list[int]:
    """Decode the highest-scoring label sequence from :func:`score_items` output. Ties go to label 0."""
    if not scores:
        return []
    transitions = model.transitions.tolist()
    best_zero = 0.0
    best_one = scores[0]
    backpointers = []
    for score, kind in zip(scores[1:], kinds[1:]):
        from_zero, from_one = transitions[kind]
        to_zero = best_zero + from_zero[0], best_one + from_one[0]
        to_one = best_zero + from_zero[1], best_one + from_one[1]
        backpointers.append((to_zero[1] > to_zero[0], to_one[1] > to_one[0]))
        best_zero = max(to_zero)
        best_one = max(to_one) + score
    labels = [best_one > best_zero]
    for backpointer in reversed(backpointers):
        labels.append(backpointer[labels[-1]])
    return labels[::-1]


class LogLikelihood:
    """Log-likelihood of labelled chains, computed with forward-backward vectorized across chains."""

    def __init__(self, chains: Sequence[Chain], feature_count: int):
        # Use a time-major layout, longest chain first, so each step is a pair of contiguous slices.
        chains = sorted(chains, key=lambda chain: -len(chain.labels))
        positions = np.concatenate([np.arange(len(chain.labels)) for chain in chains])
        order = np.argsort(positions, kind="stable")
        features, self._kinds, self._labels = (
            np.concatenate(column).astype(np.int64)[order] for column in zip(*chains)
        )
        unique_features, self._rows = np.unique(features, return_inverse=True)
        self._bits = _bits(unique_features, feature_count)
        counts = np.bincount(positions)
        starts = np.cumsum(counts) - counts
        self._steps = [
            (slice(prev_start, prev_start + count), slice(start, start + count))
            for prev_start, start, count in zip(starts, starts[1:], counts[1:])
        ]
        self._firsts = slice(counts[0])

    def evaluate(self, model: Model) -> tuple[float, Model]:
        """Return the log-likelihood and its gradient."""
        scores = (self._bits @ model.weights)[self._rows]
        emissions = np.exp(scores[:, None] * [0, 1])
        factors = np.exp(model.transitions)[self._kinds] * emissions[:, None, :]
        forward = emissions.copy()
        norms = emissions.sum(axis=1)
        forward[self._firsts] /= norms[self._firsts, None]
        for prev, curr in self._steps:
            unnormalized = np.einsum("ij,ijk->ik", forward[prev], factors[curr])
            norms[curr] = unnormalized.sum(axis=1)
            forward[curr] = unnormalized / norms[curr, None]

        backward = np.ones_like(forward)
        pair_residuals = np.zeros_like(factors)
        log_likelihood = scores @ self._labels - np.log(norms).sum()
        for prev, curr in reversed(self._steps):
            backward_terms = (
                factors[curr] * (backward[curr] / norms[curr, None])[:, None, :]
            )
            backward[prev] = backward_terms[:, :, 0] + backward_terms[:, :, 1]
            pair_residuals[curr] = -forward[prev, :, None] * backward_terms
            observed_pairs = self._labels[prev], self._labels[curr]
            pair_residuals[(np.arange(curr.start, curr.stop), *observed_pairs)] += 1
            log_likelihood += model.transitions[
                (self._kinds[curr], *observed_pairs)
            ].sum()
        label_residuals = np.bincount(
            self._rows, self._labels - forward[:, 1] * backward[:, 1]
        )
        transition_gradient = np.tensordot(
            np.eye(2)[self._kinds], pair_residuals, (0, 0)
        )
        return log_likelihood, Model(label_residuals @ self._bits, transition_gradient)


def fit(
    chains: Sequence[Chain], feature_count: int, l2: float = 0.2, iterations: int = 80
) -> Model:
    """Maximize the L2-regularized log-likelihood with Rprop (sign-based, per-weight step sizes)."""

    def unpack_model(params: np.ndarray) -> Model:
        return Model(
            params[:feature_count], params[feature_count:].reshape(_TRANSITION_SHAPE)
        )

    params = np.zeros(feature_count + np.prod(_TRANSITION_SHAPE))
    if not chains:
        return unpack_model(params)
    likelihood = LogLikelihood(chains, feature_count)
    step_sizes = np.full(len(params), 0.1)
    signs = np.zeros(len(params))
    for _ in range(iterations):
        gradient = (
            np.append(*likelihood.evaluate(unpack_model(params))[1]) - l2 * params
        )
        agreement = gradient * signs
        step_sizes = np.minimum(
            step_sizes * np.select([agreement > 0, agreement < 0], [1.2, 0.5], 1), 1
        )
        signs = np.where(agreement < 0, 0, np.sign(gradient))
        params = params + signs * step_sizes
    return unpack_model(params)


def _bits(features: np.ndarray, feature_count: int) -> np.ndarray:
    return (features[:, None] >> np.arange(feature_count) & 1).astype(float)
