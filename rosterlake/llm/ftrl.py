"""Logistic regression on sparse features, trained with FTRL-Proximal.

Per-coordinate learning rates let rare words be learned as quickly as common ones, and L1
regularization keeps most weights at exactly zero (McMahan et al., "Ad Click Prediction: a View from
the Trenches").
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class FtrlSettings:
    """Hyperparameters. Each learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 1.5
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.0
    epochs: int = 6


class Example(NamedTuple):
    """A sparse training example: unique feature indices, their values, and a label of 0 or 1."""

    coordinates: np.ndarray
    values: np.ndarray
    label: int


def sigmoid(margin):
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def fit(
    examples: Sequence[Example], num_features: int, settings: FtrlSettings
) -> tuple[np.ndarray, float]:
    """Fit and return the weights and unregularized bias. Shuffling is seeded for reproducibility."""
    z = np.zeros(num_features)
    grad_sq_sum = np.zeros(num_features)
    bias = bias_grad_sq_sum = 0.0
    rng = np.random.default_rng(0)
    for _ in range(settings.epochs):
        for example_index in rng.permutation(len(examples)):
            indices, values, label = examples[example_index]
            prev_z = z[indices]
            prev_grad_sq_sum = grad_sq_sum[indices]
            weights = _compute_weights(prev_z, prev_grad_sq_sum, settings)
            error = sigmoid(weights @ values + bias) - label

            gradient = error * values
            grad_sq_sum[indices] = new_grad_sq_sum = prev_grad_sq_sum + gradient**2
            sigma = (
                np.sqrt(new_grad_sq_sum) - np.sqrt(prev_grad_sq_sum)
            ) / settings.alpha
            z[indices] = prev_z + gradient - sigma * weights
            bias_grad_sq_sum += error**2
            bias -= settings.alpha * error / (settings.beta + bias_grad_sq_sum**0.5)
    return _compute_weights(z, grad_sq_sum, settings), float(bias)


def _compute_weights(
    z: np.ndarray, grad_sq_sum: np.ndarray, settings: FtrlSettings
) -> np.ndarray:
    soft_thresholded = np.clip(z, -settings.l1, settings.l1) - z
    return soft_thresholded / (
        (settings.beta + np.sqrt(grad_sq_sum)) / settings.alpha + settings.l2
    )
