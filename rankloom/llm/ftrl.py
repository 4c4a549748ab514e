"""Sparse multinomial logistic regression with FTRL-Proximal (McMahan et al., 2013), and temperature scaling."""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd

from rankloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    sum_runs,
)


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix. Row ``i`` is the slice ``bounds[i]:bounds[i + 1]`` of ``columns`` and ``values``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, indices: np.ndarray) -> "SparseRows":
        """Select the rows at ``indices``."""
        lengths = self.bounds[indices + 1] - self.bounds[indices]
        entries = concat_ranges(self.bounds[indices], lengths)
        return SparseRows(
            lengths_to_offsets(lengths), self.columns[entries], self.values[entries]
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix of shape (n_features, n_classes)."""
        return np.stack(
            [
                sum_runs(self.values * column[self.columns], self.bounds)
                for column in weights.T
            ],
            axis=1,
        )


@dataclass(frozen=True)
class FtrlSettings:
    """Each weight's learning rate is ``rate / (1 + sqrt(sum of squared gradients))``; ``l1``, ``l2`` are penalties."""

    rate: float = 4.0
    l1: float = 0.05
    l2: float = 0.01
    epochs: int = 2
    batch_rows: int = 16


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to log probabilities."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def fit_ftrl(
    features: SparseRows, targets: np.ndarray, num_classes: int, settings: FtrlSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model and return the ids of the features with a nonzero weight, and their per-class weights."""
    feature_codes, feature_ids = pd.factorize(features.columns)
    features = SparseRows(features.bounds, feature_codes, features.values)
    z, grad_sq_sum = np.zeros((2, len(feature_ids), num_classes), np.float32)

    def compute_weights(indices) -> np.ndarray:
        soft_thresholded = np.clip(z[indices], -settings.l1, settings.l1) - z[indices]
        return soft_thresholded / (
            (1 + np.sqrt(grad_sq_sum[indices])) / settings.rate + settings.l2
        )

    rng = np.random.default_rng(0)
    for _ in range(settings.epochs):
        for batch_idx in np.array_split(
            rng.permutation(len(targets)), ceil(len(targets) / settings.batch_rows)
        ):
            batch = features.take(batch_idx)
            batch_codes, active_features = pd.factorize(batch.columns)
            inputs = np.zeros((len(batch_idx), len(active_features)), np.float32)
            inputs[offsets_to_run_ids(batch.bounds), batch_codes] = batch.values
            weights = compute_weights(active_features)
            old_sq_sum = grad_sq_sum[active_features]
            errors = np.exp(log_softmax(inputs @ weights))
            errors[np.arange(len(batch_idx)), targets[batch_idx]] -= 1
            gradient = inputs.T @ errors
            grad_sq_sum[active_features] = new_sq_sum = old_sq_sum + gradient**2
            z[active_features] += (
                gradient
                - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / settings.rate * weights
            )
    weights = compute_weights(slice(None))
    is_nonzero = weights.any(axis=1)
    return feature_ids[is_nonzero], weights[is_nonzero]


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the temperature in [1/20, 20] that minimizes log loss on held-out rows, or 1 if there are no rows.

    Labels are smoothed with one uniform pseudo-observation, so perfect held-out accuracy does not cause overconfidence.
    """
    num_rows, num_classes = logits.shape
    if not num_rows:
        return 1.0
    smoothed_targets = (num_rows * np.eye(num_classes)[targets] + 1 / num_classes) / (
        num_rows + 1
    )
    return float(
        min(
            np.geomspace(1 / 20, 20, 201),
            key=lambda t: -np.sum(smoothed_targets * log_softmax(logits / t)),
        )
    )
