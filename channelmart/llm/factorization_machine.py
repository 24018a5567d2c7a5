"""A second-order factorization machine (Rendle, 2010) for binary classification on sparse features.

Each feature has a linear weight and a small vector of latent factors. The interaction between two features is the
dot product of their factors. A row's pairwise interactions are summed in time linear in its number of features.
"""

from typing import NamedTuple

import numpy as np

from channelmart.llm import ragged

BATCH_ROWS = 32
LEARNING_RATE = 0.5
FACTOR_LEARNING_RATE = 0.2
WEIGHT_PENALTY = 1e-4
FACTOR_PENALTY = 1e-2
DROPOUT = 0.15


class SparseRows(NamedTuple):
    """A CSR matrix. Row ``i`` consists of the ``features`` and ``values`` from ``bounds[i]`` to ``bounds[i + 1]``."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        sizes = self.bounds[row_indices + 1] - self.bounds[row_indices]
        entry_indices = ragged.ranges(self.bounds[row_indices], sizes)
        return SparseRows(
            self.features[entry_indices],
            self.values[entry_indices],
            ragged.sizes_to_bounds(sizes),
        )


class FactorizationMachine:
    def __init__(self, features: int, factors: int, seed: int = 0):
        self._random = np.random.default_rng(seed)
        self.bias = np.zeros(1, np.float32)
        self.weights = np.zeros(features, np.float32)
        self.factors = self._random.normal(0, 0.01, (factors, features)).astype(
            np.float32
        )

    def predict(self, rows: SparseRows) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return self._forward(rows)[0]

    def fit(self, rows: SparseRows, labels: np.ndarray, epochs: int) -> None:
        """Minimize the logistic loss using mini-batch SGD with AdaGrad step sizes.

        Feature dropout makes features that usually co-occur predictive on their own as well.
        """
        bias_accumulator = np.full(1, 0.1, np.float32)
        weight_accumulator = np.full_like(self.weights, 0.1)
        factor_accumulators = np.full_like(self.factors, 0.01)
        for _ in range(epochs):
            order = self._random.permutation(len(labels))
            for start in range(0, len(order), BATCH_ROWS):
                batch_indices = order[start : start + BATCH_ROWS]
                batch = rows.take(batch_indices)
                batch.values[
                    self._random.random(len(batch.values), np.float32) < DROPOUT
                ] = 0
                active_features, bias_grad, weight_grads, factor_grads = (
                    self._gradients(batch, labels[batch_indices])
                )
                _apply_gradient_step(
                    self.bias,
                    bias_accumulator,
                    np.zeros(1, int),
                    bias_grad,
                    LEARNING_RATE,
                )
                _apply_gradient_step(
                    self.weights,
                    weight_accumulator,
                    active_features,
                    weight_grads,
                    LEARNING_RATE,
                )
                for factor, accumulator, gradient in zip(
                    self.factors, factor_accumulators, factor_grads, strict=True
                ):
                    _apply_gradient_step(
                        factor,
                        accumulator,
                        active_features,
                        gradient,
                        FACTOR_LEARNING_RATE,
                    )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the probabilities, each entry's factors scaled by its value, and their per-row sums."""
        scaled = self.factors.take(rows.features, axis=1) * rows.values
        row_sums = ragged.sums(scaled, rows.bounds)
        entry_terms = (
            self.weights.take(rows.features) * rows.values
            - np.einsum("fe,fe->e", scaled, scaled) / 2
        )
        logits = (
            self.bias
            + ragged.sums(entry_terms, rows.bounds)
            + np.square(row_sums, dtype=np.float64).sum(axis=0) / 2
        )
        return np.exp(-np.logaddexp(0, -logits)), scaled, row_sums

    def _gradients(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, float, np.ndarray, list]:
        """Return the active feature indices, the bias gradient, and the L2-regularized weight and factor gradients."""
        probabilities, scaled, row_sums = self._forward(rows)
        errors = probabilities - labels
        sizes = np.diff(rows.bounds)
        active_features, inverse = np.unique(rows.features, return_inverse=True)
        entry_grads = np.repeat(errors, sizes) * rows.values
        weight_grads = (
            np.bincount(inverse, entry_grads)
            + WEIGHT_PENALTY * self.weights[active_features]
        )
        factor_grads = [
            np.bincount(inverse, entry_grads * (np.repeat(sums, sizes) - terms))
            + FACTOR_PENALTY * factor[active_features]
            for factor, terms, sums in zip(self.factors, scaled, row_sums, strict=True)
        ]
        return active_features, errors.sum(), weight_grads, factor_grads


def _apply_gradient_step(
    params: np.ndarray,
    accumulator: np.ndarray,
    indices: np.ndarray,
    gradient: np.ndarray | float,
    learning_rate: float,
) -> None:
    accumulator[indices] = squared_grad_sum = accumulator[indices] + np.square(gradient)
    params[indices] -= learning_rate * gradient / np.sqrt(squared_grad_sum)
