"""A second-order factorization machine with logistic loss (Rendle 2010)."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from curbside.llm.adam import Adam
from curbside.llm.batches import parent_indices, local_indices

# L2 regularization strength (Gaussian prior precision) for the latent factors.
FACTOR_PENALTY = 30


class SparseRows(NamedTuple):
    """A CSR matrix. Row ``i`` spans ``offsets[i]:offsets[i + 1]`` of ``columns`` and ``values``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def dense(self, row_indices: np.ndarray, num_features: int) -> np.ndarray:
        sizes = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entry_indices = np.repeat(self.offsets[row_indices], sizes) + local_indices(
            sizes
        )
        matrix = np.zeros((len(row_indices), num_features), np.float32)
        matrix[parent_indices(sizes), self.columns[entry_indices]] = self.values[
            entry_indices
        ]
        return matrix


@dataclass(frozen=True)
class FactorizationMachine:
    """A linear model plus pairwise feature interactions weighted by latent factor dot products."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        # (square of sum - sum of squares) / 2 sums all pairwise interactions in linear time.
        squared_sums = np.square(features @ self.factors).sum(axis=1)
        summed_squares = np.square(features) @ np.square(self.factors).sum(axis=1)
        logits = (
            self.bias + features @ self.weights + (squared_sums - summed_squares) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2

    def gradients(self, features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return gradients of the mean log loss with respect to the bias, weights and factors."""
        errors = (self.probabilities(features) - labels) / len(labels)
        pair_terms = features.T @ (errors[:, None] * (features @ self.factors))
        diagonal_terms = (errors @ np.square(features))[:, None] * self.factors
        return [
            errors.sum(keepdims=True),
            errors @ features,
            pair_terms - diagonal_terms,
        ]


def fit_factorization_machine(
    examples: SparseRows,
    labels: np.ndarray,
    l2_penalties: np.ndarray,
    rank: int,
    steps: int = 1200,
    batch_size: int = 128,
    seed: int = 0,
) -> FactorizationMachine:
    """Fit a factorization machine using class-balanced mini-batches.

    ``l2_penalties`` is each weight's regularization strength (Gaussian prior precision). With no
    features, the model predicts the smoothed positive class rate for every row.
    """
    rng = np.random.default_rng(seed)
    num_features = len(l2_penalties)
    class_counts = np.bincount(labels, minlength=2)
    model = FactorizationMachine(
        np.log([(class_counts[1] + 1) / (class_counts[0] + 2)], dtype=np.float32),
        np.zeros(num_features, np.float32),
        rng.normal(0, 0.05, (num_features, rank)).astype(np.float32),
    )
    if not num_features:
        return model

    optimizer = Adam([model.bias, model.weights, model.factors], 0.05, steps)
    for row_indices in rng.choice(
        len(labels), (steps, batch_size), p=0.5 / class_counts[labels]
    ):
        batch = examples.dense(row_indices, num_features), labels[row_indices].astype(
            np.float32
        )
        bias_grad, weights_grad, factors_grad = model.gradients(*batch)
        weights_grad += l2_penalties / len(labels) * model.weights
        factors_grad += FACTOR_PENALTY / len(labels) * model.factors
        optimizer.step([bias_grad, weights_grad, factors_grad])
    return model
