"""Ordinal (cumulative-link) regression on sparse features; logistic regression for two grades."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class SparseRows(NamedTuple):
    """CSR-style sparse matrix: non-zero entries in row-major order, with their count per row."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        non_empty = self.lengths > 0
        offsets = (np.cumsum(self.lengths) - self.lengths)[non_empty]
        sums = np.zeros(len(self.lengths))
        sums[non_empty] = np.add.reduceat(weights[self.columns] * self.values, offsets)
        return sums

    def transposed_times(self, vector: np.ndarray, n_cols: int) -> np.ndarray:
        return np.bincount(
            self.columns, np.repeat(vector, self.lengths) * self.values, n_cols
        )


@dataclass(frozen=True)
class OrdinalModel:
    """P(grade > k) = sigmoid(features @ weights - thresholds[k]), with zero-based grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def chances_above(self, features: SparseRows) -> np.ndarray:
        """Return P(grade > k) for each row and each grade k except the highest."""
        return sigmoid(features.times(self.weights)[:, None] - self.thresholds)

    @classmethod
    def fit(
        cls,
        features: SparseRows,
        n_features: int,
        targets: np.ndarray,
        penalty: float,
        only_evidence_for: bool = False,
    ) -> "OrdinalModel":
        """Maximize the likelihood of `targets`, which holds each row's weight on each grade.

        `penalty` is the L2 regularization strength. With `only_evidence_for`, the weights are
        non-negative and the penalty is L1, so they are sparse and benign text cannot offset them.
        Thresholds are parameterized as a first value plus positive gaps to keep them ordered, and a
        weak prior keeps them finite for grades with no examples.
        """
        n_thresholds = targets.shape[1] - 1
        penalties = np.append(np.full(n_features, penalty), np.full(n_thresholds, 0.01))

        def unpack(params: np.ndarray) -> tuple[OrdinalModel, np.ndarray]:
            """Return the model for `params` and the derivatives of its weights and gaps."""
            raw_weights = params[:n_features]
            gaps = np.exp(np.minimum(params[n_features + 1 :], 30))
            model = cls(
                raw_weights ** (1 + only_evidence_for),
                np.cumsum([params[n_features], *gaps]),
            )
            derivatives = 2 * raw_weights if only_evidence_for else np.ones(n_features)
            return model, np.concatenate([derivatives, [1], gaps])

        def compute_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
            model, derivatives = unpack(params)
            tail_probs = model.chances_above(features)
            grade_probs = 1e-12 - np.diff(tail_probs, prepend=1, append=0)
            threshold_grad = (
                np.diff(targets / grade_probs) * tail_probs * (1 - tail_probs)
            )
            weight_grad = features.transposed_times(
                -threshold_grad.sum(axis=1), n_features
            )
            gap_grad = np.cumsum(threshold_grad.sum(axis=0)[::-1])[::-1]
            loss = penalties @ params**2 - (targets * np.log(grade_probs)).sum()
            return loss, 2 * penalties * params + derivatives * np.append(
                weight_grad, gap_grad
            )

        initial_params = np.append(
            np.full(n_features, 0.1 * only_evidence_for), np.zeros(n_thresholds)
        )
        return unpack(minimize(compute_loss, initial_params))[0]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def minimize(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int = 80,
) -> np.ndarray:
    """Run L-BFGS with a backtracking line search. `loss_fn` returns the loss and its gradient."""
    loss, gradient = loss_fn(params)
    history: deque = deque(maxlen=8)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := loss_fn(params + step))[0] > loss + 1e-4 * (
            gradient @ step
        ) + 1e-9:
            step /= 2
        if step @ (grad_diff := trial[1] - gradient) > 1e-12:
            history.append((step, grad_diff))
        params, improvement, (loss, gradient) = params + step, loss - trial[0], trial
        if improvement <= 1e-7 * abs(loss):
            break
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply `gradient` by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ gradient / (step @ grad_diff))
        gradient = gradient - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    gradient = gradient * (step @ grad_diff / (grad_diff @ grad_diff))
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        gradient = gradient + (alpha - grad_diff @ gradient / (step @ grad_diff)) * step
    return gradient
