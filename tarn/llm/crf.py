"""A linear-chain conditional random field with binary labels, vectorised over a batch of sequences.

Sequences are concatenated, and sequence `i` spans the rows from `bounds[i]` up to, but excluding, `bounds[i + 1]`.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from tarn.llm.batches import owners

L2_PENALTY = 1e-4
MAX_ITERATIONS = 100
LBFGS_HISTORY_SIZE = 10


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with emission score `features @ weights` for label 1, and score `transitions[a, b]` where b follows a."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        bounds: np.ndarray,
        penalty: float = L2_PENALTY,
    ) -> ChainCrf:
        """Fit the model by maximising the mean per-row log-likelihood with L2 regularisation."""

        def build_model(parameters: np.ndarray) -> ChainCrf:
            return cls(parameters[4:], parameters[:4].reshape(2, 2))

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = build_model(parameters).loss(features, labels, bounds)
            num_rows = max(len(labels), 1)
            return (
                loss / num_rows + penalty * parameters @ parameters / 2,
                gradient / num_rows + penalty * parameters,
            )

        return build_model(_minimise_lbfgs(objective, np.zeros(4 + features.shape[1])))

    def marginals(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each row's marginal probability of label 1, given its whole sequence."""
        emissions, forward, backward = self._forward_backward(features, bounds)
        return _softmax(forward + backward - emissions)[:, 1]

    def loss(
        self, features: np.ndarray, labels: np.ndarray, bounds: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its gradient with respect to the transitions, then the weights."""
        emissions, forward, backward = self._forward_backward(features, bounds)
        non_first_rows = np.flatnonzero(np.diff(owners(bounds)) == 0) + 1
        pair_scores = (
            forward[non_first_rows - 1][:, :, None]
            + self.transitions
            + backward[non_first_rows][:, None, :]
        )
        expected_counts = _softmax(pair_scores.reshape(-1, 4)).sum(axis=0)
        observed_counts = np.bincount(
            2 * labels[non_first_rows - 1] + labels[non_first_rows], minlength=4
        )
        log_partition = np.logaddexp(
            *np.delete(backward, non_first_rows, axis=0).T
        ).sum()
        residuals = _softmax(forward + backward - emissions)[:, 1] - labels
        loss = (
            log_partition
            - emissions[:, 1] @ labels
            - self.transitions.ravel() @ observed_counts
        )
        return loss, np.concatenate(
            [
                expected_counts - observed_counts,
                np.einsum("r,rf->f", residuals, features),
            ]
        )

    def _forward_backward(
        self, features: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return emission, forward and backward log-scores by row and label. Both passes include the row's emission."""
        emissions = np.column_stack(
            [np.zeros(len(features)), np.einsum("rf,f->r", features, self.weights)]
        )
        rows = np.arange(len(features))
        sequence_ids = owners(bounds)
        forward = _forward_scan(
            emissions, self.transitions, rows - bounds[sequence_ids]
        )
        backward = _forward_scan(
            emissions[::-1],
            self.transitions.T,
            (bounds[sequence_ids + 1] - 1 - rows)[::-1],
        )
        return emissions, forward, backward[::-1]


def _forward_scan(
    emissions: np.ndarray, transitions: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Compute the forward recursion as a prefix scan of log-space 2x2 matrix products, doubling the stride each step."""
    products = (
        np.where(positions[:, None, None] > 0, transitions, 0.0) + emissions[:, None, :]
    )
    stride = 1
    while len(rows := np.flatnonzero(positions >= stride)):
        left = products[rows - stride]
        right = products[rows]
        products[rows] = np.logaddexp(
            left[:, :, :1] + right[:, :1, :], left[:, :, 1:] + right[:, 1:, :]
        )
        stride *= 2
    return products[:, 0, :]


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], parameters: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with a backtracking line search."""
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    value, gradient = objective(parameters)
    for _ in range(MAX_ITERATIONS):
        if np.abs(gradient).max() < 1e-4:
            break
        step = _lbfgs_direction(gradient, history)
        while (trial := objective(parameters + step))[
            0
        ] > value + 1e-4 * gradient @ step:
            step = step / 2
        history.append((step, trial[1] - gradient))
        parameters, (value, gradient) = parameters + step, trial
    return parameters


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction = (
            direction
            + (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
        )
    return direction
