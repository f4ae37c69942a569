"""Ordinal regression with a cumulative logit model (McCullagh, 1980), fitted on a small sparse matrix.

A single weight vector produces a score, and ascending thresholds map the score to grades:
``P(grade > k) = sigmoid(score - thresholds[k])``.
"""

import logging
from collections import deque
from collections.abc import Callable

import numpy as np

from omicweave.llm.arrays import Ragged

logger = logging.getLogger(__name__)

_TOLERANCE = 1e-8
_MAX_ITERATIONS = 5_000
_LBFGS_HISTORY_SIZE = 10


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return ``P(grade > k)`` for each score and threshold. Each row sums to its expected grade."""
    return _sigmoid(scores[:, None] - thresholds)


def fit_ordinal(
    features: Ragged,
    values: np.ndarray,
    grades: np.ndarray,
    n_features: int,
    n_grades: int,
    ridge: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and thresholds by maximum likelihood, with an L2 penalty of ``ridge`` on the weights.

    One featureless pseudo-observation is added per grade, so thresholds stay finite even if a grade never occurs.
    """
    features = Ragged(
        features.values,
        np.append(features.offsets, np.full(n_grades, features.offsets[-1])),
    )
    grades, row_indices = np.append(grades, np.arange(n_grades)), features.owners()

    def unpack_parameters(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the weights and threshold gaps. Gaps after the first threshold are stored as logs to enforce order."""
        return parameters[:n_features], np.append(
            parameters[n_features], np.exp(parameters[n_features + 1 :])
        )

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, gaps = unpack_parameters(parameters)
        bounds = np.concatenate([[-np.inf], np.cumsum(gaps), [np.inf]])
        scores = features.reduce(np.add, weights[features.values] * values)
        lower = bounds[grades] - scores
        upper = bounds[grades + 1] - scores
        # P(grade) = sigmoid(upper) - sigmoid(lower) = sigmoid(upper) * sigmoid(-lower) * (1 - exp(lower - upper))
        gap_factor = -np.expm1(lower - upper)
        loss = (
            np.sum(
                np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
            )
            + ridge * weights @ weights / 2
        )
        grad_upper = 1 - 1 / gap_factor - _sigmoid(-upper)
        grad_lower = _sigmoid(lower) - 1 + 1 / gap_factor
        grad_weights = ridge * weights - np.bincount(
            features.values, (grad_upper + grad_lower)[row_indices] * values, n_features
        )
        grad_thresholds = (
            np.bincount(grades, grad_upper)[:-1] + np.bincount(grades, grad_lower)[1:]
        )
        return loss, np.append(
            grad_weights,
            np.cumsum(grad_thresholds[::-1])[::-1] * np.append(1, gaps[1:]),
        )

    weights, gaps = unpack_parameters(
        _minimize_lbfgs(loss_and_gradient, np.zeros(n_features + n_grades - 1))
    )
    return weights, np.cumsum(gaps)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with a backtracking line search until the relative improvement in loss is within tolerance."""
    (loss, gradient), history = objective(point), deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        step /= max(1, np.abs(step).max())
        while (trial := objective(point + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        grad_delta = trial[1] - gradient
        improvement = loss - trial[0]
        point, (loss, gradient) = point + step, trial
        if improvement <= _TOLERANCE * loss:
            return point
        if step @ grad_delta > 0:
            history.append((step, grad_delta))
    logger.warning(
        "The ordinal regression had not converged after %d steps", _MAX_ITERATIONS
    )
    return point


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the L-BFGS two-loop recursion."""
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[-1]
        direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
