"""Minimise a smooth loss function where each evaluation runs a Spark job.

Implements L-BFGS with a strong Wolfe line search (Nocedal and Wright, "Numerical Optimization", algorithms 3.5, 3.6
and 7.4). Constants and convergence criteria match MLlib's solver, which does not accept a custom loss from Python.
"""

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HISTORY_SIZE = 10
_CONVERGENCE_WINDOW = 20
_MAX_LINE_SEARCH_TRIALS = 10
_DECREASE, _CURVATURE = 1e-4, 0.9


class _LineSearchTrial(NamedTuple):
    step: float
    loss: float
    slope: float
    gradient: np.ndarray


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    # Avoid a BLAS matrix product, which would use a thread per core for these small vectors.
    return (a * b).sum()


def _norm(vector: np.ndarray) -> float:
    return np.sqrt(_dot(vector, vector))


def _descent_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Run the two-loop recursion over (position delta ``s``, gradient delta ``y``) pairs, ordered newest first."""
    direction, alphas = -gradient, []
    for s, y in history:
        alphas.append(_dot(s, direction) / _dot(s, y))
        direction -= alphas[-1] * y
    if history:
        s, y = history[0]
        direction *= _dot(s, y) / _dot(y, y)
    for (s, y), alpha in zip(reversed(history), reversed(alphas)):
        direction += (alpha - _dot(y, direction) / _dot(s, y)) * s
    return direction


def _interpolate_cubic(*endpoints: _LineSearchTrial) -> float:
    """Return the step that minimises the cubic interpolant of two trials, clipped away from both endpoints."""
    left, right = sorted(endpoints, key=lambda trial: trial.step)
    width = right.step - left.step
    d1 = left.slope + right.slope - 3 * (right.loss - left.loss) / width
    d2 = np.sqrt(d1 * d1 - left.slope * right.slope)
    step = right.step - width * (right.slope + d2 - d1) / (
        right.slope - left.slope + 2 * d2
    )
    return np.clip(step, left.step + 0.1 * width, left.step + 0.9 * width)


def _line_search(
    objective: Objective,
    point: np.ndarray,
    direction: np.ndarray,
    start: _LineSearchTrial,
    step: float,
) -> _LineSearchTrial | None:
    """Return a trial along ``direction`` that satisfies the strong Wolfe conditions, or None if the search fails."""

    def evaluate_step(step_size: float) -> _LineSearchTrial:
        loss, gradient = objective(point + step_size * direction)
        return _LineSearchTrial(step_size, loss, _dot(gradient, direction), gradient)

    def satisfies_armijo(trial: _LineSearchTrial) -> bool:
        return trial.loss <= start.loss + _DECREASE * trial.step * start.slope

    def satisfies_curvature(trial: _LineSearchTrial) -> bool:
        return abs(trial.slope) <= _CURVATURE * abs(start.slope)

    def zoom(low: _LineSearchTrial, high: _LineSearchTrial) -> _LineSearchTrial | None:
        for _ in range(_MAX_LINE_SEARCH_TRIALS):
            trial = evaluate_step(_interpolate_cubic(low, high))
            if not satisfies_armijo(trial) or trial.loss >= low.loss:
                high = trial
            elif satisfies_curvature(trial):
                return trial
            else:
                low, high = trial, (
                    low if trial.slope * (high.step - low.step) >= 0 else high
                )
        return None

    previous = start
    for trial_index in range(_MAX_LINE_SEARCH_TRIALS):
        trial = evaluate_step(step)
        if not np.isfinite(trial.loss):
            step /= 2
        elif not satisfies_armijo(trial) or (
            trial_index and trial.loss >= previous.loss
        ):
            return zoom(previous, trial)
        elif satisfies_curvature(trial):
            return trial
        elif trial.slope >= 0:
            return zoom(trial, previous)
        else:
            previous, step = trial, 1.5 * step
    return None


def minimize(
    objective: Objective, point: np.ndarray, max_iterations: int, tolerance: float
) -> np.ndarray:
    """Run L-BFGS from ``point`` until convergence or ``max_iterations``. ``objective`` returns (loss, gradient).

    A failed line search is retried with steepest descent; if that also fails, the current point is returned.
    """
    loss, gradient = objective(point)
    loss_tolerance = tolerance * abs(loss)
    history = deque(maxlen=_HISTORY_SIZE)
    losses = deque([np.inf], _CONVERGENCE_WINDOW)
    iteration = 0
    while iteration < max_iterations:
        if max(losses) - loss <= loss_tolerance or _norm(gradient) <= max(
            tolerance * abs(loss), 1e-8
        ):
            break
        direction = _descent_direction(gradient, history)
        start = _LineSearchTrial(0.0, loss, _dot(gradient, direction), gradient)
        trial = (
            _line_search(
                objective,
                point,
                direction,
                start,
                1.0 if iteration else 1 / _norm(direction),
            )
            if start.slope < 0
            else None
        )
        if trial is None or trial.step * _norm(gradient) < 1e-10:
            if not history:
                break
            history.clear()
            continue
        next_point = point + trial.step * direction
        history.appendleft((next_point - point, trial.gradient - gradient))
        point = next_point
        loss = trial.loss
        gradient = trial.gradient
        iteration = iteration + 1
        losses.append(loss)
    return point
