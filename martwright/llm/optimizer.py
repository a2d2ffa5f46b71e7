"""Gradient descent for training this package's small models."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_BETA1 = 0.9
_BETA2 = 0.99

# Keeps the moving averages of unused parameters away from subnormal floats, which are slow.
_EPSILON = 1e-15


class Adam:
    """Adam optimizer (Kingma and Ba). Updates ``parameters`` in place."""

    def __init__(self, parameters: np.ndarray):
        self._parameters = parameters
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)
        self._steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Take one descent step, changing each parameter by at most about ``learning_rate``."""
        self._steps += 1
        gradient = gradient + _EPSILON
        self._mean += (1 - _BETA1) * (gradient - self._mean)
        self._square += (1 - _BETA2) * (gradient * gradient - self._square)
        learning_rate *= (1 - _BETA2**self._steps) ** 0.5 / (1 - _BETA1**self._steps)
        self._parameters -= learning_rate * self._mean / (np.sqrt(self._square) + 1e-8)


def minimize(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial: np.ndarray,
    num_steps: int,
    learning_rate: float,
) -> np.ndarray:
    """Run Adam from the ``initial`` parameters, decaying ``learning_rate`` linearly toward zero."""
    parameters = initial.astype(np.float64)
    optimizer = Adam(parameters)
    for step in range(num_steps):
        optimizer.step(gradient_fn(parameters), learning_rate * (1 - step / num_steps))
    return parameters
