"""Update rules for stochastic gradient descent.

Each rule maps a gradient to a descent direction. ``memory`` holds the optimizer state: two vectors of the same
length as the gradient, updated in place. ``step`` is the one-based update count.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_EPSILON = 1e-7


def _update_moving_average(
    average: np.ndarray, value: np.ndarray, decay: float
) -> np.ndarray:
    """Update an exponential moving average with ``value``, in place."""
    average *= decay
    average += (1 - decay) * value
    return average


def _sgd(gradient: np.ndarray, memory: np.ndarray, step: float) -> np.ndarray:
    return gradient


def _adagrad(gradient: np.ndarray, memory: np.ndarray, step: float) -> np.ndarray:
    memory[0] += gradient**2
    return gradient / (np.sqrt(memory[0]) + _EPSILON)


def _rmsprop(gradient: np.ndarray, memory: np.ndarray, step: float) -> np.ndarray:
    return gradient / (
        np.sqrt(_update_moving_average(memory[0], gradient**2, 0.9)) + _EPSILON
    )


def _adadelta(gradient: np.ndarray, memory: np.ndarray, step: float) -> np.ndarray:
    direction = gradient * np.sqrt(
        (memory[1] + _EPSILON)
        / (_update_moving_average(memory[0], gradient**2, 0.95) + _EPSILON)
    )
    _update_moving_average(memory[1], direction**2, 0.95)
    return direction


def _adam(gradient: np.ndarray, memory: np.ndarray, step: float) -> np.ndarray:
    bias_correction = (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
    gradient_rms = np.sqrt(_update_moving_average(memory[1], gradient**2, 0.999))
    return (
        bias_correction
        * _update_moving_average(memory[0], gradient, 0.9)
        / (gradient_rms + _EPSILON)
    )


def _adamax(gradient: np.ndarray, memory: np.ndarray, step: float) -> np.ndarray:
    infinity_norm = np.maximum(0.999 * memory[1], np.abs(gradient), out=memory[1])
    return (
        _update_moving_average(memory[0], gradient, 0.9)
        / (1 - 0.9**step)
        / (infinity_norm + _EPSILON)
    )


class Solver(NamedTuple):
    """An update rule with its default learning rate."""

    direction: Callable[[np.ndarray, np.ndarray, float], np.ndarray]
    learning_rate: float


# Learning rates are higher than typical single-machine defaults because averaging weights across tasks reduces noise.
SOLVERS = {
    "adam": Solver(_adam, 0.01),
    "sgd": Solver(_sgd, 0.1),
    "rmsprop": Solver(_rmsprop, 0.005),
    "adagrad": Solver(_adagrad, 0.05),
    "adadelta": Solver(_adadelta, 1.0),
    "adamax": Solver(_adamax, 0.01),
}
