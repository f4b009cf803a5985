"""Sigmoid function and Adam optimizer for the small models trained in this package."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

# Exponential decay rates for Adam's first and second moment estimates (beta1 and beta2).
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflowing on extreme values."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def optimize_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence],
    steps: int,
    lr: float,
) -> None:
    """Update ``parameters`` in place using Adam, decaying the learning rate linearly from ``lr`` to zero."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = (
            lr
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - _SQUARE_DECAY**step)
            / (1 - _MEAN_DECAY**step)
        )
        for param, grad, first_moment, second_moment in zip(
            parameters, gradient_fn(), first_moments, second_moments
        ):
            first_moment += (1 - _MEAN_DECAY) * (grad - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (np.square(grad) - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-9)
