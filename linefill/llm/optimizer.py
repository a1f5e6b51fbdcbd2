"""Gradient descent for the package's small models."""

from collections.abc import Sequence

import numpy as np


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the given weight arrays in place."""

    def __init__(self, weights: Sequence[np.ndarray]):
        self._states = [
            (array, np.zeros_like(array), np.zeros_like(array)) for array in weights
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        """Apply one descent step, changing each weight by at most about ``learning_rate``."""
        self._steps += 1
        for (weights, first_moment, second_moment), gradient in zip(
            self._states, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-8
            weights -= (
                learning_rate / (1 - 0.9**self._steps) * first_moment / denominator
            )
