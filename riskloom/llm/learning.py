"""Shared utilities for the two NumPy neural networks."""

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the sigmoid using tanh to avoid overflow."""
    result = np.tanh(0.5 * values)
    result += 1
    result *= 0.5
    return result


def random_weights(rng: np.random.Generator, *shape: int) -> np.ndarray:
    """Sample normal weights, scaled so a product over the last axis preserves input variance."""
    return rng.standard_normal(shape, np.float32) * shape[-1] ** -0.5


class Adam:
    """Adam with decoupled weight decay and linear learning rate decay to zero over ``steps``."""

    def __init__(self, weights: Weights, rate: float, steps: int, decay: float = 0.0):
        self._weights = weights
        self._rate = rate
        self._steps = steps
        self._decay = decay
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}
        self._taken = 0

    def step(self, gradients: Weights) -> None:
        """Update the weights in place."""
        learning_rate = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        bias_correction = (1 - 0.999**self._taken) ** 0.5 / (1 - 0.9**self._taken)
        for name, weight in self._weights.items():
            gradient = gradients[name]
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            weight -= learning_rate * (
                bias_correction * first_moment / (np.sqrt(second_moment) + 1e-6)
                + self._decay * weight
            )
