"""NumPy gradient descent utilities shared by the corpus classifiers."""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """The Adam optimizer (Kingma and Ba). Updates the named weight arrays in place."""

    def __init__(self, weights: Weights, learning_rate: float):
        self.weights, self.rate = weights, learning_rate
        self._moments: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        self._steps = 0

    def step(self, gradients: Weights) -> None:
        """Apply one update to the weights named in ``gradients``."""
        self._steps += 1
        step_size = self.rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, grad in gradients.items():
            avg, avg_sq = self._moments.get(name, (0, 0))
            avg, avg_sq = self._moments[name] = (
                0.9 * avg + 0.1 * grad,
                0.999 * avg_sq + 0.001 * grad**2,
            )
            self.weights[name] -= step_size * avg / (np.sqrt(avg_sq) + 1e-8)
