"""Training utilities shared by the two classifiers."""

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) with decoupled weight decay. Updates weights in place."""

    def __init__(self, weights: Weights, rate: float, decay: float = 0.0) -> None:
        self._weights = weights
        self._rate = rate
        self._decay = decay
        self._means = {name: np.zeros_like(weight) for name, weight in weights.items()}
        self._squares = {
            name: np.zeros_like(weight) for name, weight in weights.items()
        }
        self._steps = 0

    def step(self, gradients: Weights) -> None:
        """Apply one optimization step using ``gradients``."""
        self._steps += 1
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            weight = self._weights[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            denom = np.sqrt(second_moment / (1 - 0.999**self._steps)) + 1e-8
            weight -= self._rate * (
                first_moment / (1 - 0.9**self._steps) / denom + self._decay * weight
            )
