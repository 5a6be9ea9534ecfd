"""Small pieces for models trained in numpy."""

from __future__ import annotations

import numpy as np


class Adam:
    """The Adam update for a dictionary of parameter arrays, in place."""

    def __init__(self, parameters: dict[str, np.ndarray], rate: float = 0.01):
        self.parameters, self.rate, self.step = parameters, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in parameters.items()}
        self.square = {k: np.zeros_like(v) for k, v in parameters.items()}

    def update(self, gradients: dict[str, np.ndarray]) -> None:
        self.step += 1
        for name, gradient in gradients.items():
            mean, square = self.mean[name], self.square[name]
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient**2 - square)
            scale = self.rate * np.sqrt(1 - 0.999**self.step) / (1 - 0.9**self.step)
            self.parameters[name] -= scale * mean / (np.sqrt(square) + 1e-8)


def softmax(logits: np.ndarray) -> np.ndarray:
    shifted = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return shifted / shifted.sum(axis=-1, keepdims=True)
