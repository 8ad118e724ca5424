"""The Adam optimizer (Kingma and Ba 2015), for small models trained on samples."""

from collections.abc import Sequence

import numpy as np

MEAN_DECAY, SQUARE_DECAY = 0.9, 0.99


class Adam:
    """Updates ``parameters`` in place. The learning rate decays linearly to zero over ``steps``."""

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, steps: int
    ):
        self._parameters = parameters
        self._rate = learning_rate
        self._steps = steps
        self._means = [np.zeros_like(param) for param in parameters]
        self._squares = [np.zeros_like(param) for param in parameters]
        self._done = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        step_size = self._rate * (1 - self._done / self._steps)
        self._done += 1
        step_size *= (1 - SQUARE_DECAY**self._done) ** 0.5 / (
            1 - MEAN_DECAY**self._done
        )
        state = zip(
            self._parameters, self._means, self._squares, gradients, strict=True
        )
        for param, first_moment, second_moment, gradient in state:
            first_moment += (1 - MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - SQUARE_DECAY) * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
