"""The Adam optimizer (Kingma and Ba, 2015)."""

from collections.abc import Callable, Sequence

import numpy as np

_BETA1 = 0.9
_BETA2 = 0.99


def minimize(
    weights: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    *,
    steps: int,
    rate: float,
) -> None:
    """Optimize ``weights`` in place.

    The learning rate decays linearly towards zero over the second half of the steps.
    """
    first_moments = [np.zeros_like(weight) for weight in weights]
    second_moments = [np.zeros_like(weight) for weight in weights]
    for step in range(1, steps + 1):
        bias_correction = (1 - _BETA2**step) ** 0.5 / (1 - _BETA1**step)
        step_size = rate * bias_correction * min(1, 2 * (steps + 1 - step) / steps)
        for weight, gradient, m, v in zip(
            weights, gradient_fn(), first_moments, second_moments
        ):
            m += (1 - _BETA1) * (gradient - m)
            v += (1 - _BETA2) * (gradient * gradient - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-8)
