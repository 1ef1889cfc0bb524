"""Gradient descent with Adam (Kingma and Ba, 2015), for small models fitted on bounded samples."""

from collections.abc import Callable, Sequence

import numpy as np

FIRST_MOMENT_DECAY = 0.9
SECOND_MOMENT_DECAY = 0.999


def minimize(
    gradient_fn: Callable[..., Sequence[np.ndarray]],
    initial_params: Sequence[np.ndarray],
    n_steps: int,
    rate: float,
) -> list[np.ndarray]:
    """Return the parameters after `n_steps` Adam updates using `gradient_fn(*params)`, decaying `rate` linearly to 0."""
    params = [np.array(param, float) for param in initial_params]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        step_size = (
            rate
            * (1 - (step - 1) / n_steps)
            * np.sqrt(1 - SECOND_MOMENT_DECAY**step)
            / (1 - FIRST_MOMENT_DECAY**step)
        )
        for param, gradient, first_moment, second_moment in zip(
            params, gradient_fn(*params), first_moments, second_moments
        ):
            first_moment += (1 - FIRST_MOMENT_DECAY) * (gradient - first_moment)
            second_moment += (1 - SECOND_MOMENT_DECAY) * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return params
