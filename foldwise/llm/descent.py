"""Gradient descent for small models fitted on a bounded sample."""

from collections.abc import Callable, Sequence

import numpy as np

type Weights = dict[str, np.ndarray]


def optimise_with_adam[T](
    weights: Weights,
    gradient_fn: Callable[[T], Weights],
    batches: Sequence[T],
    rate: float,
    penalty: float,
) -> None:
    """Update the weights in place with one Adam step per batch.

    The learning rate ``rate`` decays linearly over the second half of training. ``penalty`` is the
    strength of L2 regularisation towards the initial weights.
    """
    initial_weights = {name: value.copy() for name, value in weights.items()}
    first_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    second_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    for step, batch in enumerate(batches, 1):
        decay = min(1, 2 * (len(batches) - step + 1) / len(batches))
        step_size = rate * decay * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        for name, grad in gradient_fn(batch).items():
            grad = grad + penalty * (weights[name] - initial_weights[name])
            first_moments[name] += 0.1 * (grad - first_moments[name])
            second_moments[name] += 0.001 * (grad * grad - second_moments[name])
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-6)
            )
