"""L-BFGS (Liu and Nocedal, 1989) for smooth convex losses where each evaluation is a Spark job.

The search direction is a linear combination of recent steps, their gradient differences and the
current gradient. It is computed from their dot products alone (Chen, Wang and Zhou, 2014), so the
arrays never need to be collected on one machine.
"""

from collections.abc import Callable
from functools import partial

import numpy as np

from termloom.errors import NotConvergedError
from termloom.learning.term_arrays import TermArrays, TermState

_HISTORY_SIZE = 8
_MAX_EVALUATIONS = 1000
_SUFFICIENT_DECREASE = 1e-4


def minimize(
    terms: TermArrays, evaluate: Callable[[], tuple[float, float]], max_gradient: float
) -> None:
    """Update the ``point`` array until the gradient norm is at most ``max_gradient``.

    ``evaluate`` stores the ``gradient`` at ``point`` and returns the loss and the squared gradient
    norm. The ``curvature`` array estimates the Hessian's diagonal and is used to precondition
    parameters of very different scales.
    """
    loss, slope, step_size = np.inf, 0.0, 1.0
    terms.change(_init_state)
    for _ in range(_MAX_EVALUATIONS):
        new_loss, squared_grad_norm = evaluate()
        if squared_grad_norm <= max_gradient**2:
            return
        if new_loss <= loss + _SUFFICIENT_DECREASE * step_size * slope:
            gram = terms.measure(_accept_step)
            coeffs = -_inverse_hessian_times_gradient(gram)
            loss = new_loss
            slope = gram[-1] @ coeffs
            step_size = 1.0
        else:
            step_size /= 3
        terms.change(partial(_try_step, step_size * coeffs))
    raise NotConvergedError(f"the loss still falls after {_MAX_EVALUATIONS} passes")


def _init_state(terms: TermState) -> None:
    """Initialise the preconditioner and an empty history.

    ``history`` will hold alternating steps and gradient differences, followed by the current
    gradient, all in preconditioned coordinates.
    """
    terms.scale, terms.history = np.sqrt(terms.curvature), []


def _accept_step(terms: TermState) -> np.ndarray:
    gradient = terms.gradient / terms.scale
    if terms.history:
        grad_diff = gradient - terms.history.pop()
        terms.history += [(terms.point - terms.accepted) * terms.scale, grad_diff]
    terms.accepted, terms.history = terms.point, [
        *terms.history[-2 * _HISTORY_SIZE :],
        gradient,
    ]
    flat = np.stack([array.ravel() for array in terms.history])
    return flat @ flat.T


def _try_step(mix: np.ndarray, terms: TermState) -> None:
    terms.point = terms.accepted + np.tensordot(mix, terms.history, 1) / terms.scale


def _inverse_hessian_times_gradient(gram: np.ndarray) -> np.ndarray:
    coeffs, alphas = np.eye(len(gram))[-1], []
    pairs = [(s_idx, s_idx + 1) for s_idx in range(0, len(gram) - 1, 2)]
    for s_idx, y_idx in reversed(pairs):
        alphas.append(gram[s_idx] @ coeffs / gram[s_idx, y_idx])
        coeffs[y_idx] -= alphas[-1]
    for s_idx, y_idx in pairs[-1:]:
        coeffs *= gram[s_idx, y_idx] / gram[y_idx, y_idx]
    for s_idx, y_idx in pairs:
        coeffs[s_idx] += alphas.pop() - gram[y_idx] @ coeffs / gram[s_idx, y_idx]
    return coeffs
