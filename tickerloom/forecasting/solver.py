"""Batched penalised least squares on small Gram matrices, one per ticker."""

import numpy as np

_MAX_STEPS = 500
_JITTER = 1e-14


def quadratic_form(matrices: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute batched ``v' M v``, floored at 0 since Gram matrices are positive semidefinite."""
    return np.maximum(np.einsum("bi,bij,bj->b", vectors, matrices, vectors), 0)


def lasso(
    grams: np.ndarray, targets: np.ndarray, penalties: np.ndarray, x0: np.ndarray
) -> np.ndarray:
    """Minimise ``x' G x / 2 - t' x + penalty * sum(|x|)`` for each problem in a batch.

    Uses an active-set method (Osborne, Presnell and Turlach, 2000). Adjacent changepoint features
    are nearly collinear, which stalls coordinate descent but does not slow this method. Returns
    NaN for problems that do not converge.
    """
    solution, all_signs = x0.copy(), np.sign(x0)
    identity = np.eye(targets.shape[1])
    jitter = _JITTER * (1 + np.trace(grams, axis1=1, axis2=2))
    grams = grams + jitter[:, None, None] * identity
    unconverged = np.arange(len(targets))
    for _ in range(_MAX_STEPS):
        if not len(unconverged):
            break
        gram = grams[unconverged]
        target = targets[unconverged]
        x = solution[unconverged]
        signs = all_signs[unconverged]
        penalty = penalties[unconverged]
        batch_idx = np.arange(len(unconverged))
        active = signs != 0

        # Step towards the optimum for the current signs, stopping at the first zero crossing.
        active_gram = np.where(active[:, :, None] & active[:, None, :], gram, identity)
        rhs = (target - penalty[:, None] * signs) * active
        optimum = np.linalg.solve(active_gram, rhs[:, :, None])[:, :, 0]
        step_to_zero = np.divide(
            x, x - optimum, out=np.full_like(x, np.inf), where=optimum * signs < 0
        )
        blocking_idx = step_to_zero.argmin(axis=1)
        is_blocked = np.isfinite(step_to_zero[batch_idx, blocking_idx])
        x += np.minimum(step_to_zero[batch_idx, blocking_idx], 1)[:, None] * (
            optimum - x
        )
        x[is_blocked, blocking_idx[is_blocked]] = signs[
            is_blocked, blocking_idx[is_blocked]
        ] = 0

        # At the optimum, activate the coordinate with the largest |gradient| above the penalty.
        neg_gradient = (target - np.einsum("bij,bj->bi", gram, x)) * ~active
        candidate_idx = np.abs(neg_gradient).argmax(axis=1)
        candidate_neg_gradient = neg_gradient[batch_idx, candidate_idx]
        should_activate = ~is_blocked & (
            np.abs(candidate_neg_gradient)
            > penalty * (1 + 1e-7) + 10 * jitter[unconverged]
        )
        signs[should_activate, candidate_idx[should_activate]] = np.sign(
            candidate_neg_gradient[should_activate]
        )

        solution[unconverged], all_signs[unconverged] = x, signs
        unconverged = unconverged[is_blocked | should_activate]
    solution[unconverged] = np.nan
    return solution
