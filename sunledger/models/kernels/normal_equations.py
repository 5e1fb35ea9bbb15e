"""Batched solvers that fit many small linear models from their covariance matrices.

`covariances` has the shape (models, features + 1, features + 1), with the label last.
"""

import numpy as np

MAX_STEPS = 20_000
STEP_TOLERANCE = 1e-12
SINGULARITY_THRESHOLD = 1e-12


def _standardize(covariances: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return feature correlations, scaled feature-label covariances and scale factors. Constant features get zeros."""
    feature_std = np.sqrt(np.diagonal(covariances, axis1=1, axis2=2)[:, :-1])
    scales = np.divide(
        1.0, feature_std, out=np.zeros_like(feature_std), where=feature_std > 0
    )
    correlations = covariances[:, :-1, :-1] * scales[:, :, None] * scales[:, None, :]
    return correlations, covariances[:, :-1, -1] * scales, scales


def least_squares(covariances: np.ndarray) -> np.ndarray:
    """Return ordinary least squares coefficients, or NaN for a model without a unique solution."""
    correlations, targets, scales = _standardize(covariances)
    is_full_rank = np.linalg.eigvalsh(correlations)[:, 0] > SINGULARITY_THRESHOLD
    weights = np.full_like(targets, np.nan)
    weights[is_full_rank] = np.linalg.solve(
        correlations[is_full_rank], targets[is_full_rank, :, None]
    )[:, :, 0]
    return weights * scales


def elastic_net(covariances: np.ndarray, penalty: float, l1_ratio: float) -> np.ndarray:
    """Return the coefficients that minimize MLlib's elastic-net objective.

    Uses accelerated proximal gradient with adaptive restart (O'Donoghue and Candes, 2015), which handles nearly
    collinear features far better than coordinate descent. Converged models are excluded from later iterations.
    """
    correlations, targets, scales = _standardize(covariances)
    label_std = np.sqrt(covariances[:, -1, -1:])
    targets = np.where(label_std > 0, targets, 0.0)
    l2_penalty = np.divide(
        penalty * (1 - l1_ratio),
        label_std,
        out=np.zeros_like(label_std),
        where=label_std > 0,
    )
    step_size = 1 / (
        np.maximum(np.linalg.eigvalsh(correlations)[:, -1:], 1.0) + l2_penalty
    )

    solutions, active = np.zeros_like(targets), np.arange(len(targets))
    weights = lookahead = np.zeros_like(targets)
    momentum_steps = np.zeros_like(label_std)
    for _ in range(MAX_STEPS):
        gradient = (
            np.einsum("mij,mj->mi", correlations, lookahead)
            + l2_penalty * lookahead
            - targets
        )
        prox_input = lookahead - step_size * gradient
        new_weights = np.sign(prox_input) * np.maximum(
            np.abs(prox_input) - step_size * penalty * l1_ratio, 0.0
        )
        unconverged = np.any(
            np.abs(new_weights - lookahead) > STEP_TOLERANCE * label_std, axis=1
        )
        should_restart = (
            np.sum(
                (lookahead - new_weights) * (new_weights - weights),
                axis=1,
                keepdims=True,
            )
            > 0
        )
        momentum_steps = np.where(should_restart, 0.0, momentum_steps + 1)
        lookahead, weights = (
            new_weights
            + momentum_steps / (momentum_steps + 3) * (new_weights - weights),
            new_weights,
        )
        solutions[active] = weights
        if not unconverged.any():
            break
        if not unconverged.all():
            active, weights, lookahead, momentum_steps = (
                array[unconverged]
                for array in (active, weights, lookahead, momentum_steps)
            )
            problem = correlations, targets, label_std, l2_penalty, step_size
            correlations, targets, label_std, l2_penalty, step_size = (
                array[unconverged] for array in problem
            )
    return solutions * scales
