"""Exact Shapley values for regression trees, marginalizing absent features by training row coverage.

A leaf is defined by its bounds on each feature. It contributes its value times one factor per feature: whether the
row is within bounds if the feature is known, otherwise the fraction of training rows that were. The Shapley value of
such a product is the integral of a polynomial (Owen, 1972), which Gauss-Legendre quadrature computes exactly.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Leaves(NamedTuple):
    """The leaves of one tree. `value` has one entry per leaf; the other fields have shape (leaves, features)."""

    value: np.ndarray
    above: np.ndarray
    up_to: np.ndarray
    share: np.ndarray


def expected_value(trees: Sequence[Leaves]) -> float:
    """Return the SHAP base value: the prediction when no feature is known."""
    return float(sum(tree.value @ tree.share.prod(axis=1) for tree in trees))


def _table(tree: Leaves) -> np.ndarray:
    """Precompute contributions, indexed by leaf, bitmask of a row's in-bounds features, and feature."""
    num_features = tree.share.shape[1]
    in_bounds = (np.arange(2**num_features)[:, None] >> np.arange(num_features)) & 1
    coverage = tree.share[:, None, :]
    delta = in_bounds - coverage
    integral = np.zeros(delta.shape)
    for node, weight in zip(*np.polynomial.legendre.leggauss((num_features + 1) // 2)):
        factors = coverage + (node + 1) / 2 * delta
        integral += weight / 2 * factors.prod(axis=2, keepdims=True) / factors
    return integral * delta * tree.value[:, None, None]


def compute_shap_values(trees: Sequence[Leaves], rows: np.ndarray) -> np.ndarray:
    """Return each feature's contribution to each row's prediction, with the same shape as `rows`."""
    shap_values = np.zeros(rows.shape)
    for tree in trees:
        # Rows between the same thresholds of a tree have the same SHAP values, so compute them once per cell.
        edges = [np.unique(bounds) for bounds in tree.up_to.T]
        interval_indices = [
            np.searchsorted(bounds, values) for bounds, values in zip(edges, rows.T)
        ]
        cell_ids = np.ravel_multi_index(
            interval_indices, [len(bounds) for bounds in edges]
        )
        _, first_indices, row_to_cell = np.unique(
            cell_ids, return_index=True, return_inverse=True
        )

        masks = np.zeros((len(tree.value), len(first_indices)), dtype=np.intp)
        for bit, values in enumerate(rows[first_indices].T):
            masks += (
                (values > tree.above[:, bit, None])
                & (values <= tree.up_to[:, bit, None])
            ) << bit
        shap_values += sum(
            contributions[mask] for contributions, mask in zip(_table(tree), masks)
        )[row_to_cell]
    return shap_values
