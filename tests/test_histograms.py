"""Tests comparing the boosting histogram kernels with per-cell tree traversal on synthetic blocks."""

import numpy as np
import pytest

from sunledger.models.kernels import histograms


def build_full_tree(widths, depth):
    """Return a random block, the splits of a full binary tree, and each cell's leaf index."""
    rng = np.random.default_rng(depth)
    cells = np.arange(2000)
    codes = np.array(
        [rng.integers(0, width, len(cells)) for width in widths],
        np.min_scalar_type(max(widths)),
    )
    features = rng.integers(0, len(widths), 2**depth)
    thresholds = rng.integers(0, np.take(widths, features))
    leaves = np.ones_like(cells)
    for _ in range(depth):
        leaves = 2 * leaves + (codes[features[leaves], cells] > thresholds[leaves])
    block = (
        codes,
        rng.integers(1, 256, len(cells)).astype(np.uint8),
        rng.normal(size=len(cells)),
    )
    return (
        block,
        {
            node: (int(features[node]), int(thresholds[node]))
            for node in range(1, 2**depth)
        },
        leaves,
    )


@pytest.mark.parametrize("widths", [(64, 64, 64, 64, 14, 31, 2), (1, 9000, 3), (1,)])
@pytest.mark.parametrize("depth", [0, 3, 4, 6, 8])
def test_histograms_and_residual_updates_match_tree_traversal(widths, depth):
    block, splits, leaves = build_full_tree(widths, depth)
    (codes, weights, residuals), nodes, unit = (
        block,
        list(range(2**depth, 2 ** (depth + 1), 2)),
        2.0**-20,
    )
    for node, totals in zip(
        nodes, histograms.tally(block, splits, nodes, widths, unit), strict=True
    ):
        for actual, values in zip(
            totals, (weights, np.rint(residuals * weights / unit)), strict=True
        ):
            expected = [
                np.bincount(column, values * (leaves == node), max(widths))
                for column in codes
            ]
            np.testing.assert_array_equal(actual, expected)

    leaf_values = {leaf: leaf / 7 for leaf in range(2**depth, 2 ** (depth + 1))}
    np.testing.assert_array_equal(
        histograms.advance(block, splits, leaf_values, widths)[2],
        residuals - leaves / 7,
    )
