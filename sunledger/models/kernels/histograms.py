"""Histograms of residuals over blocks of binned examples.

Node IDs use binary heap numbering: the root is 1, and the children of n are 2n and 2n + 1.

The work is vectorized across nodes. Adjacent features are grouped under one joint code per cell. For each group, a
single lookup finds the nodes a cell can reach, and a single pass builds the histograms for all of those nodes.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import numpy as np

# Maps each internal node to its split feature and the highest bin code that goes to the left child.
Splits = Mapping[int, tuple[int, int]]

# Cells in columnar form: bin codes, weights and residuals. The codes have shape (features, cells) and index each
# feature's values in ascending order.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]

# Groups of adjacent features, each paired with every cell's joint code for those features.
FeatureGroups = list[tuple[range, np.ndarray]]

# Maximum number of bin combinations when grouping features, so that the lookup tables fit in the CPU cache.
_MAX_JOINT_BINS = 2**13

# Number of nodes looked up at once, one per bit of a machine word.
_NODES_PER_WORD = 64


def _group_features(codes: np.ndarray, widths: Sequence[int]) -> FeatureGroups:
    groups, start = [], 0
    while start < len(widths):
        end = start + 1
        joint_codes = codes[start].astype(np.promote_types(codes.dtype, np.uint16))
        while (
            end < len(widths) and math.prod(widths[start : end + 1]) <= _MAX_JOINT_BINS
        ):
            joint_codes *= widths[end]
            joint_codes += codes[end]
            end += 1
        groups.append((range(start, end), joint_codes))
        start = end
    return groups


def _assign_cells_to_nodes(
    groups: FeatureGroups, widths: Sequence[int], splits: Splits, nodes: Sequence[int]
) -> np.ndarray:
    """Return the index in `nodes` of the node each cell reaches, or an out-of-range index if it reaches none.

    The nodes must fit in a one-word bitmask, and none may be a descendant of another.
    """
    full_mask = 2 ** len(nodes) - 1
    masks = [
        np.full(width, full_mask, np.min_scalar_type(full_mask)) for width in widths
    ]
    for bit, node in enumerate(nodes):
        while node > 1:
            node, is_right_child = divmod(node, 2)
            feature, split_bin = splits[node]
            excluded_bins = (
                slice(split_bin + 1) if is_right_child else slice(split_bin + 1, None)
            )
            masks[feature][excluded_bins] &= full_mask ^ (1 << bit)
    reachable = np.full(len(groups[0][1]), full_mask, masks[0].dtype)
    for features, joint_codes in groups:
        joint_masks = reduce(
            np.bitwise_and.outer, (masks[feature] for feature in features)
        )
        if joint_masks.min() < full_mask:
            reachable &= joint_masks.take(joint_codes)
    return np.bitwise_count(reachable - 1)


def _words(nodes: Sequence[int]) -> Iterator[slice]:
    return (
        slice(start, start + _NODES_PER_WORD)
        for start in range(0, len(nodes), _NODES_PER_WORD)
    )


def tally(
    block: Block,
    splits: Splits,
    nodes: Sequence[int],
    widths: Sequence[int],
    unit: float,
) -> np.ndarray:
    """Build histograms of weights and residual sums, with shape (nodes, 2, features, max width).

    Residual sums are quantized to integer counts of `unit`, so the result is bit-identical in any summation order.
    Weights and residuals are accumulated together, as the real and imaginary parts of complex numbers.
    """
    codes, weights, residuals = block
    groups = _group_features(codes, widths)
    histograms = np.zeros((len(nodes), len(codes), max(widths)), complex)
    for word in _words(nodes):
        node_indices = _assign_cells_to_nodes(groups, widths, splits, nodes[word])
        num_nodes = len(nodes[word])
        cell_indices = np.flatnonzero(node_indices < num_nodes)
        cell_stats = weights.take(cell_indices).astype(complex)
        cell_stats.imag = np.rint(residuals.take(cell_indices) * cell_stats.real / unit)
        node_indices = node_indices.take(cell_indices).astype(np.intp)
        for features, joint_codes in groups:
            num_bins = math.prod(widths[feature] for feature in features)
            joint_histogram = np.zeros(num_nodes * num_bins, complex)
            np.add.at(
                joint_histogram,
                node_indices * num_bins + joint_codes.take(cell_indices),
                cell_stats,
            )
            for feature in features:
                joint_histogram = joint_histogram.reshape(
                    num_nodes, widths[feature], -1
                )
                histograms[word, feature, : widths[feature]] = joint_histogram.sum(
                    axis=2
                )
                joint_histogram = joint_histogram.sum(axis=1)
    return np.stack([histograms.real, histograms.imag], axis=1)


def merge(
    tallies: dict[int, np.ndarray], others: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    """Sum two sets of histograms keyed by model index."""
    return tallies | {
        model_index: tallies.get(model_index, 0) + totals
        for model_index, totals in others.items()
    }


def advance(
    block: Block, splits: Splits, steps: Mapping[int, float], widths: Sequence[int]
) -> Block:
    """Return the block with each leaf's boosting step subtracted from the residuals of its cells."""
    codes, weights, residuals = block
    groups = _group_features(codes, widths)
    leaves = list(steps)
    for word in _words(leaves):
        leaf_steps = np.array([*map(steps.get, leaves[word]), 0.0])
        residuals = residuals - leaf_steps.take(
            _assign_cells_to_nodes(groups, widths, splits, leaves[word]), mode="clip"
        )
    return codes, weights, residuals
