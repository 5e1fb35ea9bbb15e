"""Find a row's leaf in every tree with one table lookup per feature, without traversing the trees.

A leaf is defined by its bounds on each feature. Each feature interval has a bitmask of the leaves whose bounds cover
it, so the bitwise AND of the masks for a row's intervals identifies its leaves: one per tree.
"""

from collections.abc import Iterator, Sequence

import numpy as np

_LEAVES_PER_WORD = 64

# Small batches keep the intermediate arrays in the CPU cache.
_ROW_BATCH_SIZE = 512


class LeafTables:
    """Bitmask lookup tables built from each tree's leaf values, exclusive lower bounds and inclusive upper bounds."""

    def __init__(self, trees: Sequence[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        word_starts = [
            range(0, len(values), _LEAVES_PER_WORD) for values, _, _ in trees
        ]
        words = [
            [array[i : i + _LEAVES_PER_WORD] for array in tree]
            for tree, starts in zip(trees, word_starts)
            for i in starts
        ]
        self._last_words = np.cumsum(list(map(len, word_starts))) - 1
        # A word with no bits set indexes the zero padding after its leaf values, so it contributes nothing.
        self._values = np.concatenate(
            [
                np.pad(values, (0, _LEAVES_PER_WORD + 1 - len(values)))
                for values, _, _ in words
            ]
        )
        self._offsets = np.arange(len(words)) * (_LEAVES_PER_WORD + 1)
        self._ends = [
            np.unique(bounds)
            for bounds in np.concatenate(
                [upper_bounds for _, _, upper_bounds in trees]
            ).T
        ]
        self._masks = [
            np.zeros((len(edges), len(words)), np.uint64) for edges in self._ends
        ]
        for word, (values, lower_bounds, upper_bounds) in enumerate(words):
            bits = np.uint64(1) << np.arange(len(values), dtype=np.uint64)
            for edges, masks, lower, upper in zip(
                self._ends, self._masks, lower_bounds.T, upper_bounds.T
            ):
                masks[:, word] = (
                    (lower < edges[:, None]) & (edges[:, None] <= upper)
                ) @ bits

    def predict(self, features: Sequence[np.ndarray]) -> np.ndarray:
        """Sum the predictions of all trees for each row. `features` holds one array of finite values per column."""
        predictions = np.empty(len(features[0]))
        for batch, values in self._leaf_values(features):
            predictions[batch] = values.sum(axis=1)
        return predictions

    def squared_errors(
        self, features: Sequence[np.ndarray], labels: np.ndarray
    ) -> np.ndarray:
        """Return the sum of squared residuals after each boosting round."""
        totals = np.zeros(len(self._offsets))
        for batch, values in self._leaf_values(features):
            errors = values.cumsum(axis=1) - labels[batch, None]
            totals += np.einsum("ij,ij->j", errors, errors)
        return totals[self._last_words]

    def _leaf_values(
        self, features: Sequence[np.ndarray]
    ) -> Iterator[tuple[slice, np.ndarray]]:
        interval_indices = [
            np.searchsorted(edges, column)
            for edges, column in zip(self._ends, features)
        ]
        for start in range(0, len(features[0]), _ROW_BATCH_SIZE):
            batch = slice(start, start + _ROW_BATCH_SIZE)
            reachable = self._masks[0].take(interval_indices[0][batch], axis=0)
            for masks, indices in zip(self._masks[1:], interval_indices[1:]):
                reachable &= masks.take(indices[batch], axis=0)
            yield batch, self._values.take(
                np.bitwise_count(reachable - np.uint64(1)) + self._offsets
            )
