"""Task-local similarity join on sets of hashes, treated as points under the Jaccard distance metric.

Pivots partition a region into Voronoi cells. If two points within the join radius fall into different cells,
then by the triangle inequality each is at most twice the radius farther from the other's pivot than from its
own. Points within that margin are replicated to the lower-numbered cell, so every matching pair shares a cell.

A point's `marks` value is a bitmask. Two points that share a bit are not compared, because another region is
responsible for the pair or they are known to be connected. All replicas in a cell (`guests`) share a bit.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

from sunledger.llm.arrays import (
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    segment_sums,
)

NUM_PIVOTS = 8

_LEAF_POINTS = 16
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Points:
    """Non-empty sets, each sorted in ascending order and concatenated in `hashes`."""

    ids: np.ndarray
    hashes: np.ndarray
    sizes: np.ndarray
    marks: np.ndarray

    def __len__(self) -> int:
        return len(self.ids)

    @cached_property
    def _bounds(self) -> np.ndarray:
        return counts_to_offsets(self.sizes)

    def set_of(self, index: int) -> np.ndarray:
        return self.hashes[self._bounds[index] : self._bounds[index + 1]]

    def take(self, indices: np.ndarray) -> "Points":
        hashes = self.hashes[concat_ranges(self._bounds[indices], self.sizes[indices])]
        return Points(
            self.ids[indices], hashes, self.sizes[indices], self.marks[indices]
        )

    def overlaps(self, other: np.ndarray) -> np.ndarray:
        """Return the size of each point's intersection with `other`."""
        return segment_sums(
            other.take(np.searchsorted(other, self.hashes), mode="clip") == self.hashes,
            self.sizes,
        )


@dataclass(frozen=True)
class VoronoiCell:
    """Points in a Voronoi cell and its margin, with masks for replicas (`guests`) and matches of its pivot."""

    members: np.ndarray
    guests: np.ndarray
    near_pivot: np.ndarray


class _InvertedIndex:
    """Maps each hash to the indexed points that contain it."""

    def __init__(self, points: Points, members: np.ndarray):
        subset = points.take(members)
        order = np.argsort(subset.hashes)
        self._hashes = subset.hashes[order]
        self._holders = members[counts_to_segment_ids(subset.sizes)[order]]
        self._n_points = len(points)
        self.n_members = len(members)

    def overlaps(self, other: np.ndarray) -> np.ndarray:
        starts, ends = (
            np.searchsorted(self._hashes, other, side=side)
            for side in ("left", "right")
        )
        return np.bincount(
            self._holders[concat_ranges(starts, ends - starts)],
            minlength=self._n_points,
        )


@dataclass(frozen=True)
class Linkage:
    """Finds edges between points whose Jaccard similarity is at least `threshold_pct`.

    With `spanning`, an edge may be skipped if its endpoints are connected by other edges. The connected
    components stay exact, and a cluster of near-duplicates costs about as much as scanning it. Otherwise,
    every edge is emitted exactly once.
    """

    threshold_pct: int
    spanning: bool

    def cells(self, points: Points, pivots: Sequence[np.ndarray]) -> list[VoronoiCell]:
        overlaps = np.array([points.overlaps(pivot) for pivot in pivots])
        union_sizes = (
            points.sizes + np.array([[len(pivot)] for pivot in pivots]) - overlaps
        )
        distances = 1 - overlaps / union_sizes
        nearest_pivots = distances.argmin(axis=0)
        excess_distances = distances - distances.min(axis=0)
        margin = 2 * (1 - self.threshold_pct / 100) + _ROUNDING_TOLERANCE
        cells = []
        for pivot_idx, matches_pivot in enumerate(self._reaches(overlaps, union_sizes)):
            members = np.flatnonzero(
                (nearest_pivots >= pivot_idx) & (excess_distances[pivot_idx] <= margin)
            )
            cells.append(
                VoronoiCell(
                    members, nearest_pivots[members] > pivot_idx, matches_pivot[members]
                )
            )
        return cells

    def links(self, points: Points) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (point id, matching ids) pairs. Every region is partitioned at least once, regardless of size."""
        return self._join_cells(points, self._own_cells(points))

    def _own_cells(self, points: Points) -> list[VoronoiCell]:
        # Ids are hashes, so the smallest ones are a random sample.
        return self.cells(
            points,
            [points.set_of(index) for index in np.argsort(points.ids)[:NUM_PIVOTS]],
        )

    def _join_cells(
        self, points: Points, cells: Sequence[VoronoiCell]
    ) -> Iterator[tuple[int, np.ndarray]]:
        for cell in cells:
            region = points.take(cell.members)
            yield from self._join_cell(
                replace(region, marks=region.marks << 1 | cell.guests)
            )

    def _join_cell(self, points: Points) -> Iterator[tuple[int, np.ndarray]]:
        """Join a cell, splitting it recursively while that at least halves the number of candidate pairs."""
        if len(points) > _LEAF_POINTS:
            cells = self._own_cells(points)
            if 2 * sum(len(cell.members) ** 2 for cell in cells) <= len(points) ** 2:
                return self._join_cells(points, cells)
        return self._compare(points)

    def _compare(self, points: Points) -> Iterator[tuple[int, np.ndarray]]:
        """Join a leaf region by comparing each point with those not yet visited."""
        unvisited = np.ones(len(points), bool)
        stack = []
        postings = None
        while n_unvisited := np.count_nonzero(unvisited):
            if postings is None or 2 * n_unvisited <= postings.n_members - _LEAF_POINTS:
                postings = _InvertedIndex(points, np.flatnonzero(unvisited))
            index = stack.pop() if stack else unvisited.argmax()
            unvisited[index] = False
            overlaps = postings.overlaps(points.set_of(index))
            eligible = unvisited & (points.marks & points.marks[index] == 0)
            matches = np.flatnonzero(
                eligible
                & self._reaches(overlaps, points.sizes + points.sizes[index] - overlaps)
            )
            yield points.ids[index], points.ids[matches]
            if self.spanning:
                unvisited[matches] = False
                stack.extend(matches)

    def _reaches(self, overlaps: np.ndarray, union_sizes: np.ndarray) -> np.ndarray:
        return 100 * overlaps >= self.threshold_pct * union_sizes
