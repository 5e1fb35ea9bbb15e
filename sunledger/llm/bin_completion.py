"""Bin packing for one block of items using bin completion (Korf, 2002).

Best-fit decreasing provides the initial incumbent. Branch and bound then fills one bin at a time: it takes the
largest remaining item and branches on the undominated completions of its bin, least waste first. A branch is
pruned once its waste, plus a lower bound on the waste of the remaining items, rules out beating the incumbent.

Items of equal size are interchangeable, so remaining items are stored as counts by size and a bin as a tuple
of sizes. Sets of sizes and subset sums are stored as bitmasks.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

Bin = tuple[int, ...]


def _lowest_set_bit(mask: int) -> int:
    return (mask & -mask).bit_length() - 1


def best_fit_decreasing(counts: Sequence[int], capacity: int) -> list[Bin]:
    """Place each item, in decreasing order of size, into the fullest bin it fits in."""
    bins: list[list[int]] = []
    bins_by_free_space: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
    free_space_mask = 1 << capacity
    for size in range(capacity, 0, -1):
        for _ in range(counts[size]):
            free_space = size + _lowest_set_bit(free_space_mask >> size)
            if free_space == capacity:
                bins.append(best_bin := [])
            else:
                best_bin = bins_by_free_space[free_space].pop()
                if not bins_by_free_space[free_space]:
                    free_space_mask ^= 1 << free_space
            best_bin.append(size)
            bins_by_free_space[free_space - size].append(best_bin)
            free_space_mask |= 1 << (free_space - size)
    return [tuple(items) for items in bins]


def waste_lower_bound(counts: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the wasted space of any packing.

    Items larger than half the capacity each need their own bin. Their gaps are filled, smallest first, with
    items small enough to fit, allowing fractional items. Any space left unfilled is waste.
    """
    waste = surplus = 0
    for gap in range(1, (capacity + 1) // 2):
        surplus += gap * (counts[gap] - counts[capacity - gap])
        if surplus < 0:
            waste, surplus = waste - surplus, 0
    return waste


class _SearchBudgetExceeded(Exception):
    """Raised when the step budget is exhausted, so the search returns the current incumbent."""


class RemainingItems:
    """Tracks the unpacked items and the step budget for enumerating their subsets."""

    def __init__(self, counts: Sequence[int], steps: int):
        self.counts = list(counts)
        self.sizes = sum(1 << size for size, count in enumerate(counts) if count)
        self._steps = steps

    def change(self, items: Bin, delta: int) -> None:
        for size in items:
            self.counts[size] += delta
            self.sizes = (
                self.sizes | 1 << size
                if self.counts[size]
                else self.sizes & ~(1 << size)
            )

    def completions(self, free_space: int, max_waste: int) -> Iterator[Bin]:
        """Yield the undominated item sets that fit in `free_space`, by increasing waste, then larger items first."""
        self._step()
        if free_space and self.counts[free_space]:
            yield (free_space,)
            return
        sizes = [size for size in range(1, free_space + 1) if self.counts[size]]
        # reachable[n] is a bitmask of the subset sums achievable with the n smallest sizes.
        reachable, fits_mask = [1], (2 << free_space) - 1
        for size in sizes:
            subset_sums = reachable[-1]
            for _ in range(min(self.counts[size], free_space // size)):
                subset_sums |= subset_sums << size
            reachable.append(subset_sums & fits_mask)
        for waste in range(min(max_waste, free_space) + 1):
            if reachable[-1] >> (free_space - waste) & 1:
                subsets = self._subsets(
                    sizes, reachable, free_space - waste, len(sizes)
                )
                yield from (
                    items for items in subsets if not self._is_dominated(items, waste)
                )

    def _subsets(
        self, sizes: list[int], reachable: list[int], target_sum: int, n_sizes: int
    ) -> Iterator[Bin]:
        """Yield the multisets of the `n_sizes` smallest sizes that add up to `target_sum`."""
        if not target_sum:
            yield ()
            return
        for index in reversed(range(n_sizes)):
            if not reachable[index + 1] >> target_sum & 1:
                return
            size = sizes[index]
            for copies in range(min(self.counts[size], target_sum // size), 0, -1):
                if reachable[index] >> (target_sum - copies * size) & 1:
                    for rest in self._subsets(
                        sizes, reachable, target_sum - copies * size, index
                    ):
                        yield (size,) * copies + rest

    def _is_dominated(self, items: Bin, waste: int) -> bool:
        """Return whether one excluded item could be added to `items`, or replace a subset of them, and still fit."""
        self._step()
        single_item_sums = multi_item_sums = 0
        for size in items:
            multi_item_sums |= (multi_item_sums | single_item_sums) << size
            single_item_sums |= 1 << size
        self.change(items, -1)
        excluded = self.sizes
        self.change(items, +1)
        subset_sums = multi_item_sums | single_item_sums | 1
        return bool(multi_item_sums & excluded) or any(
            subset_sums << gain & excluded for gain in range(1, waste + 1)
        )

    def _step(self) -> None:
        self._steps -= 1
        if self._steps < 0:
            raise _SearchBudgetExceeded


@dataclass
class _SearchNode:
    """A filled bin on the search path. Most are never revisited, so alternatives (`others`) are generated lazily."""

    items: Bin
    waste_before: int
    others: Iterator[Bin] | None


def pack_bins(counts: Sequence[int], capacity: int, steps: int) -> list[Bin]:
    """Pack `counts[size]` items of each size from 1 to `capacity`, minimizing the number of bins.

    The result is optimal if the search finishes within `steps`, and never worse than best-fit decreasing.
    """
    total_size = sum(size * count for size, count in enumerate(counts))
    incumbent = best_fit_decreasing(counts, capacity)
    min_waste = waste_lower_bound(counts, capacity)
    remaining = RemainingItems(counts, steps)
    path = []

    def max_waste() -> int:
        return (len(incumbent) - 1) * capacity - total_size

    def fill_bin(
        largest: int, waste: int, candidates: Iterator[Bin], revisited: bool
    ) -> int | None:
        """Push the next completion onto the path and return cumulative waste, or restore `largest` and return None."""
        completion = next(candidates, None)
        if (
            completion is None
            or waste + capacity - largest - sum(completion) > max_waste()
        ):
            remaining.change((largest,), +1)
            return None
        remaining.change(completion, -1)
        path.append(
            _SearchNode(
                (largest, *completion), waste, candidates if revisited else None
            )
        )
        return waste + capacity - largest - sum(completion)

    # `waste` is None while the search is backtracking.
    waste: int | None = 0
    try:
        while min_waste <= max_waste():
            if waste is not None and not remaining.sizes:
                incumbent, waste = [node.items for node in path], None
            elif (
                waste is not None
                and waste + waste_lower_bound(remaining.counts, capacity) <= max_waste()
            ):
                largest = remaining.sizes.bit_length() - 1
                remaining.change((largest,), -1)
                waste = fill_bin(
                    largest,
                    waste,
                    remaining.completions(capacity - largest, max_waste() - waste),
                    False,
                )
            elif path:
                node = path.pop()
                largest, *completion = node.items
                remaining.change(completion, +1)
                untried = islice(
                    remaining.completions(
                        capacity - largest, max_waste() - node.waste_before
                    ),
                    1,
                    None,
                )
                waste = fill_bin(
                    largest, node.waste_before, node.others or untried, True
                )
            else:
                break
    except _SearchBudgetExceeded:
        pass
    return incumbent
