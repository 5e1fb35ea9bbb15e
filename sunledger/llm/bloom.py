"""A log-frequency Bloom filter (Talbot and Osborne, 2007) that stores approximate counts in a few bits each.

Each count is quantized to a level on a geometric scale, and its key is inserted once per level up to that
level. A lookup probes levels in ascending order until the first miss. Errors can only overestimate a level, and
each extra level requires another false positive. All bits of an entry share one 64-bit word, so a probe
needs a single memory access.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from sunledger.llm.arrays import counts_to_offsets, mix64

EMPTY_FILTER = bytes(8)

_BITS_PER_KEY = 5
_PROBE_BATCH_SIZE = 2**16


def _hash_to_word_masks(
    keys: np.ndarray, levels: np.ndarray, n_words: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each 32-bit key and its level to a word index and a bitmask within that word."""
    hashes = mix64(keys.astype(np.uint64) | levels.astype(np.uint64) << 32)
    masks = np.zeros(len(keys), np.uint64)
    for hash_index in range(_BITS_PER_KEY):
        masks |= np.uint64(1) << (hashes >> 6 * hash_index & 63)
    return (((hashes >> 32) * np.uint64(n_words)) >> 32).view(np.int64), masks


class BloomFilterArray:
    """Bloom filters concatenated into one array, so probes can be vectorized across filters."""

    def __init__(self, filters: Sequence[bytes]):
        self.words = np.frombuffer(b"".join(filters), np.uint64)
        self.bounds = counts_to_offsets([len(bits) // 8 for bits in filters])


@dataclass(frozen=True)
class LogFrequencyCode:
    """Encodes counts as levels that grow by a factor of `base`. 12 bits per entry give a 1% false positive rate."""

    base: float = 1.5
    bits_per_entry: int = 12

    @cached_property
    def _floors(self) -> np.ndarray:
        """The minimum count of each level. Level 0 represents a count of 0."""
        min_counts = [0, 1]
        while min_counts[-1] < 2**53 and len(min_counts) < 255:
            min_counts.append(
                max(min_counts[-1] + 1, math.ceil(min_counts[-1] * self.base))
            )
        return np.array(min_counts)

    def levels_of(self, counts: np.ndarray | int) -> np.ndarray:
        return (np.searchsorted(self._floors[:-1], counts, side="right") - 1).astype(
            np.uint8
        )

    def counts_of(self, levels: np.ndarray) -> np.ndarray:
        """Estimate counts as the geometric mean of each level's minimum and maximum count."""
        return np.sqrt(self._floors[:-1] * (self._floors[1:] - 1.0))[levels]

    def build(
        self, keys: np.ndarray, levels: np.ndarray, min_levels: np.ndarray
    ) -> bytes:
        """Build a filter with each key's levels from its `min_levels` entry up. Keys below that level are skipped."""
        n_entries = int(np.maximum(levels.astype(np.int64) - min_levels + 1, 0).sum())
        words = np.zeros(n_entries * self.bits_per_entry // 64 + 1, np.uint64)
        while (insert_mask := levels >= min_levels).any():
            keys = keys[insert_mask]
            levels = levels[insert_mask]
            min_levels = min_levels[insert_mask]
            np.bitwise_or.at(words, *_hash_to_word_masks(keys, levels, len(words)))
            levels = levels - 1
        return words.tobytes()

    def probe(
        self,
        filters: BloomFilterArray,
        filter_ids: np.ndarray,
        keys: np.ndarray,
        min_levels: np.ndarray,
    ) -> np.ndarray:
        """Return each key's level in the filter selected by `filter_ids`, or 0 if it is absent at its minimum level."""
        found_levels = np.zeros(len(keys), np.uint8)
        filter_sizes = np.diff(filters.bounds)
        active, levels = np.arange(len(keys)), min_levels

        def probe_batch(batch: slice) -> np.ndarray:
            batch_filter_ids = filter_ids[active[batch]]
            word_indices, masks = _hash_to_word_masks(
                keys[active[batch]], levels[batch], filter_sizes[batch_filter_ids]
            )
            return (
                filters.words[filters.bounds[batch_filter_ids] + word_indices] & masks
                == masks
            )

        while len(active):
            # Probe in small batches so the intermediate arrays fit in the CPU cache.
            starts = range(0, len(active), _PROBE_BATCH_SIZE)
            hits = np.flatnonzero(
                np.concatenate(
                    [probe_batch(slice(i, i + _PROBE_BATCH_SIZE)) for i in starts]
                )
            )
            active, levels = active[hits], levels[hits]
            found_levels[active] = levels
            levels = levels + 1
        return found_levels
