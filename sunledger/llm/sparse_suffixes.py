"""Deduplication of long substrings with sparse suffix arrays (Grabowski and Raniszewski, 2017).

Each window of `min_words` words is sampled at its minimiser: the seed (n-gram of `seed_words` words) with the
smallest hash. Identical windows have their minimiser at the same relative position, so only the suffixes at
those positions are kept, about one in eighteen. They are sharded by seed and sorted. Comparing adjacent
suffixes extends each match to the right, and doing the same on the reversed words before the seeds extends it
to the left. A suffix needs only the context of the windows that selected it; longer duplicates are the union
of the matches at consecutive minimisers.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sunledger.llm.arrays import change_mask, find_runs, rolling_hashes
from sunledger.llm.census import Census, Entries, expand_replies, tally, totals
from sunledger.llm.corpus import Block, Corpus
from sunledger.llm.documents import Columns, map_groups
from sunledger.llm.passages import (
    GROUP_BYTES,
    PASSAGE_SCHEMA,
    WINDOW_RUN_SCHEMA,
    remove_duplicate_spans,
    deduplicate_passages,
    sort_by_position,
    assign_hash_groups,
    build_passages,
)
from sunledger.llm.scratch import Scratch
from sunledger.llm.words import Words

_POSITION_MASK = np.uint64(2**32 - 1)


def minimisers(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the hash with the smallest upper 32 bits in each sliding window, leftmost on ties."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & _POSITION_MASK).view(np.int64)


class SuffixArray:
    """A suffix array and its longest common prefix (LCP) array, built from rows of word hashes."""

    def __init__(self, suffixes: np.ndarray):
        self._order = np.argsort(suffixes.view(f"S{suffixes.strides[0]}").ravel())
        sorted_suffixes = suffixes[self._order]
        self._shared = np.logical_and.accumulate(
            sorted_suffixes[1:] == sorted_suffixes[:-1], axis=1
        ).sum(axis=1)

    def matches(self, prefix_len: int) -> np.ndarray:
        """Return a group id per suffix, shared by suffixes with the same first `prefix_len` words."""
        group_ids = np.zeros(len(self._order), np.int64)
        group_ids[self._order[1:]] = np.cumsum(self._shared < prefix_len)
        return group_ids


@dataclass(frozen=True)
class SparseSuffixDedup:
    """Finds every repeated substring of at least `min_words` words. Words are compared without normalization.

    Every row is treated as a document. Null ids sort last, rows with the same id are ordered by text hash, and
    ties between identical rows are broken arbitrarily. A null text has no words. Extra columns are ignored,
    and empty input yields no rows.

    The other settings affect only the execution plan, never the result. A seed with more than `crowd`
    occurrences is a hot key that could overfill a shard, so its windows are sharded individually by window hash.
    """

    min_words: int = 50
    seed_words: int = 16
    crowd: int = 30_000
    group_bytes: int = GROUP_BYTES

    @property
    def _span(self) -> int:
        """The number of seeds in a window."""
        return self.min_words - self.seed_words + 1

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Remove every window of `min_words` words that also occurs earlier; see `remove_duplicate_spans`."""
        corpus = Corpus(documents)
        census = Census.sized_for(corpus.n_bytes, keys_per_word=4 / (self._span + 1))
        with Scratch(corpus.spark) as scratch:
            counts = census.answer(census.ask(corpus, self._seed_counts), totals)
            suffixes = scratch.store(
                corpus.map_with(
                    counts,
                    self._suffixes,
                    f"{PASSAGE_SCHEMA}, lead long, shard_key long",
                )
            )
            distinct_suffixes = scratch.store(
                deduplicate_passages(suffixes, "lead", "shard_key")
            )
            shards = assign_hash_groups(
                distinct_suffixes, "shard_key", self.group_bytes
            )
            originals = map_groups(
                shards, ["group"], self._originals, WINDOW_RUN_SCHEMA
            )
            return remove_duplicate_spans(corpus, suffixes, originals, self.min_words)

    def _select(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's minimiser position and the seed hash at each distinct position."""
        seeds = rolling_hashes(words.hashes, self.seed_words)
        positions = minimisers(seeds, self._span)[words.window_starts(self.min_words)]
        return positions, seeds[positions[change_mask(positions)]]

    def _seed_counts(self, block: Block) -> Entries:
        return tally(self._select(Words(block.texts))[1])

    def _suffixes(self, block: Block, seed_counts: pa.Table) -> Columns:
        """Return the suffixes with a repeated seed, each with the `lead` preceding words that its windows cover."""
        words = Words(block.texts)
        positions, seeds = self._select(words)
        seed_idx = np.cumsum(change_mask(positions)) - 1
        occurrences = expand_replies(seed_counts, seeds, np.int64)[seed_idx]
        is_hot_key = occurrences > self.crowd
        run_starts, run_lengths = find_runs(
            occurrences > 1, change_mask(positions) | is_hot_key
        )
        hashes, _ = words.shingles(self.min_words)
        suffixes = build_passages(
            block, words, self.min_words, hashes, run_starts, run_lengths
        )
        shard_keys = np.where(
            is_hot_key[run_starts], hashes[run_starts], seeds[seed_idx[run_starts]]
        )
        return {
            **suffixes,
            "lead": positions[run_starts] - suffixes["start"],
            "shard_key": shard_keys.view(np.int64),
        }

    def _originals(self, shard: pa.Table) -> Columns:
        suffixes = sort_by_position(shard)
        words = Words(suffixes["text"].to_pylist())
        seed_offsets = suffixes["lead"].to_numpy()
        n_windows = suffixes["n_windows"].to_numpy()
        # Reading past a suffix's context picks up words from the adjacent suffix, but no window covers them.
        positions = (words.bounds[:-1] + seed_offsets)[:, None]
        forward = SuffixArray(
            words.hashes.take(positions + np.arange(self.min_words), mode="clip")
        )
        backward = SuffixArray(
            words.hashes.take(positions - 1 - np.arange(self._span), mode="clip")
        )

        # Equal windows match on `n_left` words to the left and the rest to the right. The earliest is the original.
        is_original = np.zeros((len(suffixes), self._span), bool)
        for n_left in range(self._span):
            candidates = np.flatnonzero(
                (n_left <= seed_offsets) & (seed_offsets - n_left < n_windows)
            )
            group_ids = backward.matches(n_left) * len(suffixes) + forward.matches(
                self.min_words - n_left
            )
            earliest = candidates[
                np.unique(group_ids[candidates], return_index=True)[1]
            ]
            is_original[earliest, seed_offsets[earliest] - n_left] = True

        run_starts, run_lengths = find_runs(
            is_original.ravel(), np.arange(is_original.size) % self._span == 0
        )
        suffix_idx, window_offsets = np.divmod(run_starts, self._span)
        return {
            "block": suffixes["block"].take(suffix_idx),
            "start": suffixes["start"].to_numpy()[suffix_idx] + window_offsets,
            "n_windows": run_lengths,
        }
