"""Vectorised word splitting and shingling for batches of texts.

Words are delimited by ASCII whitespace: the space and the control characters from tab to carriage return.
Words and shingles are compared by 64-bit hash, with a collision probability of 2^-64 per pair.
"""

import string
from collections.abc import Sequence
from functools import cached_property

import numpy as np

from sunledger.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    change_mask,
    mix64,
    concat_ranges,
    rolling_hashes,
    segment_sums,
)

# Translation tables applied before splitting. Both lower-case A-Z; the second also maps ASCII punctuation to spaces.
LOWER_CASE = bytes(range(256)).lower()
LOWER_CASE_UNPUNCTUATED = bytes(
    32 if chr(byte) in string.punctuation else byte for byte in LOWER_CASE
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class Words:
    """The words in a batch of UTF-8 texts, indexed consecutively across the batch.

    Word `w` is `data[starts[w]:ends[w]]`. Text `t` contains `counts[t]` words, starting at word `bounds[t]`.
    """

    def __init__(self, texts: Sequence[bytes], translation: bytes | None = None):
        # Pad with trailing spaces so `hashes` can load eight bytes from any offset in the last word.
        data = b" ".join([b"", *texts, b" " * 8])
        self.data = data.translate(translation) if translation else data
        self.text_starts = counts_to_offsets([len(text) + 1 for text in texts]) + 1
        byte_values = np.frombuffer(self.data, np.uint8)
        in_word = (byte_values != 32) & ((byte_values < 9) | (byte_values > 13))
        word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = word_boundaries[::2]
        self.ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word, computed from its length and all of its bytes in 8-byte chunks."""
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = (
            mix64(chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        long_word_idx = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_tail_chunks)
        offsets = 8 * concat_ranges(1, n_tail_chunks)
        tail_chunks = (
            chunks[self.starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        hashes[long_word_idx] += np.add.reduceat(
            mix64(mix64(tail_chunks) + offsets.view(np.uint64)),
            counts_to_offsets(n_tail_chunks)[:-1],
        )
        return hashes

    def window_starts(self, width: int) -> np.ndarray:
        """Return the starting word index of every `width`-word window that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def shingles(
        self, width: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all `width`-word shingles in text order, and the shingle count per text.

        With `keep_short`, a text with at least one word but fewer than `width` produces a single shingle.
        """
        counts = np.maximum(
            self.counts - width + 1, np.minimum(self.counts, int(keep_short))
        )
        padded_hashes = np.insert(self.hashes, np.repeat(self.bounds[1:], width - 1), 0)
        padded_starts = self.bounds[:-1] + np.arange(len(counts)) * (width - 1)
        return (
            rolling_hashes(padded_hashes, width)[concat_ranges(padded_starts, counts)],
            counts,
        )

    def shingle_sets(
        self, width: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like `shingles`, but with each text's hashes deduplicated and sorted in ascending order."""
        hashes, counts = self.shingles(width, keep_short)
        offsets = counts_to_offsets(counts)
        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        distinct_mask = change_mask(hashes)
        distinct_mask[offsets[:-1][counts > 0]] = True
        return hashes[distinct_mask], segment_sums(distinct_mask, counts)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def phrases(self, start_indices: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """Return the phrases of `counts` words at `start_indices`, with whitespace collapsed to single spaces."""
        normalised = b" ".join(self.data.split())
        offsets = counts_to_offsets(self.ends - self.starts + 1)
        return [
            normalised[start : end - 1]
            for start, end in zip(
                offsets[start_indices].tolist(),
                offsets[start_indices + counts].tolist(),
            )
        ]
