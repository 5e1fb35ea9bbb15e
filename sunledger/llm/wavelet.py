"""Wavelet matrix (Claude, Navarro and Ordóñez, 2015) for storing the tokens of one shard.

Each token is mapped to an integer code. Plane 0 stores the most significant bit of every code; the codes are
then stably sorted by that bit, plane 1 stores the next bit, and so on. Rank and select map positions between
adjacent planes, so reading, counting or locating a token takes one step per plane. Frequent tokens get small
codes, which produces long runs of zeros that compress well.
"""

from collections.abc import Sequence
from functools import cached_property

import numpy as np

from sunledger.llm.arrays import counts_to_offsets

_WORDS_PER_BLOCK = 8
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK


class BitPlane:
    """Packed bit vector with rank and select. The rank index is built lazily and stores one count per 512 bits."""

    def __init__(self, packed: bytes, length: int):
        self.packed = packed
        self.length = length
        self._blocks = np.frombuffer(packed, "<u8").reshape(-1, _WORDS_PER_BLOCK)

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        n_bytes = (len(bits) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8
        return cls(
            np.packbits(bits, bitorder="little").tobytes().ljust(n_bytes, b"\0"),
            len(bits),
        )

    def bits(self) -> np.ndarray:
        return np.unpackbits(
            np.frombuffer(self.packed, np.uint8), count=self.length, bitorder="little"
        ).view(bool)

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return counts_to_offsets(np.bitwise_count(self._blocks).sum(axis=1))

    @property
    def zeros(self) -> int:
        return self.length - int(self._ones_before[-1])

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._blocks.ravel()[positions // 64] >> (positions % 64).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        blocks, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        mask_widths = np.clip(
            bit_offsets[:, None] - 64 * np.arange(_WORDS_PER_BLOCK), 0, 64
        ).astype(np.uint64)
        masks = np.where(
            mask_widths == 64, ~np.uint64(0), (np.uint64(1) << mask_widths % 64) - 1
        )
        return self._ones_before[blocks] + np.bitwise_count(
            self._blocks[blocks] & masks
        ).sum(axis=1, dtype=np.int64)

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of `bit` for each zero-based k in `ranks`."""
        block_ranks = (
            self._ones_before
            if bit
            else _BLOCK_BITS * np.arange(len(self._ones_before)) - self._ones_before
        )
        blocks, inverse = np.unique(
            np.searchsorted(block_ranks, ranks, side="right") - 1, return_inverse=True
        )
        matches = np.flatnonzero(
            np.unpackbits(self._blocks[blocks].view(np.uint8), bitorder="little") == bit
        )
        match_offsets = counts_to_offsets(block_ranks[blocks + 1] - block_ranks[blocks])
        bit_offsets = (
            matches[match_offsets[inverse] + ranks - block_ranks[blocks][inverse]]
            % _BLOCK_BITS
        )
        return blocks[inverse] * _BLOCK_BITS + bit_offsets

    def descend(self, positions: np.ndarray, bits: np.ndarray | bool) -> np.ndarray:
        """Map positions with the given bit values to their positions in the next plane."""
        ranks = self.rank(positions)
        return np.where(bits, self.zeros + ranks, positions - ranks)


class WaveletMatrix:
    """A sequence of `length` token ids. `alphabet` maps each code to its token id."""

    def __init__(self, alphabet: np.ndarray, planes: Sequence[bytes], length: int):
        self.alphabet = alphabet
        self.planes = [BitPlane(packed, length) for packed in planes]
        self.length = length

    @classmethod
    def of(cls, token_ids: np.ndarray) -> "WaveletMatrix":
        frequencies = np.bincount(token_ids)
        alphabet = np.argsort(-frequencies, kind="stable")[
            : np.count_nonzero(frequencies)
        ]
        token_to_code = np.zeros(len(frequencies), np.min_scalar_type(len(alphabet)))
        token_to_code[alphabet] = np.arange(len(alphabet))
        codes, planes = token_to_code[token_ids], []
        for level in reversed(range(max(len(alphabet) - 1, 1).bit_length())):
            bits = codes & (1 << level) != 0
            planes.append(BitPlane.of(bits).packed)
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        return cls(alphabet.astype(token_ids.dtype), planes, len(token_ids))

    def decode(self) -> np.ndarray:
        """Decode all tokens by inverting each plane's sort, starting from the last plane."""
        codes = np.zeros(self.length, np.min_scalar_type(len(self.alphabet)))
        for level, plane in enumerate(reversed(self.planes)):
            bits = plane.bits()
            unsorted_codes = np.empty_like(codes)
            unsorted_codes[np.flatnonzero(~bits)] = codes[: plane.zeros]
            unsorted_codes[np.flatnonzero(bits)] = codes[plane.zeros :] | (1 << level)
            codes = unsorted_codes
        return self.alphabet[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at the given positions."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.get(positions)
            codes = 2 * codes + bits
            positions = plane.descend(positions, bits)
        return self.alphabet[codes]

    def count(self, token: int, start: int, stop: int) -> int:
        """Count the occurrences of `token` in `[start, stop)`."""
        _, (leaf_start, leaf_stop) = self._follow(token, start, stop)
        return int(leaf_stop - leaf_start)

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of `token` in ascending order."""
        path, bounds = self._follow(token, 0, self.length)
        positions = np.arange(*bounds)
        for plane, bit in reversed(path):
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _follow(
        self, token: int, start: int, stop: int
    ) -> tuple[list[tuple[BitPlane, bool]], np.ndarray]:
        """Return the token's (plane, bit) path and the leaf-level range of its occurrences in `[start, stop)`."""
        [codes] = np.nonzero(self.alphabet == token)
        if not len(codes):
            return [], np.zeros(2, np.int64)
        path = [
            (plane, digit == "1")
            for plane, digit in zip(self.planes, f"{codes[0]:0{len(self.planes)}b}")
        ]
        bounds = np.array([start, stop])
        for plane, bit in path:
            bounds = plane.descend(bounds, bit)
        return path, bounds
