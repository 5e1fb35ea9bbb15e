"""Encode text with a `tokenizers` file, caching the token ids of each distinct word per worker.

With the byte-level pre-tokenizer, tokens never cross certain boundaries, such as the start of " word". Texts
are split at these boundaries, only uncached fragments are sent to the tokenizer, and the ids are concatenated.
The result matches encoding the whole text at a fraction of the cost. Texts are encoded whole if they contain
a special token or the tokenizer is of any other type.
"""

import json
import os
import string
from collections.abc import Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from sunledger.errors import ConfigurationError
from sunledger.llm.arrays import counts_to_offsets, from_binary_array, to_binary_array

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Storage dtype of token ids in binary columns.
ID_TYPE = np.dtype("<u4")

# Limits on entry count and fragment size for each worker's cache.
_MAX_CACHED_FRAGMENTS = 600_000
_MAX_CACHED_FRAGMENT_BYTES = 48
_FRAGMENT_BATCH_SIZE = 512


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


# UTF-8 lead bytes that never start a whitespace character. Unicode spaces start with C2, E1, E2 or E3.
_VISIBLE = ~_build_byte_mask(bytes(range(33)) + b"\xc2\xe1\xe2\xe3")
_ALPHANUMERIC = _build_byte_mask((string.ascii_letters + string.digits).encode())


def _splits_at_words(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    uses_byte_level_regex = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    return (
        uses_byte_level_regex
        and not pre_tokenizer["add_prefix_space"]
        and definition["normalizer"] is None
    )


class Encoder:
    """Encodes UTF-8 texts without adding special tokens, padding or truncation."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._splits_at_words = _splits_at_words(json.loads(definition))
        self._specials = [
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._known: dict[bytes, bytes] = {}

    def encode(
        self, texts: Sequence[bytes], end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text token counts, with `end_id` appended to each text."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = counts_to_offsets([len(text) for text in texts])
        split_points = self._cuts(texts, data, text_offsets)
        fragments = to_binary_array(data, split_points).dictionary_encode()
        encoded = self._ids_of(
            fragments.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        token_ids, fragment_offsets = from_binary_array(
            pa.array(encoded, pa.large_binary()).take(fragments.indices), ID_TYPE
        )
        token_offsets = fragment_offsets[np.searchsorted(split_points, text_offsets)]
        return (
            np.insert(token_ids, token_offsets[1:], end_id),
            np.diff(token_offsets) + 1,
        )

    def _cuts(
        self, texts: Sequence[bytes], data: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Return byte offsets that no token crosses: at text boundaries, before the space or newline preceding a
        word, after such a newline, and between a word and a trailing full stop or comma.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._splits_at_words:
            whitespace_idx = np.flatnonzero(
                (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
            )
            whitespace_idx = whitespace_idx[
                _VISIBLE[data[whitespace_idx + 1]] & ~is_boundary[whitespace_idx + 1]
            ]
            before_punct_idx = np.flatnonzero(
                (data[1:] == ord(".")) | (data[1:] == ord(","))
            )
            is_boundary[whitespace_idx] = True
            is_boundary[whitespace_idx[data[whitespace_idx] == ord("\n")] + 1] = True
            is_boundary[before_punct_idx[_ALPHANUMERIC[data[before_punct_idx]]] + 1] = (
                True
            )
            for i, text in enumerate(texts):
                if any(special_token in text for special_token in self._specials):
                    is_boundary[text_offsets[i] + 1 : text_offsets[i + 1]] = False
        return np.flatnonzero(is_boundary)

    def _ids_of(self, fragments: list[bytes]) -> list[bytes]:
        encoded = list(map(self._known.get, fragments))
        cache_misses = [i for i, packed_ids in enumerate(encoded) if packed_ids is None]
        # Clear a full cache with a low hit rate: it was populated from different text, such as another language.
        if len(self._known) == _MAX_CACHED_FRAGMENTS and len(cache_misses) > 0.8 * len(
            fragments
        ):
            self._known.clear()
        for batch_start in range(0, len(cache_misses), _FRAGMENT_BATCH_SIZE):
            batch_indices = cache_misses[
                batch_start : batch_start + _FRAGMENT_BATCH_SIZE
            ]
            words = [fragments[i].decode(errors="replace") for i in batch_indices]
            encoding = self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            packed_ids = np.array(encoding.ids, ID_TYPE).tobytes()
            byte_offsets = (
                ID_TYPE.itemsize
                * np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
            ).tolist()
            for i, start, end in zip(batch_indices, byte_offsets, byte_offsets[1:]):
                encoded[i] = packed_ids[start:end]
                if (
                    len(self._known) < _MAX_CACHED_FRAGMENTS
                    and len(fragments[i]) <= _MAX_CACHED_FRAGMENT_BYTES
                ):
                    self._known[fragments[i]] = encoded[i]
        return encoded


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> Encoder:
    return Encoder(definition)


class BroadcastTokenizer:
    """Reads a tokenizer file on the driver and broadcasts it. The broadcast size scales with the vocabulary.

    The path defaults to `DEFAULT_TOKENIZER` in the directory set by the `TOKENIZER_DIR` environment variable.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        if path is None:
            if "TOKENIZER_DIR" not in os.environ:
                raise ConfigurationError(
                    f"Name a tokenizer file, or set TOKENIZER_DIR to find {DEFAULT_TOKENIZER}."
                )
            path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        self._definition = spark.sparkContext.broadcast(
            Path(path).read_text(encoding="utf-8")
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """See `Encoder.encode`."""
        return _get_worker_encoder(self._definition.value).encode(
            texts.to_pylist(), end_id
        )
