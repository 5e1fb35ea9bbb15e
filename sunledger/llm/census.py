"""Count hashed keys, such as shingles, across a corpus and return the results to the blocks that contain them.

Each block pre-aggregates its keys to avoid skew: even a hot key that makes up a third of the corpus contributes
at most one entry per block. Keys are bucketed by their high bits and packed into one request row per bucket
instead of one row per key. Replies preserve request order, so key positions do not need to be shuffled.

The bucket count scales with the corpus, while bucket size stays constant. Within a bucket, only about one key
in a thousand therefore collides on its low 32 bits, and a census that tolerates this shuffles only those bits.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sunledger.llm.arrays import from_binary_array, to_binary_array
from sunledger.llm.corpus import Block, Corpus
from sunledger.llm.documents import (
    SLICE_BYTES,
    Columns,
    OutputSchema,
    map_groups,
    map_slices,
)
from sunledger.llm.scratch import required_partitions

BUCKET_KEYS = 1_250_000

# Used to estimate bucket load from text size. Conservative: real words are longer on average, including the space.
_BYTES_PER_WORD = 6

_REQUEST_SCHEMA = "bucket int, keys binary, values binary"
_REPLY_SCHEMA = "block long, bucket int, replies binary"

# Distinct 64-bit keys in ascending order, each with a value below 2^32.
Entries = tuple[np.ndarray, np.ndarray]


def tally(keys: np.ndarray) -> Entries:
    """Return the distinct keys and their counts."""
    return np.unique(keys, return_counts=True)


def totals(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum `counts` by key and return the totals aligned with `keys`."""
    _, inverse = np.unique(keys, return_inverse=True)
    return np.bincount(inverse, counts).astype(np.int64)[inverse]


def expand_replies(replies: pa.Table, keys: np.ndarray, dtype) -> np.ndarray:
    """Expand a block's replies from one per distinct key to one per element of `keys`."""
    values, _ = from_binary_array(replies.sort_by("bucket")["replies"], dtype)
    return values[np.unique(keys, return_inverse=True)[1]]


@dataclass(frozen=True)
class Census:
    buckets: int
    key_type: type = np.uint32

    @classmethod
    def sized_for(
        cls, text_bytes: int, keys_per_word: float = 1, key_type: type = np.uint32
    ) -> "Census":
        return cls(
            required_partitions(
                int(text_bytes * keys_per_word / _BYTES_PER_WORD), BUCKET_KEYS
            ),
            key_type,
        )

    def bucket_of(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's bucket. The mapping is monotonic, so sorted keys are already grouped by bucket."""
        return (((keys >> 32) * np.uint64(self.buckets)) >> 32).astype(np.int32)

    def ask(
        self, corpus: Corpus, extract_entries: Callable[[Block], Entries]
    ) -> DataFrame:
        """Pack each block's entries into per-bucket requests for `answer` or `look_up`."""

        def build_requests(block: Block) -> Columns:
            requests = self._parcels(*extract_entries(block))
            return {**requests, "block": np.full(len(requests["bucket"]), block.number)}

        return corpus.map(build_requests, f"{_REQUEST_SCHEMA}, block long")

    def answer(
        self,
        requests: DataFrame,
        reply_func: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> DataFrame:
        """Compute replies for `Corpus.map_with`. `reply_func` maps a bucket's keys and values to one number per entry."""

        def process_bucket(group: pa.Table) -> Columns:
            values, _ = from_binary_array(group["values"], np.uint32)
            return self._replies(group, lambda keys: reply_func(keys, values))

        return map_groups(requests, ["bucket"], process_bucket, _REPLY_SCHEMA)

    def count(
        self,
        documents: DataFrame,
        extract_keys: Callable[[list[bytes]], np.ndarray],
        summarise: Callable[[np.ndarray, np.ndarray], dict],
        ddl: str,
        slice_bytes: int = SLICE_BYTES,
    ) -> DataFrame:
        """Return one row per non-empty `bucket` by applying `summarise` to its distinct keys and their counts."""

        def process_bucket(group: pa.Table) -> Columns:
            keys, inverse = np.unique(
                from_binary_array(group["keys"], self.key_type)[0], return_inverse=True
            )
            counts = np.bincount(
                inverse, from_binary_array(group["values"], np.uint32)[0]
            ).astype(np.int64)
            summary = {"bucket": group["bucket"][0].as_py(), **summarise(keys, counts)}
            return {name: [value] for name, value in summary.items()}

        def count_slice(batch: pa.RecordBatch) -> Columns:
            return self._parcels(*tally(extract_keys(batch["text"].to_pylist())))

        return map_groups(
            map_slices(documents, count_slice, _REQUEST_SCHEMA, slice_bytes),
            ["bucket"],
            process_bucket,
            f"bucket int, {ddl}",
        )

    def look_up(
        self,
        requests: DataFrame,
        summaries: DataFrame,
        reply_func: Callable[[np.ndarray, dict], np.ndarray],
    ) -> DataFrame:
        """Like `answer`, but pass `reply_func` the keys and their bucket's summary from `count` (empty if missing)."""
        output_schema = OutputSchema(_REPLY_SCHEMA)

        def process_bucket(group: pa.Table, summary: pa.Table) -> pa.Table:
            [row] = summary.to_pylist() or [{}]
            return output_schema.table(
                self._replies(group, lambda keys: reply_func(keys, row))
            )

        grouped_requests = requests.drop("values").groupBy("bucket")
        return grouped_requests.cogroup(summaries.groupBy("bucket")).applyInArrow(
            process_bucket, output_schema.schema
        )

    def count_and_look_up(
        self,
        requests: DataFrame,
        summarise: Callable[[np.ndarray, np.ndarray], dict],
        reply_func: Callable[[np.ndarray, dict], np.ndarray],
        ddl: str,
    ) -> DataFrame:
        """Combine `count` and `look_up` in a single shuffle, for requests whose values are counts.

        A count of 0 looks up a key without counting it. Each bucket with a nonzero count attaches its summary
        to one of its reply rows. The `ddl` columns are null in all other rows.
        """

        def process_bucket(group: pa.Table) -> Columns:
            keys, inverse = np.unique(
                from_binary_array(group["keys"], self.key_type)[0], return_inverse=True
            )
            counts = np.bincount(
                inverse, from_binary_array(group["values"], np.uint32)[0]
            ).astype(np.int64)
            summary = summarise(keys[counts > 0], counts[counts > 0])
            padding = [None] * (len(group) - 1)
            summary_columns = {
                name: [value if counts.any() else None, *padding]
                for name, value in summary.items()
            }
            return {
                **self._replies(group, lambda _: reply_func(keys, summary)[inverse]),
                **summary_columns,
            }

        return map_groups(
            requests, ["bucket"], process_bucket, f"{_REPLY_SCHEMA}, {ddl}"
        )

    def _parcels(self, keys: np.ndarray, values: np.ndarray) -> Columns:
        buckets, starts = np.unique(self.bucket_of(keys), return_index=True)
        offsets = np.append(starts, len(keys))
        return {
            "bucket": buckets,
            "keys": to_binary_array(keys.astype(self.key_type), offsets),
            "values": to_binary_array(values.astype(np.uint32), offsets),
        }

    def _replies(
        self, group: pa.Table, reply_func: Callable[[np.ndarray], np.ndarray]
    ) -> Columns:
        keys, offsets = from_binary_array(group["keys"], self.key_type)
        return {
            "block": group["block"],
            "bucket": group["bucket"],
            "replies": to_binary_array(reply_func(keys), offsets),
        }
