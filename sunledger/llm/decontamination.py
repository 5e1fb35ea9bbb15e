"""Find short benchmark items in long documents using size-partitioned MinHash (Zhu et al., 2016).

Containment is the fraction of an item's shingles that appear in a document. MinHash estimates Jaccard
similarity instead, which approaches zero as set sizes diverge. Items are therefore partitioned by size, and
each partition scans documents in windows as long as its largest item. This gives a lower bound on the
probability that a contained item and some window share a MinHash value, and each partition uses enough hash
functions to meet the target miss rate. Candidates are then verified by exact containment in the full document.

The benchmark is indexed in blocks of bounded size, and each block is broadcast for one scan of the corpus.
The corpus is never shuffled.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    mix64,
    counts_to_segment_ids,
    concat_ranges,
)
from sunledger.llm.documents import (
    Columns,
    map_slices,
    text_or_empty,
    exclude_documents,
)
from sunledger.llm.scratch import stored
from sunledger.llm.words import LOWER_CASE_UNPUNCTUATED, Words
from sunledger.operators.ordering import running_totals

_MATCH_SCHEMA = (
    "doc_id long, text_key long, item_id long, shared_shingles long, item_shingles long"
)

# Estimated upper bounds on index size, per byte of item text and per item.
_INDEX_BYTES_PER_BYTE = 5
_INDEX_BYTES_PER_ITEM = 1024


@dataclass(frozen=True)
class ContainmentSearch:
    """Parameters for the containment search.

    Each shingle is `shingle_words` lowercased words, with ASCII punctuation treated as whitespace. A document
    matches an item if it contains at least `min_containment` of the item's distinct shingles. The false
    negative probability per pair is at most `miss_rate`; pairs below the threshold are never reported.
    """

    shingle_words: int = 5
    min_containment: float = 0.8
    miss_rate: float = 1e-6
    index_bytes: int = 64 * 2**20

    def hash_functions(self, min_item_size: int, window_size: int) -> int:
        """Return the number of hash functions needed to meet `miss_rate`. Both sizes are in shingles.

        An item's minimum hash comes from a contained shingle with probability `min_containment`. If so, it is
        also the minimum of its window with probability at least min_item_size / (min_item_size + window_size).
        """
        collision_probability = (
            self.min_containment * min_item_size / (min_item_size + window_size)
        )
        return math.ceil(math.log(self.miss_rate) / math.log1p(-collision_probability))


def _minima(hashes: np.ndarray, starts: np.ndarray, seed: int) -> np.ndarray:
    """Compute one MinHash value per segment of `hashes`, given the segment offsets in `starts`."""
    [multiplier] = mix64(np.array([seed + 1], np.uint64) * GOLDEN_RATIO_64) | 1
    return np.minimum.reduceat(hashes * multiplier, starts)


class _SizePartition:
    """Items of similar size, sorted by MinHash value for each hash function."""

    def __init__(
        self,
        item_indices: np.ndarray,
        hashes: np.ndarray,
        sizes: np.ndarray,
        config: ContainmentSearch,
    ):
        self._window = int(sizes.max())
        seeds = range(config.hash_functions(int(sizes.min()), self._window))
        signatures = np.array(
            [_minima(hashes, counts_to_offsets(sizes)[:-1], seed) for seed in seeds]
        )
        self._items = item_indices.astype(np.int32)[np.argsort(signatures)]
        self._minima = np.sort(signatures)

    def candidates(
        self, hashes: np.ndarray, counts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """For each hash function, yield the (text index, item index) pairs whose MinHash matches in any window."""
        n_windows = -(-counts // self._window)
        text_indices = counts_to_segment_ids(n_windows)
        starts = counts_to_offsets(counts)[text_indices] + self._window * concat_ranges(
            0, n_windows
        )
        for seed, (item_minhashes, item_indices) in enumerate(
            zip(self._minima, self._items)
        ):
            window_minhashes = _minima(hashes, starts, seed)
            positions = np.searchsorted(item_minhashes, window_minhashes)
            hits = np.flatnonzero(
                item_minhashes.take(positions, mode="clip") == window_minhashes
            )
            n_items = (
                np.searchsorted(item_minhashes, window_minhashes[hits], side="right")
                - positions[hits]
            )
            yield np.column_stack(
                [
                    np.repeat(text_indices[hits], n_items),
                    item_indices[concat_ranges(positions[hits], n_items)],
                ]
            )


class ItemIndex:
    """Index of the shingle sets in one block of benchmark items, partitioned by size at powers of two."""

    def __init__(self, texts: Sequence[bytes], config: ContainmentSearch):
        self._search = config
        self._hashes, self._sizes = Words(texts, LOWER_CASE_UNPUNCTUATED).shingle_sets(
            config.shingle_words
        )
        self._bounds = counts_to_offsets(self._sizes)
        _, size_classes = np.frexp(self._sizes)
        self._partitions = []
        for size_class in np.unique(size_classes[self._sizes > 0]):
            item_indices = np.flatnonzero(size_classes == size_class)
            hashes = self._hashes[
                concat_ranges(self._bounds[item_indices], self._sizes[item_indices])
            ]
            self._partitions.append(
                _SizePartition(item_indices, hashes, self._sizes[item_indices], config)
            )

    def matches(self, texts: Sequence[bytes]) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, item index, shared shingle count, item shingle count) for each verified match."""
        hashes, counts = Words(texts, LOWER_CASE_UNPUNCTUATED).shingles(
            self._search.shingle_words
        )
        offsets = counts_to_offsets(counts)
        candidates: dict[int, set[int]] = {}
        for partition in self._partitions:
            for pairs in partition.candidates(hashes, counts):
                for text_idx, item_idx in pairs.tolist():
                    candidates.setdefault(text_idx, set()).add(item_idx)
        for text_idx, item_indices in candidates.items():
            text_hashes = np.sort(hashes[offsets[text_idx] : offsets[text_idx + 1]])
            for item_idx in item_indices:
                item_hashes = self._hashes[
                    self._bounds[item_idx] : self._bounds[item_idx + 1]
                ]
                n_shared = np.count_nonzero(
                    text_hashes.take(
                        np.searchsorted(text_hashes, item_hashes), mode="clip"
                    )
                    == item_hashes
                )
                if n_shared / len(item_hashes) >= self._search.min_containment:
                    yield text_idx, item_idx, n_shared, len(item_hashes)


def _iter_item_blocks(benchmark: DataFrame, index_bytes: int) -> Iterator[pa.Table]:
    """Yield deduplicated items in blocks whose index size exceeds `index_bytes` by at most one item."""
    items = benchmark.select(
        F.col("item_id").cast("long"), text_or_empty().cast("binary").alias("text")
    ).distinct()
    estimated_bytes = (
        _INDEX_BYTES_PER_BYTE * F.octet_length("text").cast("long")
        + _INDEX_BYTES_PER_ITEM
    )
    with_totals = running_totals(
        items.withColumn("cost", estimated_bytes), ["item_id", "text"], ["cost"]
    )
    blocks = stored(
        with_totals.select(
            "item_id",
            "text",
            F.expr(f"(cost_so_far - cost) div {index_bytes}").alias("block"),
        )
    )
    for block_number in range((blocks.agg(F.max("block")).first()[0] or 0) + 1):
        yield blocks.filter(F.col("block") == block_number).toArrow()


def _search_block(
    documents: DataFrame, items: pa.Table, config: ContainmentSearch
) -> DataFrame:
    index = ItemIndex(items["text"].to_pylist(), config)
    broadcast_index = documents.sparkSession.sparkContext.broadcast(
        (index, items["item_id"].combine_chunks())
    )

    def search_slice(batch: pa.RecordBatch) -> Columns:
        index, item_ids = broadcast_index.value
        text_indices, item_indices, n_shared, item_sizes = (
            np.array([*index.matches(batch["text"].to_pylist())], np.int64)
            .reshape(-1, 4)
            .T
        )
        return {
            "doc_id": batch["doc_id"].take(text_indices),
            "text_key": batch["text_key"].take(text_indices),
            "item_id": item_ids.take(item_indices),
            "shared_shingles": n_shared,
            "item_shingles": item_sizes,
        }

    try:
        return stored(map_slices(documents, search_slice, _MATCH_SCHEMA))
    finally:
        broadcast_index.destroy()


def find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, config: ContainmentSearch | None = None
) -> DataFrame:
    """Return one row per match between a document row and a benchmark item (`item_id`, `text`) it contains.

    Output columns are `doc_id`, `text_key`, `item_id`, `shared_shingles`, `item_shingles` and their ratio,
    `containment`. Null or empty text never matches, nor do items shorter than one shingle, which are too short
    to indicate contamination. Items are deduplicated; duplicate documents are each reported. Null ids pass
    through, extra columns are ignored, and the result is empty if either input is empty.
    """
    config = config or ContainmentSearch()
    block_matches = [
        _search_block(documents, items, config)
        for items in _iter_item_blocks(benchmark, config.index_bytes)
    ]
    return reduce(DataFrame.union, block_matches).withColumn(
        "containment", F.col("shared_shingles") / F.col("item_shingles")
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, config: ContainmentSearch | None = None
) -> DataFrame:
    """Drop the documents flagged by `find_benchmark_matches`, preserving all columns."""
    return exclude_documents(
        documents, find_benchmark_matches(documents, benchmark, config)
    )
