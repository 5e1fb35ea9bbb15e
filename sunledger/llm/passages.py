"""Shared helpers for the two substring deduplication algorithms.

A window is a fixed number of consecutive words in one document. It is a duplicate if the same words also occur
earlier, either in a document with a smaller id or earlier in the same document. A passage is a run of candidate
duplicate windows, stored together with its text. Each algorithm identifies which candidates are first
occurrences (originals); every word covered by any other candidate window is then removed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.llm.arrays import range_coverage_mask, find_runs, segment_sums
from sunledger.llm.corpus import Block, Corpus
from sunledger.llm.documents import DOCUMENT_KEY, Columns
from sunledger.llm.scratch import required_partitions, stored
from sunledger.llm.words import Words

GROUP_BYTES = 16 * 2**20

# `start` is a word offset from the beginning of the block.
WINDOW_RUN_SCHEMA = "block long, start long, n_windows long"
PASSAGE_SCHEMA = (
    f"{WINDOW_RUN_SCHEMA}, doc_id long, text_key long, copies long, text binary"
)

_POSITION_COLUMNS = (*DOCUMENT_KEY, "block", "start")

# Task memory overhead per passage, excluding its text.
_PASSAGE_BYTES = 128


def build_passages(
    block: Block,
    words: Words,
    window_size: int,
    hashes: np.ndarray,
    run_starts: np.ndarray,
    counts: np.ndarray,
) -> dict:
    """Build the `PASSAGE_SCHEMA` columns for runs of windows, given the hashes of all windows in the block.

    Among identical passages only the first stores the text, which keeps the output small for highly
    repetitive input such as a single repeated word.
    """
    starts = words.window_starts(window_size)[run_starts]
    cumsum = np.cumsum(np.insert(hashes, 0, 0))
    _, first_idx, n_copies = np.unique(
        cumsum[run_starts + counts] - cumsum[run_starts],
        return_index=True,
        return_counts=True,
    )
    texts = np.full(len(starts), None)
    copies = np.zeros(len(starts), np.int64)
    texts[first_idx] = np.array(
        words.phrases(starts[first_idx], counts[first_idx] + window_size - 1), object
    )
    copies[first_idx] = n_copies
    doc_idx = words.text_of(starts)
    return {
        "block": np.full(len(starts), block.number),
        "start": starts,
        "n_windows": counts,
        "doc_id": block.rows["doc_id"].take(doc_idx),
        "text_key": block.rows["text_key"].take(doc_idx),
        "copies": copies,
        "text": texts,
    }


def deduplicate_passages(passages: DataFrame, *extra_keys: str) -> DataFrame:
    """Keep the earliest passage in each group of duplicates and sum the group's `copies`."""
    first_position = F.min(
        F.struct(F.isnull("doc_id").alias("no_id"), *_POSITION_COLUMNS)
    ).alias("first")
    # Group by the hash first so the sort-based aggregate rarely has to compare full texts.
    grouped = passages.filter(F.isnotnull("text")).groupBy(
        F.xxhash64("text"), "text", "n_windows", *extra_keys
    )
    return grouped.agg(first_position, F.sum("copies").alias("copies")).select(
        *(f"first.{name}" for name in _POSITION_COLUMNS),
        "n_windows",
        "copies",
        "text",
        *extra_keys,
    )


def estimate_memory_bytes() -> Column:
    """Return an aggregate expression that estimates the task memory used by the passages."""
    return F.sum(F.octet_length("text") + _PASSAGE_BYTES)


def assign_hash_groups(
    passages: DataFrame, key_col: str, group_bytes: int
) -> DataFrame:
    """Add a `group` column that buckets rows by `key_col`, targeting half of `group_bytes` per group."""
    n_groups = required_partitions(
        passages.agg(estimate_memory_bytes()).first()[0], max(group_bytes // 2, 1)
    )
    return passages.withColumn("group", F.pmod(key_col, F.lit(n_groups)))


def sort_by_position(passages: pa.Table) -> pa.Table:
    return passages.sort_by([(name, "ascending") for name in _POSITION_COLUMNS])


def _remove_block_spans(
    block: Block, window_runs: pa.Table, window_size: int
) -> Columns:
    words = Words(block.texts)
    starts = window_runs["start"].to_numpy()
    counts = window_runs["n_windows"].to_numpy()
    is_original = window_runs["original"].to_numpy().astype(bool)
    is_duplicate = range_coverage_mask(
        starts, counts, len(words)
    ) & ~range_coverage_mask(starts[is_original], counts[is_original], len(words))
    is_removed = range_coverage_mask(
        np.flatnonzero(is_duplicate), window_size, len(words)
    )
    span_starts, lengths = find_runs(
        is_removed,
        range_coverage_mask(words.bounds[:-1][words.counts > 0], 1, len(words)),
    )

    spans: list[list[dict]] = [[] for _ in words.counts]
    kept_parts: list[list[bytes]] = [[] for _ in words.counts]
    cursors = words.text_starts[:-1].copy()
    text_ends = words.text_starts[1:] - 1
    for doc_idx, span_start, end in zip(
        words.text_of(span_starts), span_starts, span_starts + lengths
    ):
        spans[doc_idx].append(
            {"start": span_start - words.bounds[doc_idx], "n_words": end - span_start}
        )
        kept_parts[doc_idx].append(
            words.data[cursors[doc_idx] : words.starts[span_start]]
        )
        cursors[doc_idx] = (
            words.starts[end] if end < words.bounds[doc_idx + 1] else text_ends[doc_idx]
        )
    return {
        "doc_id": block.rows["doc_id"],
        "n_words": words.counts,
        "n_removed": segment_sums(is_removed, words.counts),
        "spans": spans,
        "text": [
            b"".join([*parts, words.data[start:end]])
            for parts, start, end in zip(kept_parts, cursors, text_ends)
        ],
    }


def remove_duplicate_spans(
    corpus: Corpus, passages: DataFrame, originals: DataFrame, window_size: int
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_removed`, the removed word `spans` and the remaining `text` per document.

    Whitespace following a span is removed with it; all other whitespace is preserved.
    """
    candidates = passages.select(
        "block", "start", "n_windows", F.lit(False).alias("original")
    )
    window_runs = stored(
        candidates.union(originals.withColumn("original", F.lit(True)))
    )
    schema = "doc_id long, n_words long, n_removed long, spans array<struct<start: long, n_words: long>>, text binary"
    deduplicated = corpus.map_with(
        window_runs,
        lambda block, runs: _remove_block_spans(block, runs, window_size),
        schema,
    )
    return deduplicated.withColumn("text", F.col("text").cast("string"))
