"""Substring deduplication with a word-level suffix tree, partitioned into subtrees.

Suffixes are grouped by their first word. If a group would not fit in memory, its prefix is extended until it
does (Mansour et al., 2011). Each task builds the subtrees for its prefixes; internal nodes at a depth of at
least `min_words` correspond to repeated substrings.

Two properties keep the tree small. First, a maximal repeat can start only where its first `min_words` words
are repeated and left-diverse (not always preceded by the same word). A global aggregation of window hashes
finds those positions, and only their suffixes are inserted. Second, a suffix can be truncated where the next
one starts, because all occurrences of those words are split at the same point. Each repeated window therefore
lies on exactly one path, together with all its other occurrences.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.llm.arrays import concat_ranges, find_runs
from sunledger.llm.census import Census, Entries, expand_replies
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
    estimate_memory_bytes,
    build_passages,
)
from sunledger.llm.scratch import Scratch, stored
from sunledger.llm.words import Words
from sunledger.operators.lookups import LookupTable

# Bit layout of a window's state: two low flag bits, then 30 bits of the preceding word's hash.
_REPEATED, _LEFT_DIVERSE, _FLAG_BITS = 1, 2, 2


@dataclass
class Node:
    """A node `depth` words below the root, with the earliest suffix under each of its children."""

    depth: int
    earliest: list[int] = field(default_factory=list)
    occurrences: int = 0

    def adopt(self, child: "Node") -> None:
        self.earliest.append(min(child.earliest))
        self.occurrences += child.occurrences


def _count_common_prefix_words(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    differing_bits = (
        int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])
    ).bit_length()
    return left.count(b" ", 0, size - (differing_bits + 7) // 8)


def internal_nodes(suffixes: Sequence[bytes], copies: Sequence[int]) -> Iterator[Node]:
    """Build the tree of distinct suffixes from left to right, yielding each internal node once it is complete.

    Suffixes are words joined by single spaces and must be ordered earliest first. A suffix with multiple
    copies is itself an internal node, since each copy ends in its own leaf.
    """
    terminated = [suffix + b" " for suffix in suffixes]
    order = sorted(range(len(terminated)), key=terminated.__getitem__)
    rightmost_path = [Node(0)]
    for leaf, next_leaf in zip_longest(order, order[1:]):
        child = Node(terminated[leaf].count(b" "), [leaf], copies[leaf])
        if child.occurrences > 1:
            yield child
        branch_depth = (
            0
            if next_leaf is None
            else _count_common_prefix_words(terminated[leaf], terminated[next_leaf])
        )
        while rightmost_path[-1].depth > branch_depth:
            rightmost_path[-1].adopt(child)
            yield (child := rightmost_path.pop())
        if rightmost_path[-1].depth < branch_depth:
            rightmost_path.append(Node(branch_depth))
        rightmost_path[-1].adopt(child)


def _merge_occurrences(
    keys: np.ndarray, sightings: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge window states by key. Return the unique keys, their merged states and the inverse indices."""
    unique_keys, inverse, counts = np.unique(
        keys, return_inverse=True, return_counts=True
    )
    merged = np.empty(len(unique_keys), np.uint32)
    merged[inverse] = sightings
    is_left_diverse = (sightings >> _FLAG_BITS != merged[inverse] >> _FLAG_BITS) | (
        sightings & _LEFT_DIVERSE > 0
    )
    merged[inverse[is_left_diverse]] |= _LEFT_DIVERSE
    merged[counts > 1] |= _REPEATED
    return unique_keys, merged, inverse


def _compute_window_flags(keys: np.ndarray, sightings: np.ndarray) -> np.ndarray:
    """Return each input key's merged flags. Hash collisions only add suffixes, consistently across occurrences."""
    _, merged, inverse = _merge_occurrences(keys, sightings)
    return (merged & (_REPEATED | _LEFT_DIVERSE)).astype(np.uint8)[inverse]


@dataclass(frozen=True)
class SuffixTreeDedup:
    """Finds every repeated substring of at least `min_words` words. Words are compared without normalization.

    Every row is treated as a document. Null ids sort last, rows with the same id are ordered by text hash, and
    ties between identical rows are broken arbitrarily. A null text has no words. Extra columns are ignored,
    and empty input yields no rows.
    """

    min_words: int = 20
    group_bytes: int = GROUP_BYTES

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Remove every window of `min_words` words that also occurs earlier; see `remove_duplicate_spans`."""
        corpus = Corpus(documents)
        with Scratch(corpus.spark) as scratch:
            suffixes = self._suffixes(corpus, scratch)
            originals = map_groups(
                self._partition(suffixes, scratch),
                ["group"],
                self._originals,
                WINDOW_RUN_SCHEMA,
            )
            return remove_duplicate_spans(corpus, suffixes, originals, self.min_words)

    def repeats(self, documents: DataFrame) -> DataFrame:
        """Return the maximal repeats as `text`, `n_words` and `occurrences`.

        A repeat that contains the start of another is split into parts that overlap by `min_words` - 1 words.
        """
        with Scratch(documents.sparkSession) as scratch:
            groups = self._partition(
                self._suffixes(Corpus(documents, scratch.store), scratch), scratch
            )
            repeats = map_groups(
                groups,
                ["group"],
                self._repeats,
                "text binary, n_words long, occurrences long",
            )
            return stored(repeats.withColumn("text", F.col("text").cast("string")))

    def _suffixes(self, corpus: Corpus, scratch: Scratch) -> DataFrame:
        def compute_window_states(block: Block) -> Entries:
            words = Words(block.texts)
            hashes, counts = words.shingles(self.min_words)
            prev_hash = np.where(
                concat_ranges(0, counts) > 0,
                words.hashes[words.window_starts(self.min_words) - 1],
                0,
            )
            return _merge_occurrences(
                hashes, prev_hash.astype(np.uint32) << _FLAG_BITS
            )[:2]

        def select_suffixes(block: Block, block_flags: pa.Table) -> Columns:
            words = Words(block.texts)
            hashes, counts = words.shingles(self.min_words)
            flags = expand_replies(block_flags, hashes, np.uint8)
            is_start = (flags & _LEFT_DIVERSE > 0) | (concat_ranges(0, counts) == 0)
            return build_passages(
                block,
                words,
                self.min_words,
                hashes,
                *find_runs(flags & _REPEATED > 0, is_start),
            )

        census = Census.sized_for(corpus.n_bytes)
        # Materialize the compact flags to release the larger shuffle files of their input before shuffling texts.
        window_flags = scratch.store(
            census.answer(
                census.ask(corpus, compute_window_states), _compute_window_flags
            )
        )
        return scratch.store(
            corpus.map_with(window_flags, select_suffixes, PASSAGE_SCHEMA)
        )

    def _partition(self, suffixes: DataFrame, scratch: Scratch) -> DataFrame:
        """Partition distinct suffixes by the shortest prefix (1, 2, 4, ... words) whose subtree fits in a task."""
        pending = scratch.store(deduplicate_passages(suffixes))
        assigned = []
        prefix_len = 0
        while prefix_len < self.min_words:
            prefix_len = min(2 * prefix_len or 1, self.min_words)
            prefix_text = F.substring_index(
                F.col("text").cast("string"), " ", prefix_len
            )
            pending = pending.withColumn("prefix", F.xxhash64(prefix_text))
            subtrees = pending.groupBy("prefix").agg(
                estimate_memory_bytes().alias("size"), F.count("*").alias("leaves")
            )
            oversized = LookupTable(
                subtrees.filter(f"size > {self.group_bytes} AND leaves > 1").select(
                    "prefix"
                ),
                ["prefix"],
            )
            if oversized.is_empty:
                break
            assigned.append(oversized.join_to(pending, "left_anti"))
            pending = scratch.store(oversized.join_to(pending, "left_semi"))
        else:
            pending = scratch.store(
                self._single_windows(pending).withColumn("prefix", F.xxhash64("text"))
            )
        return assign_hash_groups(
            reduce(DataFrame.unionByName, assigned, pending), "prefix", self.group_bytes
        )

    def _single_windows(self, suffixes: DataFrame) -> DataFrame:
        """Explode suffixes into one per window, since a longer prefix would split a deep node across groups."""
        tokenized = suffixes.withColumn(
            "text", F.split(F.col("text").cast("string"), " ")
        )
        windows = tokenized.select(
            "*",
            F.explode(F.sequence(F.lit(0), F.size("text") - self.min_words)).alias(
                "skipped"
            ),
        )
        text = F.array_join(
            F.slice("text", F.col("skipped") + 1, self.min_words), " "
        ).cast("binary")
        window_cols = {
            "text": text,
            "start": F.col("start") + F.col("skipped"),
            "n_windows": F.lit(1).cast("long"),
        }
        return deduplicate_passages(windows.withColumns(window_cols))

    def _deep_nodes(self, suffixes: pa.Table) -> Iterator[Node]:
        nodes = internal_nodes(
            suffixes["text"].to_pylist(), suffixes["copies"].to_pylist()
        )
        return (node for node in nodes if node.depth >= self.min_words)

    def _originals(self, group: pa.Table) -> Columns:
        """Return each suffix's original windows, skipping those within a prefix shared with an earlier suffix."""
        suffixes = sort_by_position(group)
        n_duplicate_windows = np.zeros(len(suffixes), np.int64)
        for node in self._deep_nodes(suffixes):
            n_duplicate_windows[sorted(node.earliest)[1:]] = (
                node.depth - self.min_words + 1
            )
        return {
            "block": suffixes["block"],
            "start": suffixes["start"].to_numpy() + n_duplicate_windows,
            "n_windows": suffixes["n_windows"].to_numpy() - n_duplicate_windows,
        }

    def _repeats(self, suffixes: pa.Table) -> Columns:
        nodes = list(self._deep_nodes(suffixes))
        texts = suffixes["text"].to_pylist()
        return {
            "text": [
                b" ".join(texts[node.earliest[0]].split(b" ")[: node.depth])
                for node in nodes
            ],
            "n_words": [node.depth for node in nodes],
            "occurrences": [node.occurrences for node in nodes],
        }
