import math
import random
from collections import Counter

import numpy as np
import pytest

from sunledger.errors import ConfigurationError
from sunledger.llm.bin_completion import (
    best_fit_decreasing,
    pack_bins,
    waste_lower_bound,
)
from sunledger.llm.packing import tokenize_and_chunk, pack, assemble_sequences
from sunledger.sources.literals import create_local_dataframe
from tests.llm.corpora import make_edge_case_rows, generate_text, table


def counts_of(sizes, capacity):
    return np.bincount(sizes, minlength=capacity + 1).tolist()


def compute_optimal_bin_count(sizes, capacity):
    """Return the minimum bin count by dynamic programming, tracking the best (bin count, last bin load) per subset."""
    best = [(1, 0)]
    for subset in range(1, 2 ** len(sizes)):
        prev_states = [
            (*best[subset ^ 1 << item], size)
            for item, size in enumerate(sizes)
            if subset >> item & 1
        ]
        next_states = [
            (n_bins, load + size) if load + size <= capacity else (n_bins + 1, size)
            for n_bins, load, size in prev_states
        ]
        best.append(min(next_states))
    return best[-1][0]


def test_bin_completion_is_optimal_and_can_outperform_best_fit():
    rng, n_improved = random.Random(1), 0
    for _ in range(300):
        capacity = rng.randint(12, 60)
        sizes = [
            rng.randint(capacity // rng.choice([4, 12]), capacity * 4 // 7)
            for _ in range(9)
        ]
        counts = counts_of(sizes, capacity)
        optimum = compute_optimal_bin_count(sizes, capacity)
        bins = pack_bins(counts, capacity, steps=10**6)
        assert sorted(size for items in bins for size in items) == sorted(sizes)
        assert max(map(sum, bins)) <= capacity
        assert len(bins) == optimum
        assert waste_lower_bound(counts, capacity) <= optimum * capacity - sum(sizes)
        n_improved += len(bins) < len(best_fit_decreasing(counts, capacity))
    assert n_improved >= 5


def test_zero_step_budget_falls_back_to_best_fit():
    counts = counts_of([4, 4, 3, 3, 3, 3], 10)
    assert (
        pack_bins(counts, 10, steps=0)
        == best_fit_decreasing(counts, 10)
        == [(4, 4), (3, 3, 3), (3,)]
    )
    assert pack_bins(counts, 10, steps=100) == [(4, 3, 3), (4, 3, 3)]


def test_sequences_contain_every_token_once_with_low_waste(spark, encode):
    rows = [
        (doc_id, generate_text(doc_id, 1 + doc_id % 17)) for doc_id in range(300)
    ] + make_edge_case_rows(3000)
    packed_df = pack(
        tokenize_and_chunk(table(spark, rows), 64, end_id=2), 64, block_pieces=110
    )
    chunks = packed_df.collect()

    expected = Counter()
    for doc_id, text in rows:
        token_ids = np.array([*encode(text), 2], "<u4")
        boundaries = [0, *range(len(token_ids) % 64 or 64, len(token_ids) + 1, 64)]
        expected.update(
            (doc_id, n, start, end - start, token_ids[start:end].tobytes())
            for n, (start, end) in enumerate(zip(boundaries, boundaries[1:]))
        )
    assert (
        Counter(
            (row.doc_id, row.piece, row.start, row.length, bytes(row.ids))
            for row in chunks
        )
        == expected
    )

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    total_tokens = sum(row.length for row in chunks)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in chunks
    )
    assert sum(map(len, sequences.values())) == 4 * total_tokens
    assert max(map(len, sequences.values())) <= 4 * 64
    min_waste = waste_lower_bound(counts_of([row.length for row in chunks], 64), 64)
    assert len(sequences) <= math.ceil((total_tokens + min_waste) / 64) + 3


def test_empty_input_returns_no_rows(spark):
    assert pack(tokenize_and_chunk(table(spark, []), 64, end_id=2), 64).collect() == []


def test_rejects_chunks_with_invalid_length(spark):
    with pytest.raises(ConfigurationError, match="3 pieces"):
        pack(
            create_local_dataframe(spark, [(0,), (5,), (11,), (None,)], "length long"),
            10,
        )
