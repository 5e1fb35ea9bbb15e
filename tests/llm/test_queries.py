"""Test the built-in queries on the sample documents against pure-Python reference implementations."""

import hashlib
import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from sunledger.llm import cli, queries
from tests.llm.graphs import find_similar_pairs, find_connected_components
from tests.llm.test_cascade import compute_text_metrics
from tests.llm.test_jaccard_join import shingles
from tests.llm.test_language_models import tokenize_text
from tests.llm.test_repeated_passages import remove_repeats_brute_force


@pytest.fixture(scope="module")
def rows(small_dir):
    return sorted(
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    )


def checksum(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


def test_wavelet_shards(spark, small_dir, rows, encode):
    expected, start = [], 0
    for doc_id, text in rows:
        token_ids = [*encode(text), 0]
        expected.append((doc_id, start, len(token_ids), checksum(token_ids)))
        start += len(token_ids)
    assert sorted(queries.wavelet_shards(spark, small_dir).collect()) == expected


def test_jaccard_classes(spark, small_dir, rows):
    shingle_sets = [shingles(text) for _, text in rows]
    roots = find_connected_components(
        range(len(rows)), find_similar_pairs(shingle_sets, 85)
    )
    actual = sorted(
        row[:3] for row in queries.jaccard_classes(spark, small_dir).collect()
    )
    assert actual == [
        (rows[n][0], len(shingle_sets[n]), rows[roots[n]][0]) for n in range(len(rows))
    ]


def test_sequence_packing(spark, small_dir, rows, encode):
    token_ids_by_doc = {doc_id: [*encode(text), 2] for doc_id, text in rows}
    sequence_lengths = Counter()
    for chunk in queries.sequence_packing(spark, small_dir).orderBy("offset").collect():
        assert chunk.ids_crc32 == checksum(
            token_ids_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
        assert chunk.offset == sequence_lengths[chunk.sequence_id] and (
            chunk.piece == 0 or chunk.length == 1024
        )
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) == 1024
    assert (
        sequence_lengths.total()
        == sum(map(len, token_ids_by_doc.values()))
        > 0.98 * 1024 * len(sequence_lengths)
    )


@pytest.mark.parametrize(
    "query, width", [(queries.suffix_tree_dedup, 20), (queries.sparse_suffix_dedup, 50)]
)
def test_passage_dedup(spark, small_dir, rows, query, width):
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(remaining_words),
            hashlib.sha256(" ".join(remaining_words).encode()).hexdigest(),
        )
        for doc_id, n_words, *remaining_words in remove_repeats_brute_force(rows, width)
    ]
    assert sorted(row[:4] for row in query(spark, small_dir).collect()) == expected


def test_bloom_lm_scores(spark, small_dir, rows):
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id, _ in rows
    }
    counts = Counter(
        token
        for doc_id, text in rows
        if not is_held_out[doc_id]
        for token in tokenize_text(text)
    )
    total_tokens = counts.total()
    scored_rows = sorted(queries.bloom_lm_scores(spark, small_dir).collect())
    for row, (doc_id, text) in zip(scored_rows, rows, strict=True):
        token_counts = [counts[token] for token in tokenize_text(text)]
        base_score = sum(
            math.log10((count + 0.1) / (total_tokens + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        assert row[:6] == (
            doc_id,
            is_held_out[doc_id],
            len(token_counts),
            sum(map(bool, token_counts)),
            total_tokens,
            pytest.approx(base_score),
        )
        assert row.score < 0
    assert sum(row.score - row.base_score for row in scored_rows if row.held_out) > 0


def test_quality_cascade_cli(spark, small_dir, rows, tmp_path):
    cli.main(
        ["quality_cascade", "--input", small_dir, "--save", str(tmp_path / "out")],
        spark,
    )
    results = sorted(spark.read.parquet(str(tmp_path / "out")).collect())
    assert [row[:6] for row in results] == [
        (doc_id, *compute_text_metrics(text)) for doc_id, text in rows
    ]
    for row in results:
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
