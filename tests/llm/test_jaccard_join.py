import random
from collections import Counter

import numpy as np
import pytest

from sunledger.llm.jaccard_join import JaccardJoin
from sunledger.llm.point_sets import Linkage, Points
from tests.llm.corpora import (
    collect_multiset,
    apply_random_edits,
    sort_by_id,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    table,
    words_of,
)
from tests.llm.graphs import find_similar_pairs, find_connected_components


def shingles(text, width=4):
    words = words_of(lower_ascii(text))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


@pytest.fixture(scope="module")
def rows():
    """Return a near-duplicate cluster, a long chain of overlapping texts, and pairs at and just under 85% similarity."""
    cluster_text = generate_text("crowd", 120)
    chain_words = generate_text("story", 900).split()
    boundary_words = generate_text("edge", 23).split()
    texts = [apply_random_edits(cluster_text, seed, seed % 4) for seed in range(70)]
    texts += [
        " ".join(chain_words[start : start + 70])
        for start in range(0, 800, 4)
        if start != 400
    ]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:20]),
        " ".join(boundary_words[4:]),
        "two words",
        "Two  words",
        "two words more",
    ]
    return sort_by_id([*enumerate(texts), *make_edge_case_rows()])


@pytest.mark.parametrize("seed", range(4))
def test_recursive_voronoi_partitioning_finds_each_edge_exactly_once(seed):
    rng = random.Random(seed)
    starts = [rng.randrange(150 * (seed + 1)) for _ in range(300)]
    hash_sets = [set(rng.sample(range(start, start + 60), 57)) for start in starts]
    hashes = np.array(
        [value for hash_set in hash_sets for value in sorted(hash_set)], np.uint64
    )
    points = Points(np.arange(300), hashes, np.full(300, 57), np.zeros(300, np.int64))

    def find_edges(spanning):
        return [
            tuple(sorted((src, dst)))
            for src, neighbours in Linkage(85, spanning).links(points)
            for dst in neighbours
        ]

    expected = find_similar_pairs(hash_sets, 85)
    assert sorted(find_edges(spanning=False)) == sorted(expected)
    assert find_connected_components(
        range(300), find_edges(spanning=True)
    ) == find_connected_components(range(300), expected)


def test_pivots_separate_distant_points_even_in_a_small_region(monkeypatch):
    hashes = np.array(
        [value for start in (0, 1, 30, 31) for value in range(start, start + 60)],
        np.uint64,
    )
    points = Points(np.arange(4), hashes, np.full(4, 60), np.zeros(4, np.int64))
    compared_ids = []
    original_compare = Linkage._compare

    def compare_spy(linkage, region):
        compared_ids.append(set(region.ids))
        return original_compare(linkage, region)

    monkeypatch.setattr(Linkage, "_compare", compare_spy)
    assert [
        (src, dst)
        for src, neighbours in Linkage(85, False).links(points)
        for dst in neighbours
    ] == [(0, 1), (2, 3)]
    assert all(ids <= {0, 1} or ids <= {2, 3} for ids in compared_ids)


@pytest.mark.parametrize(
    "region_bytes", [2**24, 40_000], ids=["in one task", "split over tasks"]
)
def test_clusters_match_brute_force(spark, rows, many_buckets, region_bytes):
    shingle_sets = [shingles(text) for _, text in rows]
    roots = find_connected_components(
        range(len(rows)), find_similar_pairs(shingle_sets, 85)
    )
    component_sizes = Counter(roots.values())
    expected = Counter(
        (
            rows[n][0],
            len(shingle_sets[n]),
            rows[roots[n]][0],
            component_sizes[roots[n]],
            roots[n] == n,
        )
        for n in roots
    )
    clusters_df = JaccardJoin(4, 85, region_bytes).classes(table(spark, rows))
    assert (
        collect_multiset(
            clusters_df,
            "doc_id",
            "n_shingles",
            "component_id",
            "component_size",
            "is_first",
        )
        == expected
    )


def test_each_similar_pair_of_distinct_sets_is_returned_once(spark, rows):
    regular_rows = [row for row in rows if row[0] in range(9000)]
    edges_df, members_df = JaccardJoin(4, 85, region_bytes=40_000).pairs(
        table(spark, regular_rows)
    )
    point_by_doc_id = dict(members_df.collect())
    expected = {
        frozenset([point_by_doc_id[a], point_by_doc_id[b]])
        for a, b in find_similar_pairs([shingles(text) for _, text in regular_rows], 85)
    }
    assert Counter(map(frozenset, edges_df.collect())) == Counter(
        pair for pair in expected if len(pair) == 2
    )


def test_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 200)
    expected_rows = [
        (1, text),
        (1, generate_text(2, 50)),
        (5, None),
        (5, None),
        (6, " "),
        (None, generate_text(3, 50)),
    ]
    documents_df = table(
        spark,
        [*expected_rows, (1, text), (2, apply_random_edits(text, 0, 1)), (None, text)],
    )
    assert collect_multiset(
        JaccardJoin().keep_first(documents_df), "*"
    ) == collect_multiset(table(spark, expected_rows), "*")


def test_empty_input_returns_no_clusters(spark):
    assert JaccardJoin().classes(table(spark, [])).collect() == []
