import random
from collections import Counter

import pytest

from sunledger.llm import scratch
from sunledger.llm.sparse_suffixes import SparseSuffixDedup
from sunledger.llm.suffix_trees import SuffixTreeDedup, internal_nodes
from tests.llm.corpora import (
    apply_random_edits,
    sort_by_id,
    make_edge_case_rows,
    generate_text,
    table,
    words_of,
)
from tests.test_lost_work import simulate_executor_loss

METHODS = [SuffixTreeDedup(min_words=4), SparseSuffixDedup(min_words=4, seed_words=2)]


def remove_repeats_brute_force(rows, window_size):
    """Remove repeated word windows and return a Counter of (doc_id, original word count, *remaining words)."""
    seen, results = set(), Counter()
    for doc_id, text in sort_by_id(rows):
        words, removed = words_of(text), set()
        for start in range(len(words) - window_size + 1):
            if (window := tuple(words[start : start + window_size])) in seen:
                removed.update(range(start, start + window_size))
            seen.add(window)
        results[
            doc_id,
            len(words),
            *(word for index, word in enumerate(words) if index not in removed),
        ] += 1
    return results


@pytest.fixture(scope="module")
def rows():
    """Near-duplicates, overlapping excerpts of varying length, and repetitive texts with a two-word vocabulary."""
    rng = random.Random(0)
    source = generate_text("source", 300)
    texts = [apply_random_edits(source, i, i % 5) for i in range(15)]
    for length in range(5, 90, 2):
        excerpt = " ".join(source.split()[rng.randrange(200) :][:length])
        texts.append(
            f"{generate_text(length, length % 7)} {excerpt}\n{generate_text(-length, 3)}"
        )
    texts += [" ".join(rng.choices("ab", [9, 1], k=150)) for _ in range(15)]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows()]


@pytest.mark.parametrize(
    "method",
    [
        SuffixTreeDedup(),
        SuffixTreeDedup(min_words=7, group_bytes=1500),
        SparseSuffixDedup(),
        SparseSuffixDedup(min_words=12, seed_words=3, crowd=25, group_bytes=20_000),
    ],
    ids=[
        "trees",
        "trees with long prefixes",
        "sparse arrays",
        "sparse arrays with crowded seeds",
    ],
)
def test_deduplication_matches_brute_force(spark, rows, many_buckets, method):
    deduped_rows = method.deduplicate(table(spark, rows)).collect()
    actual = Counter(
        (row.doc_id, row.n_words, *words_of(row.text)) for row in deduped_rows
    )
    assert actual == remove_repeats_brute_force(rows, method.min_words)
    for row in deduped_rows:
        assert (
            row.n_removed
            == sum(span.n_words for span in row.spans)
            == row.n_words - len(words_of(row.text))
        )


def test_deduplication_survives_executor_loss_after_each_pass(spark, rows, monkeypatch):
    write_and_read = scratch._write_and_read

    def write_then_lose_executors(*args):
        result = write_and_read(*args)
        simulate_executor_loss(spark)
        return result

    monkeypatch.setattr(scratch, "_write_and_read", write_then_lose_executors)
    deduped_df = SuffixTreeDedup().deduplicate(table(spark, rows).repartition(5))
    for _ in range(2):
        actual = Counter(
            (row.doc_id, row.n_words, *words_of(row.text))
            for row in deduped_df.collect()
        )
        assert actual == remove_repeats_brute_force(rows, 20)
        simulate_executor_loss(spark)


@pytest.mark.parametrize("method", METHODS)
def test_preserves_whitespace_in_remaining_text(spark, method):
    rows = [
        (1, "a b c d"),
        (2, " x\n\na b\tc d  y\nz a b c d\n"),
        (3, "A b c d"),
        (4, None),
    ]
    assert sorted(method.deduplicate(table(spark, rows, partitions=4)).collect()) == [
        (1, 4, 0, [], "a b c d"),
        (2, 11, 8, [(1, 4), (7, 4)], " x\n\ny\nz "),
        (3, 4, 0, [], "A b c d"),
        (4, 0, 0, [], ""),
    ]


@pytest.mark.parametrize("method", METHODS)
def test_empty_input_returns_no_rows(spark, method):
    assert method.deduplicate(table(spark, [])).collect() == []


def test_internal_nodes_branch_at_word_boundaries():
    nodes = internal_nodes([b"a b cd", b"a b c", b"a b c e", b"a x"], [1, 1, 2, 1])
    assert [
        (node.depth, sorted(node.earliest), node.occurrences) for node in nodes
    ] == [
        (4, [2], 2),
        (3, [1, 2], 3),
        (2, [0, 1], 4),
        (1, [0, 3], 5),
    ]


def test_finds_maximal_repeats_of_at_least_min_words(spark):
    rows = enumerate(
        ["p a b c d e f q", "r a b c d e f s", "a b c d t", "u v w x y", "u v w z"]
    )
    repeats_df = SuffixTreeDedup(min_words=4).repeats(table(spark, rows))
    assert sorted(repeats_df.collect()) == [("a b c d", 4, 3), ("a b c d e f", 6, 2)]
