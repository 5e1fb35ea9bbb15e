import re
import string
from collections import Counter

import pytest

from sunledger.llm.decontamination import (
    ContainmentSearch,
    decontaminate,
    find_benchmark_matches,
)
from sunledger.sources.literals import create_local_dataframe
from tests.llm.corpora import (
    collect_multiset,
    apply_random_edits,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    table,
    words_of,
)

BENCHMARK_ITEMS = [
    (item_id, generate_text(f"item {item_id}", 5 + 4 * item_id))
    for item_id in range(30)
]
EDGE_CASE_ITEMS = [
    BENCHMARK_ITEMS[3],
    (None, generate_text("twin", 20)),
    (40, None),
    (41, ""),
    (42, "one"),
]


def make_benchmark_df(spark, items):
    return create_local_dataframe(
        spark, [(*item, 0) for item in items], "item_id long, text string, doc_id long"
    )


def shingles(text):
    words = words_of(
        re.sub(f"[{re.escape(string.punctuation)}]", " ", lower_ascii(text))
    )
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


@pytest.fixture(scope="module")
def rows():
    texts = []
    for item_id, item_text in BENCHMARK_ITEMS:
        split_index = item_text.index(" ", len(item_text) // 3)
        texts += [
            f"{generate_text(item_id, 100 * item_id)} {item_text}\n{generate_text(-item_id, 30)}",
            f"{generate_text(item_id, 50)} {apply_random_edits(item_text, item_id, 1 + item_id % 4)}",
            f"{item_text[:split_index]} {generate_text(item_id, 300)} {item_text[split_index:]}",
            item_text.replace(" ", ", ").replace("a", "A"),
        ]
    return [*enumerate(texts), *make_edge_case_rows()]


@pytest.mark.parametrize(
    "search",
    [ContainmentSearch(), ContainmentSearch(min_containment=0.5, index_bytes=60_000)],
)
def test_containment_search_matches_brute_force(spark, rows, search):
    shingles_by_item = {
        item: shingles(item[1]) for item in BENCHMARK_ITEMS + EDGE_CASE_ITEMS
    }
    expected = Counter(
        (doc_id, item_id, len(item_shingles & doc_shingles), len(item_shingles))
        for doc_id, doc_shingles in ((doc_id, shingles(text)) for doc_id, text in rows)
        for (item_id, _), item_shingles in shingles_by_item.items()
        if item_shingles
        and len(item_shingles & doc_shingles) / len(item_shingles)
        >= search.min_containment
    )
    matches_df = find_benchmark_matches(
        table(spark, rows),
        make_benchmark_df(spark, BENCHMARK_ITEMS + EDGE_CASE_ITEMS),
        search,
    )
    assert 70 < len(expected) < 4 * len(BENCHMARK_ITEMS)
    assert (
        collect_multiset(
            matches_df, "doc_id", "item_id", "shared_shingles", "item_shingles"
        )
        == expected
    )


def test_removes_only_contaminated_rows_when_ids_are_duplicated(spark):
    clean_rows = [
        (1, generate_text(1, 40)),
        (None, generate_text(2, 40)),
        (2, None),
        (2, None),
    ]
    documents_df = table(
        spark, [*clean_rows, (1, BENCHMARK_ITEMS[5][1]), (None, BENCHMARK_ITEMS[6][1])]
    )
    assert collect_multiset(
        decontaminate(documents_df, make_benchmark_df(spark, BENCHMARK_ITEMS)), "*"
    ) == collect_multiset(table(spark, clean_rows), "*")


def test_empty_corpus_or_benchmark_returns_no_matches(spark, rows):
    assert (
        find_benchmark_matches(
            table(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert (
        find_benchmark_matches(
            table(spark, rows[:5]), make_benchmark_df(spark, [])
        ).collect()
        == []
    )
