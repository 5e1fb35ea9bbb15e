from collections import Counter

import pyarrow.parquet as pq

from sunledger.llm.cascade import Cascade, order_by_rejections_per_cost
from sunledger.llm.quality_rules import Rule, TextStats
from tests.llm.corpora import (
    collect_multiset,
    make_edge_case_rows,
    generate_text,
    table,
    words_of,
)

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
CLEAN_TEXT = generate_text("clean", 120)

# Synthetic low-quality and toxic texts, keyed by the rule expected to reject each one.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 49),
    "repeated_phrases": (generate_text(2, 30) + " ") * 3,
    "repeated_lines": "\n".join(
        f"{generate_text(line, 2)}\n{'menu' * 20}" for line in range(30)
    ),
    "symbols": CLEAN_TEXT.replace(" ", " | "),
    "word_length": " ".join(word * 5 for word in CLEAN_TEXT.split()),
    "capitals": CLEAN_TEXT.upper(),
    "digits_and_punctuation": " ".join(f"{number},5" for number in range(100, 200)),
    "insults": f"{CLEAN_TEXT} you Idiot, you moron.",
}


def compute_text_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigram_counts = Counter(
        tuple(words[start : start + 3]) for start in range(len(words) - 2)
    )
    repeat_starts = [
        start
        for start in range(len(words))
        if trigram_counts[tuple(words[start : start + 3])] > 1
    ]
    repeated_positions = {
        start + offset for start in repeat_starts for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_each_rule_rejects_its_low_quality_sample():
    assert [
        Cascade().first_rejection(TextStats(text.encode()))
        for text in LOW_QUALITY_TEXTS.values()
    ] == list(LOW_QUALITY_TEXTS)
    assert (
        Cascade().first_rejection(
            TextStats(f"{CLEAN_TEXT} took out the trash.".encode())
        )
        is None
    )


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    # In isolation rule 1 outperforms rule 2, but it only rejects rows that the cheap rule 0 already rejects.
    outcomes = {
        (True, True, False, False): 40,
        (False, False, True, False): 10,
        (False,) * 4: 50,
    }
    assert order_by_rejections_per_cost([1, 3, 5, 2], outcomes) == [0, 2, 3, 1]


def test_tuning_orders_cheap_rule_first_and_cascade_short_circuits(spark):
    costly_rule = Rule("costly", lambda stats: sum(range(100_000)) > stats.n_words == 1)
    cheap_rule = Rule("cheap", lambda stats: stats.n_words < 3)
    documents_df = table(
        spark, [(doc_id, generate_text(doc_id, doc_id % 5)) for doc_id in range(50)]
    )
    tuned = Cascade((costly_rule, cheap_rule)).tuned_on(documents_df, sample_rows=30)
    assert [rule.name for rule in tuned.rules] == ["cheap", "costly"]
    assert (
        Cascade((cheap_rule, Rule("never run", lambda stats: 1 / 0))).first_rejection(
            TextStats(b"one")
        )
        == "cheap"
    )


def test_metrics_and_filtering_on_edge_case_rows(spark):
    rows = [
        *enumerate(
            [CLEAN_TEXT, *LOW_QUALITY_TEXTS.values(), "a\n \na\n \na \na\r\n<b>"]
        ),
        *make_edge_case_rows(),
    ]
    documents_df = table(spark, rows)
    cascade = Cascade(measures=METRIC_COLUMNS).tuned_on(documents_df)
    passing_rows = [
        row for row in rows if row[0] in (0, 9007, 9010, 9011, None, -(2**62))
    ]
    expected = Counter(
        (row[0], *compute_text_metrics(row[1]), row in passing_rows) for row in rows
    )
    assert (
        collect_multiset(cascade.judge(documents_df), "doc_id", *METRIC_COLUMNS, "kept")
        == expected
    )
    assert collect_multiset(cascade.keep(documents_df), "*") == collect_multiset(
        table(spark, passing_rows), "*"
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, [])
    assert Cascade().tuned_on(empty_df).judge(empty_df).collect() == []


def test_filter_decisions_agree_with_labels(medium_dir):
    documents = pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    stats_by_id = {row["doc_id"]: TextStats(row["text"].encode()) for row in documents}
    passed_by_category = {}
    for label in pq.read_table(f"{medium_dir}/labels.parquet").to_pylist():
        if (stats := stats_by_id[label["doc_id"]]).n_words >= 50:
            category = (
                "toxic" if label["toxic"] else "good" if label["quality"] else "poor"
            )
            passed_by_category.setdefault(category, []).append(
                Cascade().first_rejection(stats) is None
            )
    pass_rates = {
        category: sum(passed) / len(passed)
        for category, passed in passed_by_category.items()
    }
    assert (
        pass_rates["good"] > 0.95
        and pass_rates["poor"] < 0.3
        and pass_rates["toxic"] < 0.3
    )
