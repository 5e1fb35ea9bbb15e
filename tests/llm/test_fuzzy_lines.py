import random
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sunledger.llm import fuzzy_lines
from sunledger.llm.fuzzy_lines import dedup_lines
from sunledger.llm.line_signatures import LineSimilarity
from sunledger.sources.literals import create_local_dataframe
from tests.comparison import get_physical_plan
from tests.llm.corpora import (
    apply_random_edits,
    sort_by_id,
    make_edge_case_rows,
    generate_text,
    table,
    words_of,
)
from tests.llm.graphs import find_similar_pairs, find_connected_components


def shingles(line):
    return {line[start : start + 7] for start in range(max(len(line) - 6, 1))}


def deduplicate_brute_force(rows):
    documents = sort_by_id(dict.fromkeys(rows))
    occurrences = [
        (row, n, line)
        for row in documents
        for n, line in enumerate((row[1] or "").split("\n"))
    ]
    occurrences = [occurrence for occurrence in occurrences if words_of(occurrence[2])]
    shingle_sets = [shingles(line) for _, _, line in occurrences]
    roots = find_connected_components(
        range(len(occurrences)), find_similar_pairs(shingle_sets, 80)
    )
    duplicates = {occurrences[i][:2] for i in roots if roots[i] != i}

    def build_expected_row(row):
        lines = [] if row[1] is None else row[1].split("\n")
        removed_lines = tuple(n for n in range(len(lines)) if (row, n) in duplicates)
        return (
            row[0],
            row[1]
            and "\n".join(
                line for n, line in enumerate(lines) if n not in removed_lines
            ),
            len(lines),
            removed_lines,
        )

    return Counter(map(build_expected_row, rows))


def collect_results(df):
    return Counter(
        (row.document.doc_id, row.text, row.n_lines, tuple(row.removed_lines))
        for row in df.collect()
    )


def corpus():
    """Return rows with variants of a common line (some only similar to each other) and a chain of shifted lines."""
    footer = generate_text("footer", 30)
    chain_words = generate_text("story", 150).split()
    variants = [
        apply_random_edits(apply_random_edits(footer, n % 6, n % 6), n, n % 2)
        for n in range(45)
    ]
    texts = [
        "\n".join(
            [
                generate_text(n, 12),
                "",
                variants[n],
                " ".join(chain_words[2 * n :][:40]),
                "ok",
                " ",
            ]
        )
        for n in range(45)
    ]
    return [
        *enumerate(texts),
        (50, f"{footer}\n{footer}"),
        (51, "日本語のテキストです。" * 300 + "\n" + "日本語のテキストです。" * 2),
    ]


def test_keeps_one_line_per_component(spark):
    rows = corpus() + make_edge_case_rows()
    assert collect_results(dedup_lines(table(spark, rows))) == deduplicate_brute_force(
        rows
    )


def test_lsh_bucket_collisions_do_not_drop_matches(spark):
    rows = corpus()
    assert collect_results(
        dedup_lines(table(spark, rows), LineSimilarity(bands=6, band_rows=1))
    ) == deduplicate_brute_force(rows)


def test_output_can_be_filtered_for_document_with_many_lines(spark):
    rows = [(1, "\n".join(str(i % 100_000) for i in range(200_000)))]
    [row] = dedup_lines(table(spark, rows)).filter("text != ''").collect()
    assert (row.text.split("\n"), len(row.removed_lines)) == (
        list(map(str, range(100_000))),
        100_000,
    )


def test_parity_bitmaps_prune_dissimilar_pairs_without_false_negatives(spark):
    similarity = LineSimilarity()
    lines = [generate_text(seed, 5 + seed % 40) for seed in range(400)]
    pairs = [
        (line, apply_random_edits(line, seed, seed % 5))
        for seed, line in enumerate(lines)
    ]
    sides = ("own", "other")
    pairs_df = create_local_dataframe(
        spark, pairs, "own_line string, other_line string"
    )
    pairs_df = pairs_df.withColumns(
        {f"{side}_set": similarity.shingle_set(f"{side}_line") for side in sides}
    )
    for side in sides:
        bitmap_words = similarity.parities(f"{side}_set")
        pairs_df = pairs_df.withColumn(
            side, F.struct(*(word.alias(name) for name, word in bitmap_words.items()))
        )
    total_size = F.size("own_set") + F.size("other_set")
    predicates = similarity.parities_allow(*sides, total_size), similarity.links(
        "own_set", "other_set", total_size
    )
    outcomes = Counter()
    for line, other_line, is_candidate, is_match in pairs_df.select(
        "own_line", "other_line", *predicates
    ).collect():
        assert is_match == bool(
            find_similar_pairs([shingles(line), shingles(other_line)], 80)
        )
        outcomes[is_candidate, is_match] += 1
    assert outcomes[False, True] == 0
    assert outcomes[False, False] > outcomes[True, False]


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(table(spark, [])).collect() == []


@pytest.mark.parametrize("similarity_pct, recall", [(80, 0.97), (90, 0.999)])
def test_lsh_banding_has_high_recall_just_above_threshold(
    spark, similarity_pct, recall
):
    lines = []
    for pair_id in range(1000):
        line = variant = generate_text(pair_id, 5 + pair_id % 80)
        for edit in range(99):
            next_variant = (
                apply_random_edits(variant, f"{pair_id} {edit}", 1)
                if pair_id % 2
                else variant[:-3]
            )
            if not find_similar_pairs(
                [shingles(line), shingles(next_variant)], similarity_pct
            ):
                break
            variant = next_variant
        lines += [line, variant]
    signatures_df = LineSimilarity().signatures(
        create_local_dataframe(spark, enumerate(lines), "key long, line string")
    )
    bands = [set(row.bands) for row in signatures_df.orderBy("key").collect()]
    assert (
        sum(bool(left & right) for left, right in zip(bands[::2], bands[1::2]))
        >= 1000 * recall
    )


def make_near_duplicate_pair(length, seed, similarity_pct):
    """Return a line of random letters and a copy with the longest suffix that still meets the similarity threshold."""
    suffix_length = (length - 6) * (100 - similarity_pct) // similarity_pct
    extended_line = "".join(
        random.Random(f"{length} {seed}").choices(
            string.ascii_lowercase, k=length + suffix_length
        )
    )
    return extended_line[:length], extended_line


@pytest.mark.parametrize("similarity_pct, recall", [(80, 0.99), (90, 0.999)])
def test_recall_meets_target_for_short_and_long_lines(
    spark, similarity_pct, recall, record_property
):
    similarity = LineSimilarity()
    lengths = (11, 12, 14, 18, 22, 30, 46, 86, 166, 406)
    n_pairs = 3000
    pairs = [
        make_near_duplicate_pair(length, seed, similarity_pct)
        for length in lengths
        for seed in range(n_pairs)
    ]
    lines_df = create_local_dataframe(
        spark,
        enumerate(line for pair in pairs for line in pair),
        "key long, line string",
    )
    signatures_df = similarity.signatures(lines_df.localCheckpoint()).localCheckpoint()
    pairs_df = signatures_df.alias("own").join(
        signatures_df.alias("other"),
        F.expr("own.key % 2 = 0 AND own.key + 1 = other.key"),
    )
    candidates_df = pairs_df.filter(
        F.arrays_overlap("own.bands", "other.bands")
        & similarity.may_link("own.sketch", "other.sketch")
    )
    hits_by_length = Counter(
        len(pairs[key // 2][0]) for (key,) in candidates_df.select("own.key").collect()
    )
    record_property(
        "recall", {length: hits_by_length[length] / n_pairs for length in lengths}
    )
    assert {
        length: hits_by_length[length]
        for length in lengths
        if hits_by_length[length] < recall * n_pairs
    } == {}


def test_removes_near_duplicates_of_short_lines(spark):
    rows = [
        (doc_id, "\n".join(make_near_duplicate_pair(14, doc_id, 80)))
        for doc_id in range(2000)
    ]
    removal_counts = Counter(
        tuple(row.removed_lines) for row in dedup_lines(table(spark, rows)).collect()
    )
    assert set(removal_counts) <= {(), (1,)} and removal_counts[(1,)] >= 0.99 * len(
        rows
    )


def test_batched_minhash_covers_all_shingles_at_every_length(spark):
    similarity = LineSimilarity()
    text = generate_text(1, 40)
    lines_df = create_local_dataframe(
        spark,
        [(length, text[:length]) for length in range(7, 60)],
        "key long, line string",
    )
    multipliers = [
        random.Random(seed).getrandbits(31) | 1 for seed in range(similarity.band_rows)
    ]
    permutation_exprs = (
        f"transform(shingles, s -> shiftrightunsigned(s, 32) * {multiplier}L & {2**32 - 1}L)"
        for multiplier in multipliers
    )
    first_band = F.xxhash64(
        F.lit(0), *(F.array_min(F.expr(expr)) for expr in permutation_exprs)
    )
    expected_df = lines_df.withColumn(
        "shingles", similarity.shingle_set("line")
    ).select("key", first_band)
    signatures_df = similarity.signatures(lines_df).select("key", F.col("bands")[0])
    assert sorted(map(tuple, signatures_df.collect())) == sorted(
        map(tuple, expected_df.collect())
    )
    assert "min(least(" in get_physical_plan(signatures_df)


def test_minhash_permutations_skip_overflow_checks_and_leave_ansi_mode_enabled(
    spark, capsys
):
    similarity = LineSimilarity()
    signatures_df = similarity.signatures(
        create_local_dataframe(
            spark, [(1, generate_text(1, 40))], "key long, line string"
        )
    )
    assert len(signatures_df.collect()) == 1
    signatures_df.explain("codegen")
    generated_code = capsys.readouterr().out
    assert (
        "hashUnsafeBytes" in generated_code
        and generated_code.count("multiplyExact") < similarity.bins
    )
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"


def test_wraparound_multiplication_yields_unsigned_minhashes_in_every_band(spark):
    similarity = LineSimilarity()
    text = "é語😀 " + generate_text(2, 60)
    lines_df = create_local_dataframe(
        spark,
        [(length, text[:length]) for length in range(110)],
        "key long, line string",
    )
    multipliers = [
        random.Random(seed).getrandbits(31) | 1 for seed in range(similarity.bins)
    ]
    minhash_rows = []
    for key, hashes in (
        lines_df.filter("key >= 7")
        .select("key", similarity.shingle_set("line"))
        .collect()
    ):
        minhashes = [
            min((shingle >> 32) * multiplier % 2**32 for shingle in hashes)
            for multiplier in multipliers
        ]
        minhash_rows += [
            (key, band, *minhashes[4 * band :][:4]) for band in range(similarity.bands)
        ]
    minhashes_df = create_local_dataframe(
        spark, minhash_rows, "key long, band int, a long, b long, c long, d long"
    )
    expected_df = minhashes_df.select("key", "band", F.xxhash64("band", *"abcd"))
    signatures_df = similarity.signatures(lines_df).select("key", F.posexplode("bands"))
    assert sorted(map(tuple, signatures_df.collect())) == sorted(
        map(tuple, expected_df.collect())
    )


def test_parity_bitmaps_prune_long_lines_that_differ_in_many_shingles(spark):
    similarity = LineSimilarity()
    rng = random.Random(0)
    texts = ["".join(rng.choices(string.ascii_lowercase, k=1000)) for _ in range(100)]
    shifts = [20 + 60 * (i % 4) for i in range(len(texts))]
    pairs = [
        (shift, text[:800], text[shift:][:800]) for shift, text in zip(shifts, texts)
    ]
    pairs_df = create_local_dataframe(
        spark, pairs, "shift int, own string, other string"
    )
    for side in ("own", "other"):
        bitmap = F.struct(
            *(words.alias(name) for name, words in similarity.parities(side).items())
        )
        pairs_df = pairs_df.withColumn(side, similarity.shingle_set(side)).withColumn(
            side, bitmap
        )
    results = pairs_df.select(
        "shift", similarity.parities_allow("own", "other", F.lit(2 * 794))
    ).collect()
    assert set(map(tuple, results)) == {
        (20, True),
        (80, True),
        (140, False),
        (200, False),
    }


def test_shared_buckets_are_returned_once_with_batching_and_skew(
    spark, monkeypatch, many_tasks
):
    monkeypatch.setattr(fuzzy_lines, "_PARCEL_BUCKETS", 100)
    bucket_sizes = {bucket: 1 + bucket % 4 for bucket in range(-300, 300)} | {
        -(2**63): 2,
        2**63 - 1: 1,
        777: 3000,
    }
    rows = [
        (bucket, key) for bucket, size in bucket_sizes.items() for key in range(size)
    ]
    shared_buckets_df = fuzzy_lines._find_shared_buckets(
        create_local_dataframe(spark, rows, "bucket long, key long"), len(rows)
    )
    assert sorted(row.bucket for row in shared_buckets_df.collect()) == sorted(
        bucket for bucket in bucket_sizes if bucket_sizes[bucket] > 1
    )


def test_line_is_blank_only_if_entirely_whitespace(spark):
    # Synthetic lines that start with whitespace, control characters or non-Latin characters.
    lines = [
        "",
        " \t\r",
        "\x0b\x0c",
        "  indented",
        "\x00",
        "\x1f ",
        "!",
        "\xa0",
        "語",
        "😀" * 6,
        "😀" * 7,
        "😀" * 8,
    ]
    rows = [(doc_id, "\n".join(lines)) for doc_id in range(2)]
    assert collect_results(dedup_lines(table(spark, rows))) == deduplicate_brute_force(
        rows
    )
