"""Remove exact and near-duplicate lines across a corpus, using only DataFrame operations.

Identical lines are deduplicated first. Each distinct line gets a MinHash signature of its character shingles,
and lines with a matching band share an LSH bucket. Candidates are verified by exact Jaccard similarity in two
passes, which give the same components as comparing all pairs with similar signatures in every bucket:

1. Compare each line with its bucket's most frequent line (the leader). This links most variants of a common line.
2. Compare only the lines left outside their bucket's largest component with the bucket's other lines.

Union-find merges the links into connected components, and the first line of each is kept. Lines and shingles
are identified by 64-bit hashes.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.llm.components import connected_components
from sunledger.llm.documents import (
    DOCUMENT_KEY,
    with_document_key,
    text_key,
    text_or_empty,
)
from sunledger.llm.line_signatures import LineSimilarity
from sunledger.llm.scratch import HASH_TABLE_OPTIONS, Scratch, required_partitions
from sunledger.operators.lookups import LookupTable, find_skewed_keys

# Approximate number of bucket ids per array when shuffling and sorting.
_PARCEL_BUCKETS = 2**15

# Skew detection samples one in `_LINES_PER_SCOUT` lines. A bucket with more than `_CROWD_SCOUTS` samples is skewed.
_LINES_PER_SCOUT = 64
_CROWD_SCOUTS = 3


def _explode_lines(documents: DataFrame) -> DataFrame:
    """Return one row per non-blank `line`, with its document key, `line_no` and hash `key`."""
    exploded_lines = F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    texts = documents.select(
        "doc_id", text_key().alias("text_key"), text_or_empty().alias("text")
    )
    # Trimming copies the string, so skip it for lines that start with a visible character.
    is_non_blank = (F.col("line") >= "!") | (
        F.ltrim("line", F.lit(string.whitespace)) != ""
    )
    return (
        texts.select(*DOCUMENT_KEY, exploded_lines)
        .filter(is_non_blank)
        .withColumn("key", F.xxhash64("line"))
    )


def _find_shared_buckets(entries: DataFrame, n_entries: int) -> DataFrame:
    """Return each `bucket` that has more than one entry.

    Nearly all buckets are singletons, so a grouped count would shuffle and hash one row for each. Instead,
    bucket ids are shuffled in arrays and sorted to make duplicates adjacent. Skewed buckets are already known
    to be shared and skip this step, so large numbers of near-duplicates cannot inflate an array.
    """
    skewed_buckets = find_skewed_keys(
        entries.filter(F.col("key") % _LINES_PER_SCOUT == 0), ["bucket"], _CROWD_SCOUTS
    )
    bucket_arrays = (
        skewed_buckets.join_to(entries, "left_anti")
        .groupBy(
            F.pmod("bucket", F.lit(required_partitions(n_entries, _PARCEL_BUCKETS)))
        )
        .agg(F.sort_array(F.collect_list("bucket")).alias("bucket"))
    )
    next_buckets = F.slice("bucket", 2, F.size("bucket")).alias("following")
    duplicates = bucket_arrays.select(
        F.inline(F.arrays_zip("bucket", next_buckets))
    ).filter(F.col("bucket") == F.col("following"))
    return duplicates.select("bucket").distinct().union(skewed_buckets.rows)


def _get_bucket_members(
    signatures: DataFrame, similarity: LineSimilarity, scratch: Scratch
) -> DataFrame:
    """Return `bucket`, `key`, `copies` and `sketch` for the members of buckets with more than one line."""
    entries = signatures.select(F.explode("bands").alias("bucket"), "key")
    shared_buckets = scratch.store(
        _find_shared_buckets(entries, signatures.count() * similarity.bands)
    )
    buckets_by_key = (
        LookupTable(shared_buckets, ["bucket"])
        .join_to(entries, "left_semi")
        .groupBy("key")
        .agg(F.collect_list("bucket"))
    )
    members = LookupTable(buckets_by_key.toDF("key", "buckets"), ["key"]).join_to(
        signatures
    )
    return scratch.store(
        members.select(F.explode("buckets").alias("bucket"), "key", "copies", "sketch")
    )


def _assign_bucket_leaders(
    members: DataFrame, similarity: LineSimilarity, scratch: Scratch
) -> DataFrame:
    """Choose each bucket's most frequent line as its leader and return the remaining members.

    `leader` is null unless the member's sketch is similar to the leader's. `sole` marks a bucket's only
    follower, which needs no further comparisons in that bucket.
    """
    most_frequent = F.max(F.struct("copies", "key", "sketch")).alias("head")
    leaders = scratch.store(
        members.groupBy("bucket").agg(most_frequent, (F.count("*") == 2).alias("sole"))
    )
    leader_key = F.when(
        similarity.may_link("sketch", "head.sketch"), F.col("head.key")
    ).alias("leader")
    followers = members.join(leaders, "bucket").filter(
        F.col("key") != F.col("head.key")
    )
    return scratch.store(
        followers.select("bucket", "key", "sketch", "sole", leader_key)
    )


def _link_to_leaders(
    followers: DataFrame, texts: DataFrame, similarity: LineSimilarity, scratch: Scratch
) -> DataFrame:
    """Return edges from each line to its leaders. `other` is null for pairs below the similarity threshold."""
    pairs = scratch.store(
        followers.select("key", F.col("leader").alias("other")).dropna().distinct()
    )
    text_pairs = pairs.join(texts, "key").join(
        texts.toDF("other", "other_line"), "other"
    )
    shingle_sets = text_pairs.withColumns(
        {name: similarity.shingle_set(name) for name in ("line", "other_line")}
    )
    # Avoid a filter here: predicate pushdown would move it below the projection and build each set twice.
    matched_key = F.when(
        similarity.links("line", "other_line", F.size("line") + F.size("other_line")),
        F.col("other"),
    )
    return scratch.store(shingle_sets.select("key", matched_key.alias("other")))


def _get_multi_component_members(
    members: DataFrame, components: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the members of buckets that span multiple components, each with its `component`, the bucket's
    `largest` component, and the `earlier` buckets that contain the line."""
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    labelled_members = scratch.store(
        members.join(
            components.withColumnRenamed("node", "key"), "key", "left"
        ).withColumns(
            {
                "component": F.coalesce("component", "key"),
                "earlier": F.collect_list("bucket").over(preceding_window),
            }
        )
    )
    multi_component_buckets = scratch.store(
        labelled_members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "component"))["component"].alias("largest"),
            F.count("*").alias("components"),
        )
        .filter(F.col("components") > 1)
    )
    return scratch.store(labelled_members.join(multi_component_buckets, "bucket"))


def _find_cross_component_links(
    candidates: DataFrame,
    texts: DataFrame,
    similarity: LineSimilarity,
    scratch: Scratch,
) -> DataFrame:
    """Find edges between components, starting from lines outside their bucket's largest component.

    Each pair of lines is compared only in its first shared bucket. The comparison is part of the join condition,
    so the join emits only matches. Each line is delta-encoded as the small symmetric difference between its
    shingles and those of the largest component's root line. A bitmap of that difference prunes most pairs
    before any set is built.
    """
    pair_condition = F.expr(
        "own.bucket = other.bucket AND (other.component = other.largest OR own.component < other.component)"
    )
    is_first_shared_bucket = ~F.arrays_overlap(
        "own.detail.earlier", "other.detail.earlier"
    )
    is_candidate = is_first_shared_bucket & similarity.may_link(
        "own.detail.sketch", "other.detail.sketch"
    )

    # A join reads every column in its condition for each pair, but reads struct fields lazily.
    def self_join(
        members: DataFrame, detail_cols: list[str], condition: Column, how: str
    ) -> DataFrame:
        members = members.withColumn("detail", F.struct(*detail_cols))
        return (
            members.filter("component != largest")
            .alias("own")
            .join(members.alias("other"), pair_condition & condition, how)
        )

    candidate_buckets = (
        self_join(candidates, ["earlier", "sketch"], is_candidate, "left_semi")
        .select("bucket")
        .distinct()
    )
    members = LookupTable(candidate_buckets, ["bucket"]).join_to(
        candidates, "left_semi"
    )
    membership = F.struct("bucket", "component", "earlier", "sketch")
    memberships = scratch.store(
        members.groupBy("key", "largest").agg(
            F.collect_list(membership).alias("places")
        )
    )
    root_lines = texts.toDF("largest", "line").join(
        memberships.select("largest").distinct(), "largest"
    )
    references = scratch.store(
        root_lines.select("largest", similarity.shingle_set("line").alias("reference"))
    )
    shingle_sets = (
        memberships.join(texts, "key")
        .join(references, "largest")
        .withColumn("shingles", similarity.shingle_set("line"))
    )
    symmetric_diff = F.concat(
        F.array_except("shingles", "reference"), F.array_except("reference", "shingles")
    )
    deltas = shingle_sets.select(
        "largest",
        F.size("shingles").alias("size"),
        symmetric_diff.alias("deviation"),
        "places",
    )
    entries = scratch.store(
        deltas.withColumns(similarity.parities("deviation"))
    ).select("*", F.inline("places"))
    total_size = F.col("own.size") + F.col("other.size")
    passes_parity_check = similarity.parities_allow("own", "other", total_size)
    is_match = similarity.links(
        "own.detail.deviation", "other.detail.deviation", total_size
    )
    edges = self_join(
        entries,
        ["earlier", "sketch", "deviation"],
        passes_parity_check & is_candidate & is_match,
        "inner",
    )
    return edges.select(F.col("own.component").alias("node"), "other.component")


def _find_line_components(
    members: DataFrame, texts: DataFrame, similarity: LineSimilarity, scratch: Scratch
) -> DataFrame:
    """Return the `component` of each line `key` that has a near-duplicate."""
    followers = _assign_bucket_leaders(members, similarity, scratch)
    components = connected_components(
        _link_to_leaders(followers, texts, similarity, scratch), scratch
    )
    candidates = _get_multi_component_members(
        followers.filter("NOT sole").select("bucket", "key", "sketch"),
        components,
        scratch,
    )
    cross_component_edges = _find_cross_component_links(
        candidates, texts, similarity, scratch
    )
    return connected_components(
        components.union(cross_component_edges), scratch
    ).withColumnRenamed("node", "key")


def _find_candidate_occurrences(
    lines: DataFrame,
    signatures: DataFrame,
    members: DataFrame,
    similarity: LineSimilarity,
) -> DataFrame:
    """Return the `key` and position (`place`) of each possible duplicate. Only near-duplicate candidates keep `line`."""
    exact_duplicates = signatures.filter("copies > 1").select(
        "key", F.lit(False).alias("in_bucket")
    )
    keys = exact_duplicates.union(members.select("key", F.lit(True)))
    candidate_keys = keys.groupBy("key").agg(F.max("in_bucket").alias("in_bucket"))
    has_no_signature = ~similarity.has_shingle("line")
    position = F.struct(
        F.isnull("doc_id").alias("no_id"), *DOCUMENT_KEY, "line_no"
    ).alias("place")
    candidates = (
        LookupTable(candidate_keys, ["key"])
        .join_to(lines, "left")
        .filter(F.isnotnull("in_bucket") | has_no_signature)
    )
    return candidates.select(
        "key", position, F.when(F.col("in_bucket"), F.col("line")).alias("line")
    )


def _find_lines_to_remove(
    documents: DataFrame, similarity: LineSimilarity
) -> LookupTable:
    """Build a lookup table from each affected document to its `removed` line numbers."""
    with Scratch(documents.sparkSession, HASH_TABLE_OPTIONS) as scratch:
        lines = _explode_lines(documents)
        signatures = scratch.store(similarity.signatures(lines))
        members = _get_bucket_members(signatures, similarity, scratch)
        occurrences = scratch.store(
            _find_candidate_occurrences(lines, signatures, members, similarity)
        )
        texts = scratch.store(
            occurrences.select("key", "line").dropna().dropDuplicates(["key"])
        )

        components = LookupTable(
            _find_line_components(members, texts, similarity, scratch), ["key"]
        )
        labelled = components.join_to(occurrences, "left").select(
            F.coalesce("component", "key").alias("key"), "place"
        )
        first_occurrences = labelled.groupBy("key").agg(
            F.min("place").alias("first"), F.count("*").alias("copies")
        )
        duplicates = labelled.join(
            scratch.store(first_occurrences.filter("copies > 1")), "key"
        ).filter(F.col("place") > F.col("first"))
        removed_lines = (
            duplicates.select("place.*")
            .groupBy(*DOCUMENT_KEY)
            .agg(F.collect_set("line_no").alias("removed"))
        )
        return LookupTable(scratch.store(removed_lines), DOCUMENT_KEY)


def dedup_lines(
    documents: DataFrame, similarity: LineSimilarity | None = None
) -> DataFrame:
    """Remove exact and near-duplicate lines across all documents.

    Returns one row per input row, with the original row as the `document` struct, the deduplicated `text`,
    the original line count `n_lines`, and the removed line numbers in `removed_lines`.

    Lines are split on "\\n" and numbered from 0. Each component keeps its first line in the document with the
    smallest id; null ids sort last, and ties are broken by text hash. Rows with the same id and text are
    treated as one document and get the same result. Blank lines are always kept, and lines shorter than one
    shingle match only exact duplicates. Null text stays null and has zero lines. Empty input returns no rows.
    """
    joined = _find_lines_to_remove(documents, similarity or LineSimilarity()).join_to(
        with_document_key(documents), "left"
    )
    lines = F.split("document.text", "\n")

    def drop_removed_lines(doc_lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(doc_lines) - 1), "removed"
        )
        return F.array_join(
            F.transform(retained_indices, lambda line_no: doc_lines[line_no]), "\n"
        )

    # Bind the lines to a lambda argument so the text is split only once, wherever the optimizer moves this expression.
    deduplicated_text = F.transform(F.array(lines), drop_removed_lines)[0]
    return joined.select(
        "document",
        F.when(F.isnull("removed"), F.col("document.text"))
        .otherwise(deduplicated_text)
        .alias("text"),
        F.zeroifnull(F.array_size(lines)).alias("n_lines"),
        F.coalesce(F.sort_array("removed"), F.array().cast("array<int>")).alias(
            "removed_lines"
        ),
    )
