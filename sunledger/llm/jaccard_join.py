"""Exact Jaccard similarity join on documents' word shingles, using metric-space partitioning.

Pivots cannot separate documents at distance 1 from every pivot, and nearly all documents are. Prefix filtering
therefore partitions the data first, without separating any matching pair. With shingles sorted rarest first,
two matching sets must share a prefix shingle, because each has a bounded number that the other lacks. A document
whose prefix shingles are all unique to it has no match. The rest form connected components through shared prefix
shingles, and each component is an initial region for `metric_join`. Identical sets are treated as one point.

A document's set contains its distinct shingles, with A-Z lowercased. A text shorter than one shingle becomes a
single shingle. A null or wordless text has an empty set and matches nothing. Every row counts as a document,
even if its id is null or duplicated. Extra columns are ignored, and empty input produces no rows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.llm.arrays import counts_to_offsets, mix64, segment_sums
from sunledger.llm.census import Census, expand_replies, tally, totals
from sunledger.llm.components import connected_components
from sunledger.llm.corpus import Block, Corpus
from sunledger.llm.documents import (
    DOCUMENT_KEY,
    Columns,
    with_document_key,
    exclude_documents,
)
from sunledger.llm.metric_join import REGION_BYTES, find_similar_pairs
from sunledger.llm.point_sets import Linkage
from sunledger.llm.scratch import Scratch, stored
from sunledger.llm.words import LOWER_CASE, Words
from sunledger.operators.lookups import LookupTable

_SHINGLE_SET_SCHEMA = "row_id long, doc_id long, text_key long, n_shingles long, point long, shingles binary, rarest array<long>"


@dataclass(frozen=True)
class JaccardJoin:
    """Self-join that matches documents whose Jaccard similarity is at least `threshold_pct` percent."""

    shingle_words: int = 5
    threshold_pct: int = 80
    region_bytes: int = REGION_BYTES

    def classes(self, documents: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `text_key`, `n_shingles` and connected component of matching documents.

        `component_id` is the component's smallest id (null only if all are null), and `component_size` is its row
        count. `is_first` flags exactly one row per component: the first by id, then by `text_key`.
        """
        with Scratch(documents.sparkSession) as scratch:
            shingle_sets = self._sets(documents, scratch)
            components = connected_components(
                self._links(shingle_sets, scratch, spanning=True), scratch
            )
            labelled = shingle_sets.drop("shingles", "rarest").join(
                components.toDF("point", "component"), "point", "left"
            )
            labelled = scratch.store(
                labelled.withColumn("component", F.coalesce("component", "point"))
            )
            first_row = F.min(
                F.struct(F.isnull("doc_id").alias("no_id"), *DOCUMENT_KEY, "row_id")
            ).alias("first")
            component_stats = scratch.store(
                labelled.groupBy("component").agg(
                    first_row, F.count("*").alias("component_size")
                )
            )
            return stored(
                labelled.join(component_stats, "component").select(
                    *DOCUMENT_KEY,
                    "n_shingles",
                    F.col("first.doc_id").alias("component_id"),
                    "component_size",
                    (F.col("row_id") == F.col("first.row_id")).alias("is_first"),
                )
            )

    def pairs(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the unique matching pairs of distinct sets (`point`, `other`) and a `doc_id` to `point` mapping."""
        with Scratch(documents.sparkSession) as scratch:
            shingle_sets = self._sets(documents, scratch)
            return stored(self._links(shingle_sets, scratch, spanning=False)), stored(
                shingle_sets.select("doc_id", "point")
            )

    def keep_first(self, documents: DataFrame) -> DataFrame:
        """Deduplicate documents, keeping the first row of each component with all its columns."""
        clustered = self.classes(documents).filter(F.col("component_size") > 1)
        deduplicated = exclude_documents(
            documents, clustered.filter(~F.col("is_first"))
        )
        # A first row with exact duplicates (same id and text) was excluded along with them, so restore one copy.
        key_counts = clustered.groupBy(*DOCUMENT_KEY).agg(
            F.count("*").alias("rows"), F.bool_or("is_first").alias("first")
        )
        duplicate_keys = LookupTable(
            key_counts.filter("first AND rows > 1").select(*DOCUMENT_KEY), DOCUMENT_KEY
        )
        if duplicate_keys.is_empty:
            return deduplicated
        restored = duplicate_keys.join_to(
            with_document_key(documents), "left_semi"
        ).dropDuplicates(DOCUMENT_KEY)
        return deduplicated.union(restored.select("document.*"))

    def _shingle_sets(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        return Words(block.texts, LOWER_CASE).shingle_sets(
            self.shingle_words, keep_short=True
        )

    def _sets(self, documents: DataFrame, scratch: Scratch) -> DataFrame:
        """Compute each row's `point`, plus `shingles` and shared prefix shingles (`rarest`) for match candidates."""

        def log_doc_frequency(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
            """Return the bit length of each shingle's document frequency. A hash collision only makes it look shared."""
            return np.frexp(totals(keys, counts))[1].astype(np.uint8)

        with Scratch(documents.sparkSession) as block_scratch:
            corpus = Corpus(documents, block_scratch.store)
            census = Census.sized_for(corpus.n_bytes)
            replies = census.answer(
                census.ask(corpus, lambda block: tally(self._shingle_sets(block)[0])),
                log_doc_frequency,
            )
            return scratch.store(
                corpus.map_with(replies, self._describe, _SHINGLE_SET_SCHEMA)
            )

    def _describe(self, block: Block, replies: pa.Table) -> Columns:
        hashes, sizes = self._shingle_sets(block)
        log_frequencies = expand_replies(replies, hashes, np.uint8)
        offsets = counts_to_offsets(sizes)
        n_unshared = segment_sums(log_frequencies == 1, sizes)
        prefix_lengths = sizes * (100 - self.threshold_pct) // 100 + 1
        points = np.where(
            sizes > 0, segment_sums(mix64(hashes).view(np.int64), sizes), block.row_ids
        )
        shingles = [None] * len(sizes)
        prefixes = [None] * len(sizes)
        # Emit shingles for only one representative row per distinct set in the block.
        for row in np.unique(points, return_index=True)[1]:
            if sizes[row] and n_unshared[row] < prefix_lengths[row]:
                row_slice = slice(offsets[row], offsets[row + 1])
                order = np.argsort(log_frequencies[row_slice], kind="stable")
                shingles[row] = hashes[row_slice].tobytes()
                prefixes[row] = hashes[row_slice][
                    order[n_unshared[row] : prefix_lengths[row]]
                ].view(np.int64)
        return {
            "row_id": block.row_ids,
            "doc_id": block.rows["doc_id"],
            "text_key": block.rows["text_key"],
            "n_shingles": sizes,
            "point": points,
            "shingles": shingles,
            "rarest": prefixes,
        }

    def _links(
        self, shingle_sets: DataFrame, scratch: Scratch, spanning: bool
    ) -> DataFrame:
        prefix_index = shingle_sets.select(
            "point", F.explode("rarest").alias("shingle")
        )
        point_ranges = prefix_index.groupBy("shingle").agg(
            F.min("point").alias("hub"), F.max("point").alias("last")
        )
        hubs = scratch.store(
            point_ranges.filter(F.col("hub") < F.col("last")).drop("last")
        )
        components = connected_components(
            prefix_index.join(hubs, "shingle").select("point", "hub"), scratch
        )
        points = (
            shingle_sets.filter(F.isnotnull("shingles"))
            .select("point", "shingles")
            .dropDuplicates(["point"])
        )
        regions = points.join(components.toDF("point", "region"), "point")
        return find_similar_pairs(
            regions, Linkage(self.threshold_pct, spanning), scratch, self.region_bytes
        )
