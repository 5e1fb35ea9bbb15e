"""Queries that run each operator with production settings on a directory's full `documents` table.

The operators return texts, spans and files. These queries reduce them to counts and checksums, which are
small enough to store and compare between runs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.llm.cascade import Cascade
from sunledger.llm.decontamination import find_benchmark_matches
from sunledger.llm.fuzzy_lines import dedup_lines
from sunledger.llm.jaccard_join import JaccardJoin
from sunledger.llm.language_models import BloomModel, UnigramModel
from sunledger.llm.licences import scan_licences
from sunledger.llm.packing import tokenize_and_chunk, pack
from sunledger.llm.quality_rules import MAX_REPEAT_PCT, MIN_WORDS
from sunledger.llm.scratch import stored
from sunledger.llm.sparse_suffixes import SparseSuffixDedup
from sunledger.llm.suffix_trees import SuffixTreeDedup
from sunledger.llm.token_shards import write_shards
from sunledger.llm.tokens import ID_TYPE
from sunledger.session import make_unique_path

SHARD_END_ID = 0
PACKING_END_ID = 2
SEQUENCE_TOKENS = 1024


def read_table(spark: SparkSession, sf_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def wavelet_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as token shards, and read back each document's offset, length and checksum."""
    shards = write_shards(
        read_table(spark, sf_dir), make_unique_path(spark, "shards"), SHARD_END_ID
    )
    n_tokens = F.expr(f"octet_length(ids) div {ID_TYPE.itemsize}")
    return shards.documents().select(
        "doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def jaccard_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity of four-word shingles."""
    clusters = JaccardJoin(shingle_words=4, threshold_pct=85).classes(
        read_table(spark, sf_dir)
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "component_size")


def fuzzy_line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and report which lines were removed from each document."""
    return dedup_lines(read_table(spark, sf_dir)).select(
        "document.doc_id",
        "n_lines",
        F.size("removed_lines").alias("n_removed"),
        "removed_lines",
        "text",
    )


def licence_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licences declared in each document and what they permit."""
    return scan_licences(read_table(spark, sf_dir))


def chunk_with_checksums(documents: DataFrame) -> DataFrame:
    """Split documents into chunks of at most 1,024 tokens, each with a checksum of its token ids."""
    return tokenize_and_chunk(documents, SEQUENCE_TOKENS, PACKING_END_ID).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def sequence_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack document chunks into 1,024-token sequences and return each chunk's sequence and offset."""
    return pack(
        chunk_with_checksums(read_table(spark, sf_dir)).drop("ids"), SEQUENCE_TOKENS
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return documents that contain a `benchmark` table item, with the item and the amount of overlap."""
    return find_benchmark_matches(
        read_table(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    ).drop("text_key")


def _hash_remaining_words(deduplicated: DataFrame) -> DataFrame:
    """Replace the remaining text with the SHA-256 of its words joined by single spaces."""
    normalized = F.trim(F.regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized, 256).alias("kept_sha256"),
        "spans",
    )


def suffix_tree_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate 20-word windows, keeping first occurrences, and report the removals per document."""
    return _hash_remaining_words(
        SuffixTreeDedup(min_words=20).deduplicate(read_table(spark, sf_dir))
    )


def sparse_suffix_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate 50-word windows, keeping first occurrences, and report the removals per document."""
    return _hash_remaining_words(
        SparseSuffixDedup(min_words=50).deduplicate(read_table(spark, sf_dir))
    )


def bloom_lm_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model and a unigram baseline.

    Both are trained on 90% of the documents, selected by a checksum of the id. Null ids are held out.
    """
    documents = read_table(spark, sf_dir)
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(True)
    )
    model = BloomModel(documents, trains=~held_out)
    scores = model.score(model.corpus).select("row_id", "score")
    baseline = UnigramModel(documents.filter(~held_out))
    base_scores = stored(baseline.score(model.corpus)).withColumnRenamed(
        "score", "base_score"
    )
    return base_scores.join(scores, "row_id").select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(baseline.vocabulary.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_cascade(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    documents = read_table(spark, sf_dir)
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = Cascade(measures=metrics).tuned_on(documents).judge(documents)
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PCT * F.col("n_words")
    )
    return evaluated.select(
        "doc_id", *metrics, base_failed.alias("base_failed"), "kept"
    )
