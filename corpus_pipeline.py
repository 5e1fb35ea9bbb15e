"""From raw documents to packed training sequences, in five stages.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
All but the last preserve the input columns, so stages can be skipped or run independently. See each
operator for how it handles null or duplicate ids, null text and extra columns. Every stage accepts an
empty DataFrame.

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.llm.cascade import Cascade
from sunledger.llm.decontamination import decontaminate
from sunledger.llm.fuzzy_lines import dedup_lines
from sunledger.llm.jaccard_join import JaccardJoin
from sunledger.llm.packing import pack
from sunledger.llm.queries import SEQUENCE_TOKENS, chunk_with_checksums, read_table
from sunledger.session import build_session, make_unique_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule. Null and empty texts are dropped as too short."""
    return Cascade().tuned_on(docs).keep(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents that become blank as a result.

    Documents that were already null or blank are kept. `n_chars`, if present, is updated when lines are removed.
    """
    has_removed_lines = F.size("removed_lines") > 0
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        document = document.withField(
            "n_chars",
            F.when(has_removed_lines, n_chars).otherwise(F.col("document.n_chars")),
        )
    deduped_df = dedup_lines(docs).filter(
        ~has_removed_lines | F.col("text").rlike(r"\S")
    )
    return deduped_df.select(document.alias("document")).select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, linked by 80% Jaccard similarity of 5-word shingles.

    Duplicate rows also form a cluster. Documents with no words never match and are kept.
    """
    return JaccardJoin(shingle_words=5, threshold_pct=80).keep_first(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row that contains an item from the `benchmark` table. Documents with no words are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk every row, and assign each chunk a position in a 1,024-token sequence.

    Null text yields a single EOS token. Use `sunledger.llm.packing.assemble_sequences` to get one row per sequence.
    """
    packed_df = pack(chunk_with_checksums(docs), SEQUENCE_TOKENS)
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the final result.

    Each stage writes Parquet to `<output>/<stage name>`, which the next stage reads back. `output` defaults to
    a new directory under the cluster's shared directory.
    """
    output = output or make_unique_path(spark, "pipeline")
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}", compression="zstd")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.input, arguments.output)
