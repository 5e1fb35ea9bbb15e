"""Command-line interface for the built-in corpus queries."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from sunledger.llm import queries
from sunledger.session import build_session

_QUERIES = (
    queries.quality_cascade,
    queries.licence_scan,
    queries.bloom_lm_scores,
    queries.fuzzy_line_dedup,
    queries.jaccard_classes,
    queries.suffix_tree_dedup,
    queries.sparse_suffix_dedup,
    queries.benchmark_leaks,
    queries.sequence_packing,
    queries.wavelet_shards,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one query and show or save its result. Create a Spark session if none is given."""
    parser = argparse.ArgumentParser(
        prog="sunledger.llm", description="Prepare text for training, on Spark."
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="QUERY")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.splitlines()[0].replace("%", "%%")
        )
        subparser.add_argument(
            "--input", required=True, help="folder with documents.parquet"
        )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result to this new folder as Parquet",
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    result = args.query(spark or build_session(f"sunledger {args.name}"), args.input)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=60)
