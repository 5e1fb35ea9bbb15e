"""Materialize intermediate tables in the cluster's shared storage so they survive executor loss."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from sunledger.session import make_unique_path

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Rows can be megabytes each, so the writer must check sizes frequently to keep row groups small.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}

# Hash columns have high cardinality, so the writer would build each dictionary only to discard it.
HASH_TABLE_OPTIONS = {**PARQUET_OPTIONS, "parquet.enable.dictionary": "false"}


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a job's shuffle files on completion instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def _write_and_read(
    rows: DataFrame, path: str, options: Mapping[str, str] = PARQUET_OPTIONS
) -> DataFrame:
    with releasing_shuffles(rows.sparkSession):
        rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet. The files are not cleaned up, because downstream results read from them."""
    return _write_and_read(rows, make_unique_path(rows.sparkSession, "table"))


def required_partitions(size: int | None, max_partition_size: int) -> int:
    """Return the number of partitions (at least one) needed to keep each within `max_partition_size`."""
    return max(1, math.ceil((size or 0) / max_partition_size))


class Scratch:
    """Context manager for a temporary directory of intermediate tables, deleted on exit."""

    def __init__(
        self, spark: SparkSession, options: Mapping[str, str] = PARQUET_OPTIONS
    ):
        self._spark = spark
        self._options = options
        self._folder = make_unique_path(spark, "scratch")
        self._numbers = count()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def store(self, rows: DataFrame) -> DataFrame:
        return _write_and_read(
            rows, f"{self._folder}/{next(self._numbers)}", self._options
        )
