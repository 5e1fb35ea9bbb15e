"""File utilities built on the Hadoop FileSystem API, so they work on any storage that Spark can read."""

import json
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.isFile(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob pattern matches any file or directory."""
    filesystem, hadoop_path = _resolve_path(spark, pattern)
    return bool(filesystem.globStatus(hadoop_path))


def count_small_files(spark: SparkSession, folder: str, below_bytes: int) -> int:
    """Count the part files in a directory that are smaller than `below_bytes`."""
    filesystem, pattern = _resolve_path(spark, f"{folder}/part-*")
    return sum(
        file.getLen() < below_bytes for file in filesystem.globStatus(pattern) or ()
    )


def get_scan_size_bytes(rows: DataFrame) -> int:
    """Return the input size of a plain file scan, using Spark's existing file listing."""
    return int(str(rows._jdf.queryExecution().analyzed().stats().sizeInBytes()))


def get_overwrite_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites the entire output and writes `_SUCCESS`, regardless of cluster defaults."""
    return (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory has a `_SUCCESS` marker, meaning that its last write completed."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    stream = filesystem.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_note(spark: SparkSession, path: str, note: dict[str, Any]) -> None:
    """Write metadata, such as a job's progress, to a small JSON file."""
    write_bytes(spark, path, json.dumps(note).encode())


def read_metadata(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a JSON metadata file. Return an empty dict if it is missing or was only partially written."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    if (
        not filesystem.exists(hadoop_path)
        or filesystem.getFileStatus(hadoop_path).getLen() == 0
    ):
        return {}
    stream = filesystem.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return {}
    finally:
        stream.close()
