"""Spark session configuration, checkpointing and concurrent job submission."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from sunledger.errors import ConfigurationError

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SKEW_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"
SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
TASK_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SHUFFLE_WIDTH_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
MAX_CONCURRENT_JOBS = 8

# A reading takes about 12 bytes in Parquet, and 20 times that in a sort or a hash table.
TASK_BYTES = {SPLIT_SETTING: 16 * 2**20, TASK_SIZE_SETTING: 32 * 2**20}
PARQUET_BYTES_PER_PARTITION = 4 * 2**20

_checkpoint_lock = threading.Lock()
_settings_lock = threading.Lock()


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for Sunledger jobs. Master, memory and catalog come from spark-submit."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        SKEW_SETTING: "true",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**defaults, **(settings or {})})
        .getOrCreate()
    )


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Let adaptive query execution (AQE) split skewed join partitions even if that adds a shuffle.

    By default Spark does not split a skewed partition when the next aggregation could reuse the join's
    partitioning, as most aggregations after the weather join can. An explicit setting is not overridden.
    """
    if spark.conf.get(SKEW_SETTING, None) is None:
        spark.conf.set(SKEW_SETTING, "true")


def configure_partition_sizing(spark: SparkSession, parquet_bytes: int) -> None:
    """Scale the partition count with the feed size to bound per-task memory and avoid spills.

    Shuffles start with enough partitions for the feed, and AQE coalesces the small ones.
    Explicit partition sizes are not overridden, and the partition count is never lowered.
    """
    with _settings_lock:
        for setting, size in TASK_BYTES.items():
            if spark.conf.get(setting, None) is None:
                spark.conf.set(setting, size)
        num_partitions = spark.conf.get(SHUFFLE_WIDTH_SETTING, None) or spark.conf.get(
            "spark.sql.shuffle.partitions"
        )
        if (required_partitions := parquet_bytes // PARQUET_BYTES_PER_PARTITION) > int(
            num_partitions
        ):
            spark.conf.set(SHUFFLE_WIDTH_SETTING, required_partitions)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, setting it on the SparkContext if needed.

    On a cluster it must be configured in `spark.checkpoint.dir` and be accessible to all executors.
    Local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _checkpoint_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise ConfigurationError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="sunledger-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(
    rows: DataFrame, partition_by: Sequence[str] = (), spread: bool = False
) -> DataFrame:
    """Materialize a DataFrame as Parquet. Unlike `checkpoint`, this allows column and partition pruning.

    Rows are rebalanced by `partition_by` to write few files per partition. `spread` skips that shuffle,
    so each task writes its own files for each partition.
    """
    spark = rows.sparkSession
    path = make_unique_path(rows.sparkSession, "rows")
    output_df = (
        rows.hint("rebalance", *partition_by) if partition_by and not spread else rows
    )
    output_df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Submit one Spark job per item from a thread pool and return the results in input order.

    Boosting runs many short stages in sequence, so a single fit leaves much of a cluster idle.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
