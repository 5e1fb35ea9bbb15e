"""Parquet tables that jobs append to or update. Every write is safe to retry after an interruption.

Each table expects one writer at a time.
"""

import operator
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sunledger.functions.times import HOUR, period_number, utc_date
from sunledger.sources import files
from sunledger.sources.literals import create_local_dataframe

DATE_PARTITION = "reading_date"
HOUR_PARTITION = "hour_no"
HASH_BUCKETS = 16

# A partition is compacted once it has more than MAX_SMALL_FILES files smaller than SMALL_FILE_BYTES.
MAX_SMALL_FILES = 32
SMALL_FILE_BYTES = 4 * 2**20


def date_partition(ts_col: str = "ts") -> Column:
    """Return the partition value for a timestamp: its UTC date as a string, or `unknown` if it is null."""
    return F.coalesce(utc_date(ts_col).cast("string"), F.lit("unknown"))


def _filter_by_key(
    df: DataFrame, other_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Apply a null-safe semi or anti join on `key`."""
    conditions = (
        F.col(f"own.{name}").eqNullSafe(F.col(f"other.{name}")) for name in key
    )
    return df.alias("own").join(
        other_df.alias("other"), reduce(operator.and_, conditions), how
    )


@dataclass(frozen=True, eq=False)
class _ParquetFolder:
    spark: SparkSession
    path: str
    schema: str

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def read(self) -> DataFrame:
        """Read the whole table, or return an empty DataFrame if nothing has been written yet."""
        return self._read_folders([self.path])

    def _read_folders(self, paths: Sequence[str]) -> DataFrame:
        paths = [path for path in paths if files.exists(self.spark, path)]
        if not paths:
            return create_local_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths).select(*self.columns)


@dataclass(frozen=True, eq=False)
class BatchTable(_ParquetFolder):
    """A table with one directory per batch. A replayed batch overwrites its own directory."""

    def write(
        self,
        batch_no: int,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        spread: bool = False,
    ) -> None:
        """Write a batch, rebalancing by `partition_by` to avoid small files. Set `spread` to skip the rebalance."""
        df = df.select(*self.columns)
        if partition_by and not spread:
            df = df.hint("rebalance", *partition_by)
        files.get_overwrite_writer(df).partitionBy(*partition_by).parquet(
            self._folder(batch_no)
        )

    def holds(self, batch_no: int) -> bool:
        return files.is_complete(self.spark, self._folder(batch_no))

    def read_batch(self, batch_no: int) -> DataFrame:
        return self._read_folders([self._folder(batch_no)])

    def _folder(self, batch_no: int) -> str:
        return f"{self.path}/batch_no={batch_no}"


def collect_epoch_hours(df: DataFrame) -> set[int]:
    """Collect the distinct epoch hours of `ts`. The result size is bounded by the data's time range."""
    return {
        hour for (hour,) in df.select(period_number("ts", HOUR)).distinct().collect()
    }


@dataclass(frozen=True, eq=False)
class HourlyLog(_ParquetFolder):
    """An append-only log partitioned by the epoch hour of `ts` and by batch number."""

    def append(self, batch_no: int, df: DataFrame) -> None:
        """Append a batch. A replayed batch overwrites its own rows."""
        partition_cols = {
            HOUR_PARTITION: period_number("ts", HOUR),
            "batch_no": F.lit(batch_no),
        }
        writer = (
            df.select(*self.columns)
            .withColumns(partition_cols)
            .hint("rebalance", HOUR_PARTITION)
            .write
        )
        writer.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy(*partition_cols).parquet(self.path)

    def read_hours(self, hours: Iterable[int], before_batch: int) -> DataFrame:
        """Read the rows in the given hours that were written by batches earlier than `before_batch`."""
        paths = [f"{self.path}/{HOUR_PARTITION}={hour}" for hour in hours]
        paths = [path for path in paths if files.exists(self.spark, path)]
        if not paths:
            return create_local_dataframe(self.spark, [], self.schema)
        df = (
            self.spark.read.schema(f"{self.schema}, batch_no bigint")
            .option("basePath", self.path)
            .parquet(*paths)
        )
        return df.filter(F.col("batch_no") < before_batch).select(*self.columns)


@dataclass(frozen=True, eq=False)
class PartitionedTable(_ParquetFolder):
    """A table partitioned by a value derived from its key, so updates only process the affected partitions."""

    partition_name: str
    partition_value: Column

    @classmethod
    def by_date(
        cls, spark: SparkSession, path: str, schema: str, ts_col: str = "ts"
    ) -> "PartitionedTable":
        return cls(spark, path, schema, DATE_PARTITION, date_partition(ts_col))

    @classmethod
    def by_hours(
        cls,
        spark: SparkSession,
        path: str,
        schema: str,
        ts_col: str = "ts",
        hours: int = 1,
    ) -> "PartitionedTable":
        """Partition into intervals of `hours` hours, named by their first epoch hour. Timestamps must not be null."""
        return cls(
            spark,
            path,
            schema,
            HOUR_PARTITION,
            (period_number(ts_col, hours * HOUR) * hours).cast("string"),
        )

    @classmethod
    def by_hash(
        cls,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        num_buckets: int = HASH_BUCKETS,
    ) -> "PartitionedTable":
        return cls(
            spark,
            path,
            schema,
            "bucket",
            F.pmod(F.xxhash64(*key), F.lit(num_buckets)).cast("string"),
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values of `df`. The time range or bucket count bounds the result size."""
        return [row[0] for row in df.select(self.partition_value).distinct().collect()]

    def read_partitions(self, partitions: Sequence[str]) -> DataFrame:
        return self._read_folders([self._folder(partition) for partition in partitions])

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table, discarding any interrupted merge."""
        self._set_publishing([])
        files.get_overwrite_writer(self._laid_out(df)).partitionBy(
            self.partition_name
        ).parquet(self.path)

    def replace_partitions(self, df: DataFrame, clustered: bool = False) -> None:
        """Overwrite the partitions present in `df`, which must not be read from this table.

        Set `clustered` to skip the shuffle when each task already holds only a few partitions.
        """
        writer = (
            self._laid_out(df, clustered)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.partitionBy(self.partition_name).parquet(self.path)

    def append_new(self, df: DataFrame, key: Sequence[str]) -> None:
        """Deduplicate `df` by key and append the rows whose key is not in the table. `df` is read several times.

        An anti join alone would shuffle all existing rows in the affected partitions. Running a semi join first
        lets Spark broadcast a small enough batch, so the existing rows are only scanned. Partitions that have
        accumulated too many small files are compacted.
        """
        self._finish_stopped_merge()
        incoming_df = df.select(*self.columns).dropDuplicates(list(key))
        partitions = [
            name
            for name in self.partitions_of(df)
            if files.exists(self.spark, self._folder(name))
        ]
        matched_df = _filter_by_key(
            self.read_partitions(partitions), incoming_df, key, "left_semi"
        )
        new_df = _filter_by_key(incoming_df, matched_df, key, "left_anti")
        self._laid_out(new_df).write.mode("append").partitionBy(
            self.partition_name
        ).parquet(self.path)
        self._rewrite(
            [name for name in partitions if self._is_fragmented(name)],
            lambda target_df: target_df,
        )

    def supersede(self, scope_df: DataFrame, df: DataFrame, key: Sequence[str]) -> None:
        """Replace the rows matching `scope_df` with `df`. The columns of `scope_df` must determine the partition.

        Only partitions containing stale rows are rewritten; all other rows are appended if their key is new.
        """
        self._finish_stopped_merge()
        if files.exists(self.spark, self.path):
            existing_df = self.read_partitions(self.partitions_of(scope_df))
            in_scope_df = _filter_by_key(
                existing_df, scope_df, scope_df.columns, "left_semi"
            )
            stale_df = _filter_by_key(in_scope_df, df, self.columns, "left_anti")
            self.merge(
                stale_df,
                lambda target_df: _filter_by_key(target_df, stale_df, key, "left_anti"),
            )
        self.append_new(df, key)

    def upsert(self, df: DataFrame, key: Sequence[str]) -> None:
        """Insert the rows of `df`, replacing existing rows with the same key. Expects one row per key."""
        df = df.select(*self.columns)
        self.merge(
            df,
            lambda target_df: _filter_by_key(
                target_df, df, key, "left_anti"
            ).unionByName(df),
        )

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        clustered: bool = False,
    ) -> None:
        """Rewrite the partitions affected by `changes_df` by applying `merge_fn` to their existing rows.

        Overwriting a partition is not atomic, and there is no other copy of the old rows. The new data is
        therefore staged next to the table first, and an interrupted overwrite is retried before the next merge.
        If the output of `merge_fn` is `clustered` by partition, it is shuffled only to compact small files.
        """
        self._finish_stopped_merge()
        partitions = self.partitions_of(changes_df)
        self._rewrite(
            partitions,
            merge_fn,
            clustered and not any(map(self._is_fragmented, partitions)),
        )

    def _rewrite(
        self,
        partitions: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
        clustered: bool = False,
    ) -> None:
        if partitions:
            merged_df = merge_fn(self.read_partitions(partitions))
            files.get_overwrite_writer(merged_df.select(*self.columns)).parquet(
                self._staging_path
            )
            self._set_publishing(partitions)
            self._publish(partitions, clustered)

    def _finish_stopped_merge(self) -> None:
        if partitions := files.read_metadata(self.spark, self._note_path).get(
            "partitions"
        ):
            self._publish(partitions)

    def _folder(self, partition: str) -> str:
        return f"{self.path}/{self.partition_name}={partition}"

    def _is_fragmented(self, partition: str) -> bool:
        return (
            files.count_small_files(
                self.spark, self._folder(partition), SMALL_FILE_BYTES
            )
            > MAX_SMALL_FILES
        )

    @property
    def _staging_path(self) -> str:
        return f"{self.path}.merge/staged"

    @property
    def _note_path(self) -> str:
        return f"{self.path}.merge/state.json"

    def _publish(self, partitions: Sequence[str], clustered: bool = False) -> None:
        staged_df = self.spark.read.schema(self.schema).parquet(self._staging_path)
        self.replace_partitions(staged_df, clustered)
        for empty_partition in set(partitions).difference(
            self.partitions_of(staged_df)
        ):
            files.get_overwrite_writer(staged_df.limit(0)).parquet(
                self._folder(empty_partition)
            )
        self._set_publishing([])

    def _set_publishing(self, partitions: Sequence[str]) -> None:
        files.write_note(self.spark, self._note_path, {"partitions": partitions})

    def _laid_out(self, df: DataFrame, clustered: bool = False) -> DataFrame:
        """Add the partition column and rebalance on it unless the rows are already `clustered`.

        Rebalancing writes a small partition as one file and splits a large one across tasks.
        """
        df = df.select(*self.columns, self.partition_value.alias(self.partition_name))
        return df if clustered else df.hint("rebalance", self.partition_name)
