"""Helpers for processing document DataFrames and distributing operator code to the executors."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from typing import Any
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sunledger.operators.lookups import LookupTable
from sunledger.session import make_unique_path
from sunledger.sources.files import write_bytes

# Limits on how much text a task processes at once. An oversized document gets its own slice and is never split.
SLICE_BYTES = 4 * 2**20
SLICE_ROWS = 2**14

DOCUMENT_KEY = ("doc_id", "text_key")

Columns = Mapping[str, Any]

_contexts_with_library: WeakSet = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make Sunledger importable in Python workers, whether or not the executors have it installed."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(__file__).parents[1]
    # If the package was imported from an archive, `--py-files` has already distributed it.
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.write(source_file, source_file.relative_to(package_dir.parent))
        path = f"{make_unique_path(spark, package_dir.name)}.zip"
        write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
    _contexts_with_library.add(spark.sparkContext)


class OutputSchema:
    """A task's output schema. Exposes the Spark `schema` and builds matching Arrow tables and batches."""

    def __init__(self, ddl: str):
        self.schema = StructType.fromDDL(ddl)
        self._arrow = to_arrow_schema(self.schema)

    def table(self, columns: Columns) -> pa.Table:
        return pa.table(dict(columns), schema=self._arrow)

    def batches(self, columns: Columns) -> list[pa.RecordBatch]:
        return self.table(columns).to_batches()


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_key() -> Column:
    """Return a hash of the text, used to distinguish and order documents that share an id."""
    return F.xxhash64(text_or_empty())


def prepare_task_input(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id`, `text_key`, `text` as UTF-8 bytes (empty if null) and any `extra_cols`."""
    ship_library(documents.sparkSession)
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_key().alias("text_key"),
        text_or_empty().cast("binary").alias("text"),
        *extra_cols,
    )


def iter_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches from `prepare_task_input` into slices of bounded size, preserving row order."""
    for batch in batches:
        start = n_bytes = 0
        for row_idx, length in enumerate(pc.binary_length(batch["text"]).to_pylist()):
            if row_idx > start and (
                n_bytes + length > slice_bytes or row_idx - start == SLICE_ROWS
            ):
                yield batch.slice(start, row_idx - start)
                start, n_bytes = row_idx, 0
            n_bytes += length
        if batch.num_rows:
            yield batch.slice(start)


def map_slices(
    documents: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to each slice of the documents, without a shuffle."""
    output_schema = OutputSchema(ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_slices(batches, slice_bytes):
            yield from output_schema.batches(func(batch))

    return prepare_task_input(documents).mapInArrow(
        process_partition, output_schema.schema
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], ddl: str
) -> DataFrame:
    """Group by `keys` and apply `func` to each group. The caller must ensure every group fits in task memory."""
    ship_library(df.sparkSession)
    output_schema = OutputSchema(ddl)
    return df.groupBy(*keys).applyInArrow(
        lambda group: output_schema.table(func(group)), output_schema.schema
    )


def with_document_key(documents: DataFrame) -> DataFrame:
    """Select the `DOCUMENT_KEY` columns and nest the original row in a `document` struct to avoid name collisions."""
    return documents.select(
        "doc_id", text_key().alias("text_key"), F.struct("*").alias("document")
    )


def exclude_documents(documents: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti-join `documents` with `exclusions` on `DOCUMENT_KEY`, preserving all columns."""
    excluded_keys = LookupTable(
        exclusions.select(*DOCUMENT_KEY).distinct(), DOCUMENT_KEY
    )
    return excluded_keys.join_to(with_document_key(documents), "left_anti").select(
        "document.*"
    )
