"""Documents materialized in numbered blocks, for operators that make multiple passes over the same rows.

Each row keeps its block and offset across passes, even if executors fail in between. Results can therefore
reference a row, or a word within it, by position alone, even when ids are null or duplicated.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.llm.documents import (
    SLICE_BYTES,
    SLICE_ROWS,
    Columns,
    OutputSchema,
    iter_slices,
    prepare_task_input,
)
from sunledger.llm.scratch import stored

_BLOCKS_PER_PARTITION = 2**20


@dataclass(frozen=True)
class Block:
    """A batch of `prepare_task_input` rows, sorted by `doc_id` (nulls last) and then by `text_key`."""

    number: int
    rows: pa.RecordBatch

    @classmethod
    def unpack(cls, block_number: pa.Scalar, content: pa.Scalar) -> "Block":
        return cls(
            block_number.as_py(),
            pa.ipc.open_stream(content.as_buffer()).read_next_batch(),
        )

    def pack(self) -> Columns:
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, self.rows.schema, options=options) as writer:
            writer.write_batch(self.rows)
        n_bytes = self.rows["text"].total_values_length
        return {
            "block": [self.number],
            "n_bytes": [n_bytes],
            "content": [sink.getvalue().to_pybytes()],
        }

    @property
    def texts(self) -> list[bytes]:
        return self.rows["text"].to_pylist()

    @property
    def row_ids(self) -> np.ndarray:
        """Row ids that are unique across the corpus."""
        return self.number * SLICE_ROWS + np.arange(self.rows.num_rows)


class Corpus:
    """Documents split into blocks and persisted by `materialize`. `n_bytes` is the total text size."""

    def __init__(
        self,
        documents: DataFrame,
        materialize: Callable[[DataFrame], DataFrame] = stored,
        block_bytes: int = SLICE_BYTES,
        carried: Sequence[Column] = (),
    ):
        output_schema = OutputSchema("block long, n_bytes long, content binary")

        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_block_number = TaskContext.get().partitionId() * _BLOCKS_PER_PARTITION
            for block_number, batch in enumerate(
                iter_slices(batches, block_bytes), first_block_number
            ):
                sorted_batch = batch.sort_by(
                    [("doc_id", "ascending"), ("text_key", "ascending")]
                )
                yield from output_schema.batches(
                    Block(block_number, sorted_batch).pack()
                )

        self.spark = documents.sparkSession
        self._blocks = materialize(
            prepare_task_input(documents, *carried).mapInArrow(
                serialize_blocks, output_schema.schema
            )
        )
        self.n_bytes = self._blocks.agg(F.sum("n_bytes")).first()[0] or 0

    def map(self, func: Callable[[Block], Columns], ddl: str) -> DataFrame:
        """Apply `func` to each block, without a shuffle."""
        output_schema = OutputSchema(ddl)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in map(Block.unpack, batch["block"], batch["content"]):
                    yield from output_schema.batches(func(block))

        return self._blocks.mapInArrow(process_partition, output_schema.schema)

    def map_with(
        self,
        side_input: DataFrame,
        func: Callable[[Block, pa.Table], Columns],
        ddl: str,
    ) -> DataFrame:
        """Apply `func` to each block and its matching `side_input` rows, if any, cogrouped on `block`."""
        output_schema = OutputSchema(ddl)

        def process_block(serialized: pa.Table, side_rows: pa.Table) -> pa.Table:
            return output_schema.table(
                func(
                    Block.unpack(serialized["block"][0], serialized["content"][0]),
                    side_rows,
                )
            )

        return (
            self._blocks.groupBy("block")
            .cogroup(side_input.groupBy("block"))
            .applyInArrow(process_block, output_schema.schema)
        )
