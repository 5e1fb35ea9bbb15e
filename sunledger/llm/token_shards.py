"""Store a tokenised corpus as shards that support reads, counts and searches without a separate index.

Each shard is a single-row, zstd-compressed Parquet file containing a wavelet matrix of its tokens and the ids
and lengths of its documents. Documents are range-partitioned by id, and each task writes consecutive shards.
A shard stores its offset within its partition, and a manifest stores the start of each partition. Together
they give global token positions without a second tokenisation pass or another shuffle.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.errors import MissingInputError
from sunledger.llm.arrays import counts_to_offsets, to_binary_array
from sunledger.llm.documents import (
    Columns,
    OutputSchema,
    ship_library,
    iter_slices,
    prepare_task_input,
)
from sunledger.llm.scratch import PARQUET_OPTIONS, releasing_shuffles
from sunledger.llm.tokens import ID_TYPE, BroadcastTokenizer
from sunledger.llm.wavelet import WaveletMatrix
from sunledger.sources.files import read_metadata, write_note

# Building or decoding a shard takes about 25 bytes of memory per token.
SHARD_TOKENS = 2**22

_SHARD_SCHEMA = (
    "part int, offset long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, "
    "alphabet array<long>, planes array<binary>"
)
_MANIFEST_FILE = "_manifest.json"
_MAX_POSITION = 2**63 - 1
_ACCESS_BATCH_SIZE = 2**16

# (document ids, token count per document, concatenated token ids)
_EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def _batch_into_shards(
    batches: Iterable[_EncodedBatch], shard_tokens: int
) -> Iterator[_EncodedBatch]:
    """Group whole documents into shards, closing each shard once it has at least `shard_tokens` tokens."""
    doc_ids = pa.array([], pa.int64())
    lengths = np.empty(0, np.int64)
    token_ids = np.empty(0, ID_TYPE)
    for batch_doc_ids, batch_lengths, batch_token_ids in batches:
        doc_ids = pa.concat_arrays([doc_ids, batch_doc_ids])
        lengths = np.concatenate([lengths, batch_lengths])
        token_ids = np.concatenate([token_ids, batch_token_ids])
        while len(token_ids) >= shard_tokens:
            offsets = counts_to_offsets(lengths)
            n_docs = int(np.searchsorted(offsets, shard_tokens))
            yield doc_ids[:n_docs], lengths[:n_docs], token_ids[: offsets[n_docs]]
            doc_ids = doc_ids[n_docs:]
            lengths = lengths[n_docs:]
            token_ids = token_ids[offsets[n_docs] :]
    if len(token_ids):
        yield doc_ids, lengths, token_ids


def write_shards(
    documents: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    shard_tokens: int = SHARD_TOKENS,
) -> "TokenShards":
    """Tokenise each text, append `end_id`, and write the token ids to a new directory in ascending `doc_id` order.

    Each row is one document; rows are not deduplicated. A null or empty text encodes to just `end_id`. Null
    ids sort last, and ties on id are broken by a hash of the text. Documents are never split, so a very long
    one produces an oversized shard. Empty input produces a directory with no shards. Extra columns are ignored.
    """
    spark = documents.sparkSession
    tokenizer = BroadcastTokenizer(spark, tokenizer_path)
    output_schema = OutputSchema(_SHARD_SCHEMA)

    def encode_batch(batch: pa.RecordBatch) -> _EncodedBatch:
        token_ids, lengths = tokenizer.encode(batch["text"], end_id)
        return batch["doc_id"], lengths, token_ids

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for doc_ids, lengths, token_ids in _batch_into_shards(
            map(encode_batch, iter_slices(batches)), shard_tokens
        ):
            matrix = WaveletMatrix.of(token_ids)
            shard = {
                "part": TaskContext.get().partitionId(),
                "offset": offset,
                "n_tokens": len(token_ids),
                "doc_ids": doc_ids.to_pylist(),
                "doc_lengths": lengths,
                "alphabet": matrix.alphabet.tolist(),
                "planes": [plane.packed for plane in matrix.planes],
            }
            yield from output_schema.batches(
                {name: [value] for name, value in shard.items()}
            )
            offset += len(token_ids)

    # Salt the range partitioning with the input partition id to avoid skew from heavily duplicated rows.
    sort_keys = [F.asc_nulls_last("doc_id"), "text_key"]
    salted_df = prepare_task_input(documents).withColumn(
        "origin", F.spark_partition_id()
    )
    shards_df = (
        salted_df.repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(build_shards, output_schema.schema)
    )
    with releasing_shuffles(spark):
        shards_df.write.options(**PARQUET_OPTIONS, maxRecordsPerFile=1).parquet(path)

    part_sizes = dict(
        spark.read.schema(_SHARD_SCHEMA)
        .parquet(path)
        .groupBy("part")
        .sum("n_tokens")
        .collect()
    )
    part_starts = accumulate(
        (part_sizes.get(part, 0) for part in range(max(part_sizes, default=0) + 1)),
        initial=0,
    )
    write_note(
        spark,
        f"{path}/{_MANIFEST_FILE}",
        {"end_id": end_id, "part_starts": list(part_starts)},
    )
    return TokenShards(spark, path)


@dataclass(frozen=True)
class _Shard:
    start: int
    doc_ids: pa.Array
    doc_bounds: np.ndarray
    matrix: WaveletMatrix

    @classmethod
    def of(cls, row: pa.StructScalar) -> "_Shard":
        alphabet = row["alphabet"].values.to_numpy().astype(ID_TYPE)
        matrix = WaveletMatrix(alphabet, row["planes"].as_py(), row["n_tokens"].as_py())
        return cls(
            row["start"].as_py(),
            row["doc_ids"].values,
            counts_to_offsets(row["doc_lengths"].as_py()),
            matrix,
        )

    def clip(self, start: int, stop: int) -> tuple[int, int]:
        """Convert a range of corpus positions to shard-local positions, clipped to this shard."""
        return max(start - self.start, 0), min(stop - self.start, self.matrix.length)


class TokenShards:
    """Reader for a directory written by `write_shards`. Positions are zero-based token offsets in the corpus."""

    def __init__(self, spark: SparkSession, path: str):
        manifest = read_metadata(spark, f"{path}/{_MANIFEST_FILE}")
        if not manifest:
            raise MissingInputError(f"{path} holds no finished token shards.")
        ship_library(spark)
        self.end_id = manifest["end_id"]
        self.n_tokens = manifest["part_starts"][-1]
        part_start = F.from_json(F.lit(str(manifest["part_starts"])), "array<long>")[
            F.col("part")
        ]
        self._shards = (
            spark.read.schema(_SHARD_SCHEMA)
            .parquet(path)
            .withColumn("start", part_start + F.col("offset"))
        )

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start` position and token `ids` (packed as little-endian uint32)."""

        def read_documents(shard: _Shard) -> Iterator[Columns]:
            token_ids = to_binary_array(shard.matrix.decode(), shard.doc_bounds)
            yield {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.doc_bounds[:-1],
                "ids": token_ids,
            }

        return _map_shards(
            self._shards, read_documents, "doc_id long, start long, ids binary"
        )

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return the `token` at each `position` in `[start, stop)`."""

        def read_tokens(shard: _Shard) -> Iterator[Columns]:
            local_start, local_stop = shard.clip(start, stop)
            for batch_start in range(local_start, local_stop, _ACCESS_BATCH_SIZE):
                positions = np.arange(
                    batch_start, min(batch_start + _ACCESS_BATCH_SIZE, local_stop)
                )
                yield {
                    "position": shard.start + positions,
                    "token": shard.matrix.access(positions),
                }

        return _map_shards(
            self._overlapping(start, stop), read_tokens, "position long, token long"
        )

    def counts(
        self, tokens: Sequence[int], start: int = 0, stop: int = _MAX_POSITION
    ) -> DataFrame:
        """Return `n_occurrences` in `[start, stop)` for each requested `token`. An empty range returns no rows."""
        unique_tokens = sorted(set(tokens))

        def count_tokens(shard: _Shard) -> Iterator[Columns]:
            yield {
                "token": unique_tokens,
                "n": [
                    shard.matrix.count(token, *shard.clip(start, stop))
                    for token in unique_tokens
                ],
            }

        shard_counts_df = _map_shards(
            self._overlapping(start, stop), count_tokens, "token long, n long"
        )
        return shard_counts_df.groupBy("token").agg(F.sum("n").alias("n_occurrences"))

    def occurrences(self, token: int) -> DataFrame:
        """Return the corpus `position`, `doc_id` and in-document `offset` of each occurrence of `token`."""

        def find_occurrences(shard: _Shard) -> Iterator[Columns]:
            positions = shard.matrix.occurrences(token)
            doc_indices = np.searchsorted(shard.doc_bounds, positions, side="right") - 1
            offsets = positions - shard.doc_bounds[doc_indices]
            yield {
                "position": shard.start + positions,
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": offsets,
            }

        matching_shards_df = self._shards.filter(F.array_contains("alphabet", token))
        return _map_shards(
            matching_shards_df,
            find_occurrences,
            "position long, doc_id long, offset long",
        )

    def _overlapping(self, start: int, stop: int) -> DataFrame:
        shard_end = F.col("start") + F.col("n_tokens")
        return self._shards.filter(
            F.greatest("start", F.lit(start)) < F.least(shard_end, F.lit(stop))
        )


def _map_shards(
    shards_df: DataFrame, func: Callable[[_Shard], Iterator[Columns]], ddl: str
) -> DataFrame:
    output_schema = OutputSchema(ddl)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                for columns in func(_Shard.of(row)):
                    yield from output_schema.batches(columns)

    return shards_df.mapInArrow(map_partition, output_schema.schema)
