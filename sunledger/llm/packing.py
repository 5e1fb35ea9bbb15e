"""Pack documents into training sequences, splitting only those that exceed the sequence length.

`tokenize_and_chunk` splits documents into token chunks, `pack` assigns the chunks to sequences, and
`assemble_sequences` concatenates their tokens. Bin packing uses only the chunk lengths. These are sorted and
distributed round-robin across blocks, so every block has the same length distribution and packs nearly as
well as the whole corpus would.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.errors import ConfigurationError
from sunledger.llm.arrays import (
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    to_binary_array,
)
from sunledger.llm.bin_completion import pack_bins
from sunledger.llm.documents import Columns, map_groups, map_slices
from sunledger.llm.scratch import required_partitions, stored
from sunledger.llm.tokens import BroadcastTokenizer
from sunledger.operators.ordering import with_row_index

BLOCK_PIECES = 8192
SEARCH_STEPS = 30_000


def tokenize_and_chunk(
    documents: DataFrame, capacity: int, end_id: int, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the result into chunks of at most `capacity` tokens.

    The first chunk holds the remainder; all others are full. Each output row has `doc_id`, the zero-based
    chunk index `piece`, its `start` offset in the document, its `length`, and `ids` as little-endian uint32.
    Every input row is treated as a document, even with a null or duplicate id. A null or empty text yields
    one chunk containing only `end_id`. Extra columns are ignored, and empty input yields no rows.
    """
    tokenizer = BroadcastTokenizer(documents.sparkSession, tokenizer_path)

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        ids, n_tokens = tokenizer.encode(batch["text"], end_id)
        n_chunks = -(-n_tokens // capacity)
        doc_idx = counts_to_segment_ids(n_chunks)
        chunk_idx = concat_ranges(0, n_chunks)
        end = n_tokens[doc_idx] - capacity * (n_chunks[doc_idx] - 1 - chunk_idx)
        length = np.minimum(end, capacity)
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": chunk_idx,
            "start": end - length,
            "length": length,
            "ids": to_binary_array(ids, counts_to_offsets(length)),
        }

    return map_slices(
        documents,
        chunk_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _pack_block(block: pa.Table, capacity: int, steps: int) -> Columns:
    """Bin-pack one block's chunk lengths, then assign each slot to a chunk of matching length."""
    block = block.sort_by("position")
    bins = pack_bins(
        np.bincount(block["length"], minlength=capacity + 1).tolist(), capacity, steps
    )
    lengths = np.concatenate(bins)
    bin_sizes = np.array([len(items) for items in bins])
    chunk_ids = np.empty(len(lengths), np.int64)
    chunk_ids[np.argsort(lengths, kind="stable")] = block["piece_id"]
    bin_starts = np.repeat(counts_to_offsets(bin_sizes)[:-1], bin_sizes)
    offsets = counts_to_offsets(lengths)
    return {
        "piece_id": chunk_ids,
        "sequence_id": chunk_ids[bin_starts],
        "offset": offsets[:-1] - offsets[bin_starts],
    }


def pack(
    chunks: DataFrame,
    capacity: int,
    block_pieces: int = BLOCK_PIECES,
    steps: int = SEARCH_STEPS,
) -> DataFrame:
    """Assign each chunk a `sequence_id` and a contiguous `offset`. `length` must be between 1 and `capacity`.

    Existing columns with those two names are replaced; all others pass through. Every row is assigned,
    including duplicates. The search runs for at most `steps` steps per block and is never worse than best-fit
    decreasing. Chunks of equal length are assigned to slots in input order.
    """
    indexed_chunks = stored(
        chunks.drop("sequence_id", "offset").select(
            F.monotonically_increasing_id().alias("piece_id"),
            "length",
            F.struct("*").alias("piece"),
        )
    )
    is_valid = F.coalesce(F.col("length").between(1, capacity), F.lit(False))
    n_invalid, n_partial = indexed_chunks.agg(
        F.count_if(~is_valid), F.count_if(F.col("length") < capacity)
    ).first()
    if n_invalid:
        raise ConfigurationError(
            f"{n_invalid} pieces have no length from 1 to {capacity}."
        )

    partial_chunks = indexed_chunks.filter(F.col("length") < capacity).select(
        "piece_id", "length"
    )
    block_assignments = with_row_index(
        partial_chunks, ["length", "piece_id"], "position"
    ).withColumn(
        "block", F.col("position") % required_partitions(n_partial, block_pieces)
    )
    slots = map_groups(
        block_assignments.repartition(
            required_partitions(n_partial, block_pieces), "block"
        ),
        ["block"],
        lambda block: _pack_block(block, capacity, steps),
        "piece_id long, sequence_id long, offset long",
    )
    # Full-length chunks have no match in `slots`; each becomes its own sequence.
    return indexed_chunks.join(slots, "piece_id", "left").select(
        "piece.*",
        F.coalesce("sequence_id", "piece_id").alias("sequence_id"),
        F.coalesce("offset", F.lit(0)).alias("offset"),
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return each sequence's concatenated `ids`, `doc_ids` and `offsets` from packed `tokenize_and_chunk` rows."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
