"""Document scoring with a Bloom filter n-gram model and an exact unigram baseline.

A text is tokenised into its words, with A-Z lowercased, plus an end token; a null or empty text has only the end
token. Every row is used in training and scored, including duplicates and rows with a null id. Extra columns are
ignored. A model trained on an empty table has an empty vocabulary and gives every text a log probability of 0.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    combine_hashes,
    segment_sums,
)
from sunledger.llm.bloom import EMPTY_FILTER, BloomFilterArray, LogFrequencyCode
from sunledger.llm.census import Census, Entries, expand_replies, tally
from sunledger.llm.corpus import Block, Corpus
from sunledger.llm.documents import Columns, text_or_empty
from sunledger.llm.scratch import stored
from sunledger.llm.words import LOWER_CASE, Words

# Pseudocount added to every token's count, including out-of-vocabulary tokens.
SMOOTHING_PSEUDOCOUNT = 0.1

BROADCAST_BYTES = 128 * 2**20

# Text block size for n-gram tasks, kept small because each word produces several n-grams.
NGRAM_BLOCK_BYTES = 2 * 2**20

# A corpus's probes are twice the size of its text, so they are shuffled to the shards in this many passes.
PROBE_PASSES = 2

_END_TOKEN_HASH = GOLDEN_RATIO_64

_SHARD_SCHEMA = "bits binary, n_bytes long, n_tokens long, n_types long"

# The two lowest bits of an n-gram's key store n - 1.
_LENGTH_MASK = 3

# Assumed maximum fraction of distinct words in a slice, used to size a vocabulary's buckets.
_DISTINCT_RATIO = 0.4


def _hash_tokens(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all tokens and the token count of each text."""
    words = Words(texts, LOWER_CASE)
    return np.insert(words.hashes, words.bounds[1:], _END_TOKEN_HASH), words.counts + 1


def _lag_values(values: np.ndarray, lengths: np.ndarray, fill_value) -> np.ndarray:
    """Return the previous token's value for each token, using `fill_value` at the start of each text."""
    shifted = np.roll(values, 1)
    shifted[counts_to_offsets(lengths)[:-1]] = fill_value
    return shifted


def _total_text_bytes(documents: DataFrame) -> int:
    return documents.agg(F.sum(F.octet_length(text_or_empty()))).first()[0] or 0


@dataclass(frozen=True)
class Vocabulary:
    """Total and distinct token counts of a model's training data."""

    n_tokens: int
    n_types: int

    @classmethod
    def of(cls, shards: DataFrame) -> "Vocabulary":
        return cls(
            *(
                total or 0
                for total in shards.agg(F.sum("n_tokens"), F.sum("n_types")).first()
            )
        )

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Return additively smoothed probabilities, with one extra type for all out-of-vocabulary tokens."""
        return (counts + SMOOTHING_PSEUDOCOUNT) / (
            self.n_tokens + SMOOTHING_PSEUDOCOUNT * (self.n_types + 1)
        )


class UnigramModel:
    """Unigram model with exact token counts. The counts stay sharded, and scoring sends lookups to the shards."""

    def __init__(self, training_docs: DataFrame):
        def build_shard(keys: np.ndarray, counts: np.ndarray) -> dict:
            stats = {"n_tokens": counts.sum(), "n_types": len(keys)}
            return {"tokens": keys.tobytes(), "counts": counts.tobytes(), **stats}

        self._census = Census.sized_for(
            _total_text_bytes(training_docs), _DISTINCT_RATIO, np.uint64
        )
        schema = "tokens binary, counts binary, n_tokens long, n_types long"
        self._shards = stored(
            self._census.count(
                training_docs, lambda texts: _hash_tokens(texts)[0], build_shard, schema
            )
        )
        self.vocabulary = Vocabulary.of(self._shards)

    def score(self, corpus: Corpus) -> DataFrame:
        """Return each row's `row_id`, `doc_id`, `n_tokens`, `n_known` (in-vocabulary tokens) and log10 `score`."""
        vocabulary = self.vocabulary

        def look_up_counts(keys: np.ndarray, shard: dict) -> np.ndarray:
            if not shard:
                return np.zeros(len(keys), np.int64)
            tokens = np.frombuffer(shard["tokens"], np.uint64)
            counts = np.frombuffer(shard["counts"], np.int64)
            indices = np.minimum(np.searchsorted(tokens, keys), len(tokens) - 1)
            return np.where(tokens[indices] == keys, counts[indices], 0)

        def score_block(block: Block, replies: pa.Table) -> Columns:
            tokens, lengths = _hash_tokens(block.texts)
            counts = expand_replies(replies, tokens, np.int64)
            return {
                "row_id": block.row_ids,
                "doc_id": block.rows["doc_id"],
                "n_tokens": lengths,
                "n_known": segment_sums(counts > 0, lengths),
                "score": segment_sums(
                    np.log10(vocabulary.probabilities(counts)), lengths
                ),
            }

        requests = self._census.ask(
            corpus, lambda block: tally(_hash_tokens(block.texts)[0])
        )
        replies = self._census.look_up(requests, self._shards, look_up_counts)
        schema = "row_id long, doc_id long, n_tokens long, n_known long, score double"
        return corpus.map_with(replies, score_block, schema)


@dataclass(frozen=True)
class NgramConfig:
    """Order, pruning and smoothing settings for an n-gram model.

    `weights` has one entry per n-gram order, from 2 up to at most 4. The relative frequency at each order is
    interpolated with the lower-order estimate, using a weight that reaches half its full value once the
    context has been seen `half_trust` times. By default every n-gram is added to the filter. A higher
    `min_count` prunes rare n-grams of order 2 and above; their probability mass is dropped rather than
    redistributed to lower orders.
    """

    weights: tuple[float, ...] = (0.4, 0.1)
    half_trust: float = 20.0
    min_count: int = 1
    code: LogFrequencyCode = LogFrequencyCode()

    def keys(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys of the n-grams ending at each token (one row per order) and each text's token count.

        The end token also serves as the start-of-text context, since it occurs exactly once per text.
        """
        tokens, lengths = _hash_tokens(texts)
        hashes = [tokens]
        for _ in self.weights:
            hashes.append(
                combine_hashes(
                    _lag_values(hashes[-1], lengths, _END_TOKEN_HASH), tokens
                )
            )
        return (
            np.array(
                [
                    row_hashes & ~np.uint64(_LENGTH_MASK) | row
                    for row, row_hashes in enumerate(hashes)
                ]
            ),
            lengths,
        )

    def shard(self, keys: np.ndarray, counts: np.ndarray) -> dict:
        unigram_counts = counts[keys & _LENGTH_MASK == 0]
        bits = self.code.build(
            keys, self.code.levels_of(counts), self._lowest_levels(keys)
        )
        return {
            "bits": bits,
            "n_bytes": len(bits),
            "n_tokens": unigram_counts.sum(),
            "n_types": len(unigram_counts),
        }

    def levels_in(
        self, filters: BloomFilterArray, filter_indices: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        return self.code.probe(filters, filter_indices, keys, self._lowest_levels(keys))

    def levels_in_shard(self, keys: np.ndarray, shard: dict) -> np.ndarray:
        return self.levels_in(
            BloomFilterArray([shard.get("bits", EMPTY_FILTER)]),
            np.zeros(len(keys), np.int32),
            keys,
        )

    def log_probabilities(
        self, levels: np.ndarray, lengths: np.ndarray, vocabulary: Vocabulary
    ) -> np.ndarray:
        """Compute each text's log10 probability from the quantised count levels of its `keys`."""
        counts = np.minimum(self.code.counts_of(levels[0]), vocabulary.n_tokens)
        n_texts = counts[-1]
        probabilities = vocabulary.probabilities(counts)
        for weight, order_levels in zip(self.weights, levels[1:]):
            context_counts = _lag_values(counts, lengths, n_texts)
            # An n-gram cannot be more frequent than its prefix or suffix, which rules out most false positives.
            counts = np.minimum(
                self.code.counts_of(order_levels), np.minimum(counts, context_counts)
            )
            probabilities += (
                weight
                * (counts - context_counts * probabilities)
                / (context_counts + self.half_trust)
            )
        return segment_sums(np.log10(probabilities), lengths)

    def _lowest_levels(self, keys: np.ndarray) -> np.ndarray:
        return np.where(
            keys & _LENGTH_MASK == 0, np.uint8(1), self.code.levels_of(self.min_count)
        )


class BloomModel:
    """N-gram model that stores quantised training counts in a log-frequency Bloom filter.

    Each shard of the filter is sized to its contents, so the filter grows with the corpus at a constant
    error rate. `n_bytes` is its total size.

    To train on and score the same table, pass a `trains` predicate that selects the training rows. All rows are then
    stored as the model's `corpus`, and its n-grams are shuffled only once: each shard is probed as soon as it is built.
    """

    def __init__(
        self,
        documents: DataFrame,
        config: NgramConfig | None = None,
        trains: Column | None = None,
    ):
        config = self._ngrams = config or NgramConfig()
        training_docs = documents if trains is None else documents.filter(trains)
        census = self._census = Census.sized_for(
            _total_text_bytes(training_docs), len(config.weights)
        )
        if trains is None:
            shards = census.count(
                training_docs,
                lambda texts: config.keys(texts)[0],
                config.shard,
                _SHARD_SCHEMA,
                NGRAM_BLOCK_BYTES,
            )
            self.corpus, self._shards = None, stored(shards)
        else:
            extra_columns = [trains.eqNullSafe(True).alias("trains")]
            self.corpus = Corpus(
                documents, block_bytes=NGRAM_BLOCK_BYTES, carried=extra_columns
            )
            shards_with_replies = reduce(
                DataFrame.unionByName, map(self._build_and_probe, range(PROBE_PASSES))
            )
            self._shards = shards_with_replies.filter(F.isnotnull("n_bytes")).drop(
                "block", "replies"
            )
            self._own_replies = shards_with_replies.select("block", "bucket", "replies")
        self.vocabulary = Vocabulary.of(self._shards)
        self.n_bytes = self._shards.agg(F.sum("n_bytes")).first()[0] or 0

    def _build_and_probe(self, pass_index: int) -> DataFrame:
        """Build the shards for one pass, along with their lookup replies for every block of the model's corpus."""
        config, census = self._ngrams, self._census

        def build_request(block: Block) -> Entries:
            keys, lengths = config.keys(block.texts)
            in_pass = census.bucket_of(keys) % PROBE_PASSES == pass_index
            is_training = np.repeat(
                block.rows["trains"].to_numpy(zero_copy_only=False), lengths
            )
            unique_keys, counts = tally(keys[in_pass])
            held_out_keys, held_out_counts = tally(keys[in_pass & ~is_training])
            counts[np.searchsorted(unique_keys, held_out_keys)] -= held_out_counts
            return unique_keys, counts

        requests = census.ask(self.corpus, build_request)
        return stored(
            census.count_and_look_up(
                requests, config.shard, config.levels_in_shard, _SHARD_SCHEMA
            )
        )

    def score(
        self, corpus: Corpus, broadcast_bytes: int = BROADCAST_BYTES
    ) -> DataFrame:
        """Return each row's `row_id`, `doc_id`, `n_tokens` and `score` (the text's log10 probability).

        The model's own corpus reuses the replies computed during training. For any other corpus, a filter of up to
        `broadcast_bytes` is broadcast to avoid a shuffle. A larger filter stays sharded and the probes are shuffled
        to it. All three paths produce the same scores.
        """
        config = self._ngrams
        vocabulary = self.vocabulary
        census = self._census
        schema = "row_id long, doc_id long, n_tokens long, score double"

        def score_block(
            block: Block, levels: np.ndarray, lengths: np.ndarray
        ) -> Columns:
            scores = config.log_probabilities(levels, lengths, vocabulary)
            return {
                "row_id": block.row_ids,
                "doc_id": block.rows["doc_id"],
                "n_tokens": lengths,
                "score": scores,
            }

        def score_from_replies(block: Block, replies: pa.Table) -> Columns:
            keys, lengths = config.keys(block.texts)
            return score_block(block, expand_replies(replies, keys, np.uint8), lengths)

        def probe_shards(pass_index: int) -> DataFrame:
            def build_request(block: Block) -> Entries:
                keys = config.keys(block.texts)[0]
                return tally(keys[census.bucket_of(keys) % PROBE_PASSES == pass_index])

            pass_shards = self._shards.filter(
                F.col("bucket") % PROBE_PASSES == pass_index
            )
            # Materialise the replies to free the disk space used by the much larger requests before the next shuffle.
            return stored(
                census.look_up(
                    census.ask(corpus, build_request),
                    pass_shards,
                    config.levels_in_shard,
                )
            )

        if corpus is self.corpus:
            return corpus.map_with(self._own_replies, score_from_replies, schema)
        if self.n_bytes > broadcast_bytes:
            replies = reduce(
                DataFrame.unionByName, map(probe_shards, range(PROBE_PASSES))
            )
            return corpus.map_with(replies, score_from_replies, schema)

        shards = dict(self._shards.select("bucket", "bits").toLocalIterator())
        filters = BloomFilterArray(
            [shards.pop(bucket, EMPTY_FILTER) for bucket in range(census.buckets)]
        )
        broadcast_filters = corpus.spark.sparkContext.broadcast(filters)

        def probe_filters(keys: np.ndarray) -> np.ndarray:
            unique, inverse = np.unique(keys, return_inverse=True)
            return config.levels_in(
                broadcast_filters.value,
                census.bucket_of(unique),
                unique.astype(census.key_type),
            )[inverse]

        def score_from_filter(block: Block) -> Columns:
            keys, lengths = config.keys(block.texts)
            return score_block(
                block, np.array([probe_filters(row) for row in keys]), lengths
            )

        return corpus.map(score_from_filter, schema)
