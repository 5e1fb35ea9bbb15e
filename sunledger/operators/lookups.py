"""Helpers for joining per-group aggregates back to their source rows."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.session import checkpoint

BROADCAST_BYTE_LIMIT = 16 * 2**20

# Maximum Bloom filter size in 64-bit words, giving a 1% false positive rate for ten million keys.
FILTER_WORDS = 2**21


def _estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate the size in bytes of a row of numeric, string and numeric array columns."""
    row_bytes = F.lit(8 * (1 + len(rows.columns)))
    for name, dtype in rows.dtypes:
        if dtype == "string":
            row_bytes += F.zeroifnull(F.octet_length(name))
        elif dtype.startswith("array"):
            row_bytes += 8 * F.zeroifnull(F.array_size(name))
    return row_bytes


class LookupTable:
    """A checkpointed table with one row per key, whose measured size determines the join strategy.

    Spark cannot predict the cardinality of an aggregate, so it would shuffle the large side of the
    join by a key that may have only two values. Measuring first lets a small lookup be broadcast; a large
    one uses a shuffle join, where adaptive query execution splits skewed partitions.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        broadcast_bytes: int = BROADCAST_BYTE_LIMIT,
    ):
        self.rows = checkpoint(rows)
        size_bytes, null_key_count = self.rows.agg(
            F.zeroifnull(F.sum(_estimate_row_bytes(self.rows))),
            F.count_if(F.isnull(keys[0])),
        ).first()
        self.is_empty = size_bytes == 0
        self._broadcast = size_bytes <= broadcast_bytes
        self._aliases = {key: f"_lookup_{key}" for key in keys}
        # Spark has a faster hash table for a single integer key, but a null-safe join expands it into two keys.
        has_single_bigint_key = [
            dtype for name, dtype in self.rows.dtypes if name in keys
        ] == ["bigint"]
        self._plain_equality = has_single_bigint_key and not null_key_count

    def join_to(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join the lookup to `rows` on its keys, using null-safe equality."""
        lookup_df = self.rows.withColumnsRenamed(self._aliases)
        if self._broadcast:
            lookup_df = F.broadcast(lookup_df)
        equals = (
            operator.eq
            if self._plain_equality
            else lambda key, alias: key.eqNullSafe(alias)
        )
        conditions = (
            equals(F.col(key), F.col(alias)) for key, alias in self._aliases.items()
        )
        return rows.join(lookup_df, reduce(operator.and_, conditions), how).drop(
            *self._aliases.values()
        )


class KeyBloomFilter:
    """A Bloom filter over a DataFrame's keys. Its size is bounded, so it is broadcast regardless of key count."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        key_hash = F.xxhash64(*keys)
        self._word = F.shiftrightunsigned(key_hash, 18) % FILTER_WORDS
        bit_positions = (
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in (0, 6, 12)
        )
        bits = (
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in bit_positions
        )
        self._mask = reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
        self._words = checkpoint(
            rows.groupBy(self._word.alias("_word")).agg(
                F.bit_or(self._mask).alias("_bits")
            )
        )

    def divide(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into possible matches and definite non-matches. Key types must match the filter's."""
        joined_df = rows.join(
            F.broadcast(self._words), self._word == F.col("_word"), "left"
        )
        may_match = F.col("_bits").bitwiseAND(self._mask).eqNullSafe(self._mask)
        return joined_df.filter(may_match).drop("_word", "_bits"), joined_df.filter(
            ~may_match
        ).drop("_word", "_bits")


def find_skewed_keys(
    rows: DataFrame, keys: Sequence[str], max_rows: int
) -> LookupTable:
    """Return a lookup of the keys that have more than `max_rows` rows."""
    return LookupTable(
        rows.groupBy(*keys).count().filter(F.col("count") > max_rows).select(*keys),
        keys,
    )
