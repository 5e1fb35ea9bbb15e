"""MinHash signatures and exact shingle sets for lines, computed with built-in Spark expressions.

Each signature bin has its own hash function and stores its minimum over the line's shingles. The bins are
therefore independent even with few shingles, and recall does not depend on line length.
"""

import random
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Lines are shingled as UTF-32, whose fixed width gives constant-time access to any character.
_CHAR_BYTES = 4

# Each bin permutes hashes of this width with an odd multiplier. Overflow is intentional and wraps around.
_HASH_BITS = 32

# Subtracted from unsigned hashes to store them as signed integers. An odd multiplier preserves this offset.
_OFFSET = 2 ** (_HASH_BITS - 1)

# Updating a bin's running minimum costs far more than permuting a hash, so each row batches this many shingles.
# At about 48 or more, the generated hashing code is too large for the JVM to compile.
_SHINGLES_PER_ROW = 32

# Percentage points by which bin agreement may fall below the threshold (over four standard deviations).
_AGREEMENT_SLACK_PCT = 30

# Shingles are bucketed into the 64-bit words of a parity bitmap in two steps, each using this many hash bits.
_BUCKET_BITS = 2
_PARITY_COLUMNS = tuple(f"parity_{word}" for word in range(2 ** (2 * _BUCKET_BITS)))

_ANSI_SETTING = "spark.sql.ansi.enabled"


@dataclass(frozen=True)
class LineSimilarity:
    """MinHash LSH matcher for lines whose shingle sets have a Jaccard similarity of at least `threshold_pct`.

    With the default banding, about 99.5% of pairs exactly at the threshold become candidates, as do over 99.99%
    of pairs with a similarity of 0.9, regardless of line length.
    """

    shingle_chars: int = 7
    threshold_pct: int = 80
    bands: int = 10
    band_rows: int = 4

    @property
    def bins(self) -> int:
        return self.bands * self.band_rows

    @property
    def _sketch_bits(self) -> int:
        """Number of bits per bin in a sketch. All bands of a row are packed into one 64-bit integer."""
        return min(6, 63 // self.bands)

    def signatures(self, lines: DataFrame) -> DataFrame:
        """Compute a signature for each distinct `key` whose `line` has a shingle: its occurrence count (`copies`),
        one hash per LSH band (`bands`), and a `sketch` with the low bits of every bin.
        """
        utf32 = F.col("wide")
        slots = range(_SHINGLES_PER_ROW)
        bands = range(self.bands)
        rows = range(self.band_rows)
        bits = self._sketch_bits

        # A line's last batch is padded with its last shingle, which does not affect the minima.
        def hash_shingle(slot: int) -> Column:
            start = F.least(F.col("start") + slot * _CHAR_BYTES, "last_start")
            unsigned = F.shiftrightunsigned(
                self._shingle_at(utf32, start), 64 - _HASH_BITS
            )
            return (unsigned - _OFFSET).cast("int").alias(f"hash_{slot}")

        # A 32-bit product needs no mask. The JVM computes the minimum faster after widening to bigint.
        def compute_minhash(band: int, row: int) -> Column:
            multiplier = (
                random.Random(band * self.band_rows + row).getrandbits(_HASH_BITS - 1)
                | 1
            )
            permuted = ", ".join(
                f"bigint(hash_{slot} * {multiplier})" for slot in slots
            )
            return F.expr(f"min(least({permuted})) + {_OFFSET}L AS min_{band}_{row}")

        def hash_band(band: int) -> Column:
            return F.xxhash64(F.lit(band), *(f"min_{band}_{row}" for row in rows))

        def pack_bins(row: int) -> Column:
            bins = (
                f"shiftleft(min_{band}_{row} & {2**bits - 1}, {band * bits})"
                for band in bands
            )
            return F.expr(" | ".join(bins)).alias(f"col{row + 1}")

        batches = (
            lines.filter(self.has_shingle("line"))
            .groupBy("key")
            .agg(F.count("*").alias("copies"), F.first("line").alias("line"))
            .select("key", "copies", _encode_utf32("line").alias("wide"))
            .withColumn("last_start", self._last_start(utf32))
            .withColumn("start", F.explode(self._starts(utf32, _SHINGLES_PER_ROW)))
        )
        # The lines are already partitioned by key, so aggregating their shingles needs no shuffle.
        with _wrapping_arithmetic(lines.sparkSession):
            hashes = batches.select("key", "copies", *map(hash_shingle, slots))
            minhashes = hashes.groupBy("key", "copies").agg(
                *(compute_minhash(band, row) for band in bands for row in rows)
            )
        sketch = F.struct(*map(pack_bins, rows)).alias("sketch")
        return minhashes.select(
            "key", "copies", F.array(*map(hash_band, bands)).alias("bands"), sketch
        )

    def has_shingle(self, line_col: str) -> Column:
        """Check whether a line is long enough for a shingle, without computing its full length."""
        return F.substring(line_col, self.shingle_chars, 1) != ""

    def may_link(self, left_sketch: str, right_sketch: str) -> Column:
        """Check whether two sketches agree in enough bins to justify an exact comparison."""
        lsb_mask = sum(1 << band * self._sketch_bits for band in range(self.bands))
        msb_mask = lsb_mask << self._sketch_bits - 1
        lower_mask = msb_mask - lsb_mask

        # The addition carries a difference in any lower bit of a bin into its most significant bit.
        def count_differing_bins(field: str) -> str:
            xor_expr = f"({left_sketch}.{field} ^ {right_sketch}.{field})"
            return f"bit_count(((({xor_expr} & {lower_mask}L) + {lower_mask}L) | {xor_expr}) & {msb_mask}L)"

        n_differing = F.expr(
            " + ".join(
                count_differing_bins(f"col{row + 1}") for row in range(self.band_rows)
            )
        )
        return (
            100 * n_differing
            <= (100 - self.threshold_pct + _AGREEMENT_SLACK_PCT) * self.bins
        )

    def shingle_set(self, line_col: str) -> Column:
        def hash_shingles(utf32: Column) -> Column:
            return F.transform(
                self._starts(utf32), lambda start: self._shingle_at(utf32, start)
            )

        # Pass the bytes as a lambda argument so they are read in place. A binary column would be copied per shingle.
        return F.array_distinct(
            F.transform(F.array(_encode_utf32(line_col)), hash_shingles)[0]
        )

    def links(
        self, left_shingles: str, right_shingles: str, total_size: Column
    ) -> Column:
        """Check whether two shingle sets, whose sizes sum to `total_size`, meet the similarity threshold.

        Only the symmetric difference of the sets matters, so callers may instead pass each set's symmetric
        difference from any common reference set.
        """
        n_left_only = F.size(F.array_except(left_shingles, right_shingles)).cast("long")
        return self._allows(
            2 * n_left_only + F.size(right_shingles) - F.size(left_shingles), total_size
        )

    def parities(self, shingles_col: str) -> dict[str, Column]:
        """Build a parity bitmap in which each shingle of a set flips one bit (Sandes, Teodoro and Melo, 2020).

        The bitmap is only selective when it has several times as many bits as the sets have differing shingles.
        """

        def bucket_hashes(hashes: str, shift: int) -> str:
            mask = 2**_BUCKET_BITS - 1 << shift
            buckets = (
                f"filter({hashes}, s -> s & {mask}L = {bucket << shift}L)"
                for bucket in range(2**_BUCKET_BITS)
            )
            return f"array({', '.join(buckets)})"

        parity = "aggregate(word, 0L, (bits, s) -> bits ^ shiftleft(1L, int(shiftrightunsigned(s, 58))))"
        words = f"transform({bucket_hashes('hand', _BUCKET_BITS)}, word -> {parity})"
        bitmap = F.expr(
            f"flatten(transform({bucket_hashes(shingles_col, 0)}, hand -> {words}))"
        )

        # Array bounds checks would make the generated code for a join on all words too large for the JVM to compile.
        def to_struct(bitmap_words: Column) -> Column:
            return F.struct(
                *(
                    bitmap_words[index].alias(name)
                    for index, name in enumerate(_PARITY_COLUMNS)
                )
            )

        return {"parities": F.transform(F.array(bitmap), to_struct)[0]}

    def parities_allow(self, left: str, right: str, total_size: Column) -> Column:
        """Check whether the `parities` bitmaps on the two sides of a join allow a match.

        There are no false negatives: the bitmaps' Hamming distance is a lower bound on the number of differing shingles.
        """
        hamming_expr = " + ".join(
            f"bit_count({left}.parities.{name} ^ {right}.parities.{name})"
            for name in _PARITY_COLUMNS
        )
        return self._allows(F.expr(hamming_expr), total_size)

    def _allows(self, n_differing: Column, total_size: Column) -> Column:
        return (100 + self.threshold_pct) * n_differing.cast("long") <= (
            100 - self.threshold_pct
        ) * total_size.cast("long")

    def _last_start(self, utf32: Column) -> Column:
        return F.length(utf32) - _CHAR_BYTES * self.shingle_chars + 1

    def _starts(self, utf32: Column, step: int = 1) -> Column:
        return F.sequence(F.lit(1), self._last_start(utf32), F.lit(step * _CHAR_BYTES))

    def _shingle_at(self, utf32: Column, start: Column) -> Column:
        return F.xxhash64(F.substring(utf32, start, _CHAR_BYTES * self.shingle_chars))


@contextmanager
def _wrapping_arithmetic(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable ANSI mode so that expressions built in this context wrap on integer overflow.

    An expression retains the mode it was built in, so no job runs under the changed setting.
    """
    original_value = spark.conf.get(_ANSI_SETTING)
    spark.conf.set(_ANSI_SETTING, "false")
    try:
        yield
    finally:
        spark.conf.set(_ANSI_SETTING, original_value)


def _encode_utf32(line_col: str) -> Column:
    return F.encode(line_col, "UTF-32")
