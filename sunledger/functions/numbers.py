"""Numeric column expressions for missing values, summary statistics and equal-width binning."""

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from sunledger.functions import ColumnOrName, as_column


def all_not_null(*values: ColumnOrName) -> Column:
    """Return true where none of the values is null."""
    return reduce(operator.and_, (as_column(value).isNotNull() for value in values))


def is_present(*values: ColumnOrName) -> Column:
    """Return true where none of the values is null or NaN. Never null, so it is safe to negate."""
    return reduce(
        operator.and_, (all_not_null(value) & ~F.isnan(value) for value in values)
    )


def is_finite(*values: ColumnOrName) -> Column:
    """Return true where none of the values is null, NaN or infinite. Never null, so it is safe to negate.

    Spark orders NaN above infinity, so two comparisons suffice, and both can be pushed down to Parquet scans.
    """
    columns = map(as_column, values)
    return reduce(
        operator.and_,
        (c.isNotNull() & (c > -math.inf) & (c < math.inf) for c in columns),
    )


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace non-finite values with null so that aggregates ignore them."""
    return F.when(is_finite(value), as_column(value))


def has_multiple_values(value: ColumnOrName) -> Column:
    """Return whether a group has more than one distinct value. Unlike a variance check, this has no rounding error."""
    return F.min(value) < F.max(value)


def population_std(value: ColumnOrName) -> Column:
    """Return a group's population standard deviation: exactly 0 if constant, null if there are no values."""
    return F.when(~has_multiple_values(value), 0.0).otherwise(F.stddev_pop(value))


def deterministic_mean(value: ColumnOrName) -> Column:
    """Return a group's mean to 15 decimal places, bit-identical regardless of row order.

    Each value is split into an integer part and two 26-bit fractional parts, each summed as an integer. These
    sums are exact in double precision up to 100 million rows; beyond that only the low-order bits may differ.
    """
    remainder, partial_sums = as_column(value), []
    for scale in (1.0, 2.0**-26, 2.0**-52):
        quantized = F.rint(remainder / scale)
        partial_sums.append(F.sum(quantized) * scale)
        remainder = remainder - quantized * scale
    return sum(partial_sums) / F.count(value)


def round_to_significant_bits(value: ColumnOrName, bits: int) -> Column:
    """Round a finite value to `bits` significant bits using Veltkamp splitting. The rounding is monotonic.

    Values large enough to risk overflow are returned unchanged.
    """
    value = as_column(value).cast("double")
    scaled = value * (2.0 ** (53 - bits) + 1)
    return F.when(F.abs(value) < 2.0**960, scaled - (scaled - value)).otherwise(value)


def bin_range(min_value: Column, max_value: Column) -> tuple[Column, Column]:
    """Return the min and max as binning bounds, padded by 0.5 on each side if they are equal."""
    margin = F.when(min_value == max_value, 0.5).otherwise(0.0)
    return min_value - margin, max_value + margin


def bin_number(
    value: ColumnOrName, lo: ColumnOrName, hi: ColumnOrName, n_bins: int
) -> Column:
    """Return the equal-width bin number, from 1 to `n_bins`. Upper edges are exclusive, except in the last bin."""
    value, lo, hi = map(as_column, (value, lo, hi))
    return F.least(
        F.lit(n_bins), 1 + F.floor(F.try_divide(n_bins * (value - lo), hi - lo))
    ).cast("int")
