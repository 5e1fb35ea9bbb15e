"""Exploratory statistics on the examples: correlations, distribution drift and a persistence baseline."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.columns import FEATURES, LABEL, READING_KEY
from sunledger.functions.metrics import r_squared, residual, rmse, row_count
from sunledger.functions.numbers import is_finite, population_std
from sunledger.functions.times import DAY, shift_time
from sunledger.operators.ordering import cumulative_counts
from sunledger.operators.splits import TimeSplit

VARIABLES = (*FEATURES, LABEL)


def compute_correlations(
    examples: DataFrame, variables: Sequence[str] = VARIABLES
) -> DataFrame:
    """Compute pairwise Pearson correlations in a single pass. The result is null if either variable is constant."""
    stddevs = {name: population_std(name) for name in variables}
    num_rows = row_count()

    def correlate(var_a: str, var_b: str) -> Column:
        corr = F.try_divide(F.covar_pop(var_a, var_b), stddevs[var_a] * stddevs[var_b])
        return F.struct(
            F.lit(var_a).alias("variable_a"),
            F.lit(var_b).alias("variable_b"),
            num_rows,
            corr.alias("r"),
        )

    pairs = F.array(
        *(correlate(var_a, var_b) for var_a, var_b in combinations(variables, 2))
    )
    clamped_corr = F.when(F.abs("r") > 1, F.signum("r")).otherwise(F.col("r"))
    correlations = examples.agg(pairs.alias("pairs")).select(F.inline("pairs"))
    return correlations.withColumn("correlation", clamped_corr).drop("r")


def compute_drift(split: TimeSplit, variables: Sequence[str] = VARIABLES) -> DataFrame:
    """Compute each variable's train and test means, exact Kolmogorov-Smirnov distance, and fraction
    of test values outside the training range. Return no rows if either set is empty.
    """
    split_filters = {"train": split.is_train, "test": ~split.is_train}
    counts = cumulative_counts(
        split.examples.filter(F.lit(split.usable)), variables, split_filters
    )
    value, train_count, test_count, cum_train_count = map(
        F.col, ("value", "train", "test", "train_so_far")
    )
    cdf_distance = F.abs(
        cum_train_count / F.col("train_total")
        - F.col("test_so_far") / F.col("test_total")
    )
    is_out_of_range = (cum_train_count == 0) | (
        cum_train_count - train_count == F.col("train_total")
    )
    return counts.groupBy(F.lit(list(variables))[F.col("place")].alias("variable")).agg(
        (F.sum(value * train_count) / F.sum(train_count)).alias("train_mean"),
        (F.sum(value * test_count) / F.sum(test_count)).alias("test_mean"),
        F.max(cdf_distance).alias("ks_distance"),
        (
            F.sum(F.when(is_out_of_range, test_count).otherwise(0)) / F.sum(test_count)
        ).alias("outside_share"),
    )


def evaluate_persistence_baseline(readings: DataFrame, split: TimeSplit) -> DataFrame:
    """Compute per-plant test metrics for a forecast that repeats each inverter's power from one day earlier.

    History too old to forecast the test period is filtered out before the shuffle. Timestamps are shifted after
    the aggregation, which forces a separate shuffle for the join so that partitions skewed by duplicates can be split.
    """
    forecasts = (
        readings.filter(
            is_finite(LABEL) & (F.col("ts") > shift_time(split.cutoff, -DAY))
        )
        .groupBy(*READING_KEY)
        .agg(F.avg(LABEL).alias("prediction"))
        .withColumn("ts", shift_time("ts", DAY))
    )
    scored = split.test.join(forecasts, list(READING_KEY), "left").withColumn(
        "residual", residual()
    )
    matched_label = F.when(F.col("prediction").isNotNull(), F.col(LABEL))
    return scored.groupBy("plant_id").agg(
        row_count("test_rows"),
        F.count("prediction").alias("forecast_rows"),
        rmse().alias("rmse"),
        r_squared(matched_label).alias("r2"),
    )
