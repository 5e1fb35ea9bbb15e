"""Chronological train/test splits. All plants share one cutoff to prevent leakage of future data."""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.columns import INVERTER_KEY
from sunledger.errors import NotEnoughDataError
from sunledger.functions.metrics import row_count
from sunledger.functions.times import DAY, period_number
from sunledger.operators.ordering import (
    RANK_ERROR,
    running_totals,
    approximate_quantiles,
)
from sunledger.session import materialize_as_parquet

# Training set percentages: the baseline, the sensitivity sweep, and the bounds for any cutoff.
BASELINE_PCT = 80
SWEEP_PCTS = (30, 40, 50, 60, 70)
MIN_PCT, MAX_PCT = 1, 99

NUM_FOLDS = 5

_DAY_PARTITION_COLUMN = "day_no"


def materialize_by_date(examples: DataFrame) -> DataFrame:
    """Materialize the examples partitioned by date, so train and test reads can prune partitions."""
    return materialize_as_parquet(
        examples.withColumn(_DAY_PARTITION_COLUMN, period_number("ts", DAY)),
        [_DAY_PARTITION_COLUMN],
    )


def materialize_for_single_fit(examples: DataFrame) -> DataFrame:
    """Materialize the columns needed for one fit. It reads most dates, so partitioning is not worth a shuffle."""
    return materialize_as_parquet(examples.drop(*INVERTER_KEY))


def _clamp_train_pct(train_pct: int) -> int:
    return min(max(train_pct, MIN_PCT), MAX_PCT)


def exact_cutoffs(examples: DataFrame, train_pcts: Sequence[int]) -> DataFrame:
    """Return the exact cutoff and the train and test row counts for each training percentage.

    The cutoff is the earliest timestamp with at least that percentage of rows at or before it, or null for
    empty input. Row counts are aggregated by timestamp before sorting.
    """
    running_counts = running_totals(
        examples.groupBy("ts").agg(row_count("rows")), ["ts"], ["rows"]
    )
    total_rows = F.coalesce(F.max("rows_total"), F.lit(0))

    def build_cutoff_struct(train_pct: int) -> Column:
        reaches_pct = F.col("rows_so_far") * 100 >= F.col(
            "rows_total"
        ) * _clamp_train_pct(train_pct)
        train_rows = F.coalesce(
            F.min(F.when(reaches_pct, F.col("rows_so_far"))), F.lit(0)
        )
        return F.struct(
            F.lit(train_pct).alias("train_pct"),
            F.min(F.when(reaches_pct, F.col("ts"))).alias("cutoff"),
            train_rows.alias("train_rows"),
            (total_rows - train_rows).alias("test_rows"),
        )

    return running_counts.agg(
        F.array(*map(build_cutoff_struct, train_pcts)).alias("cuts")
    ).select(F.inline("cuts"))


def approximate_cutoffs(
    examples: DataFrame,
    train_pcts: Sequence[int] = (*SWEEP_PCTS, BASELINE_PCT),
    rank_error: float = RANK_ERROR,
) -> DataFrame:
    """Estimate the cutoff for each training percentage to within `rank_error`, in a single pass."""
    probabilities = [_clamp_train_pct(train_pct) / 100 for train_pct in train_pcts]
    quantiles = examples.agg(
        approximate_quantiles("ts", probabilities, rank_error).alias("times"),
        row_count(),
    )
    return quantiles.select(
        F.posexplode("times").alias("place", "cutoff"), "row_count"
    ).select(
        F.lit(list(train_pcts))[F.col("place")].alias("train_pct"),
        "cutoff",
        F.col("row_count").alias("example_rows"),
    )


def build_split_plan(
    examples: DataFrame,
    baseline_pct: int = BASELINE_PCT,
    sweep_pcts: Sequence[int] = SWEEP_PCTS,
) -> DataFrame:
    """Describe each split without fitting a model. A split is `usable` if its train and test sets are non-empty."""
    train_pct = F.col("train_pct")
    return exact_cutoffs(examples, sorted({baseline_pct, *sweep_pcts})).select(
        train_pct,
        F.when(train_pct == baseline_pct, "baseline").otherwise("sweep").alias("run"),
        F.format_string("%d-%d", train_pct, 100 - train_pct).alias("split_label"),
        "cutoff",
        "train_rows",
        "test_rows",
        ((F.col("train_rows") > 0) & (F.col("test_rows") > 0)).alias("usable"),
    )


@dataclass(frozen=True, eq=False)
class TimeSplit:
    """A train/test split at a cutoff timestamp. Rows exactly at the cutoff belong to the training set."""

    examples: DataFrame
    train_pct: int
    cutoff_micros: int | None
    train_rows: int
    test_rows: int

    @property
    def cutoff(self) -> Column:
        return F.timestamp_micros(F.lit(self.cutoff_micros).cast("long"))

    @property
    def is_train(self) -> Column:
        return (F.col("ts") <= self.cutoff) & self._on_dates(operator.le)

    @property
    def is_test(self) -> Column:
        return (F.col("ts") > self.cutoff) & self._on_dates(operator.ge)

    @property
    def train(self) -> DataFrame:
        return self.examples.filter(self.is_train)

    @property
    def test(self) -> DataFrame:
        return self.examples.filter(self.is_test)

    @property
    def usable(self) -> bool:
        return self.train_rows > 0 and self.test_rows > 0

    def with_side(self) -> DataFrame:
        return self.examples.withColumn(
            "side", F.when(self.is_train, "train").otherwise("test")
        )

    def require_both_sides(self) -> None:
        if not self.usable:
            raise NotEnoughDataError(
                f"The {self.train_pct}% split has an empty side: "
                f"{self.train_rows} train and {self.test_rows} test examples."
            )

    def _on_dates(self, compare: Callable[[Column, Column], Column]) -> Column:
        """Build the partition filter for `materialize_by_date` output, which the optimizer cannot infer from `ts`."""
        if _DAY_PARTITION_COLUMN not in self.examples.columns:
            return F.lit(True)
        return compare(F.col(_DAY_PARTITION_COLUMN), period_number(self.cutoff, DAY))


def split_by_time_percentiles(
    examples: DataFrame, train_pcts: Sequence[int]
) -> list[TimeSplit]:
    """Return one split per percentage, in the order given. Every action on a train or test set rereads `examples`."""
    cutoff_rows = (
        exact_cutoffs(examples, train_pcts)
        .withColumn("cutoff", F.unix_micros("cutoff"))
        .collect()
    )
    splits_by_pct = {row.train_pct: TimeSplit(examples, *row) for row in cutoff_rows}
    return [splits_by_pct[train_pct] for train_pct in train_pcts]


def split_by_time(examples: DataFrame, train_pct: int = BASELINE_PCT) -> TimeSplit:
    return split_by_time_percentiles(examples, [train_pct])[0]


@dataclass(frozen=True, eq=False)
class TimeBlock:
    """A contiguous time block, numbered from 1, with filters and counts for the rows before, in and after it."""

    number: int
    is_earlier: Column
    is_inside: Column
    is_later: Column
    earlier_rows: int
    rows: int
    later_rows: int


def build_time_blocks(
    examples: DataFrame, num_blocks: int = NUM_FOLDS
) -> list[TimeBlock]:
    """Build time blocks of about equal row count. Rows sharing a timestamp stay together, so a block can be empty."""
    splits = split_by_time_percentiles(
        examples, [100 * block_no // num_blocks for block_no in range(1, num_blocks)]
    )
    total_rows = splits[0].train_rows + splits[0].test_rows
    row_offsets = [0, *(split.train_rows for split in splits), total_rows]
    up_to_cutoff = [F.lit(False), *(split.is_train for split in splits), F.lit(True)]
    after_cutoff = [F.lit(True), *(split.is_test for split in splits), F.lit(False)]
    return [
        TimeBlock(
            i + 1,
            up_to_cutoff[i],
            after_cutoff[i] & up_to_cutoff[i + 1],
            after_cutoff[i + 1],
            start,
            end - start,
            total_rows - end,
        )
        for i, (start, end) in enumerate(pairwise(row_offsets))
    ]
