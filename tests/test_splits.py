from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sunledger.errors import NotEnoughDataError
from sunledger.operators import splits, statistics
from sunledger.queries import inputs, preparation
from tests.comparison import (
    assert_approx_quantile,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
)
from tests.tables import make_timestamp, make_df


def timestamp_at_minute(minute: int):
    return make_timestamp("03-01 00:00") + timedelta(minutes=minute)


def examples(spark, minutes):
    return make_df(
        spark,
        "ts timestamp, x double",
        [(timestamp_at_minute(minute), minute) for minute in minutes],
    )


def test_rows_at_cutoff_go_to_train_set(spark):
    split = splits.split_by_time(examples(spark, [1, 2, 2, 2, 3]), train_pct=50)
    assert (split.train_rows, split.test_rows) == (4, 1)
    assert_same_rows(
        split.with_side().select("x", "side").distinct(),
        [(1.0, "train"), (2.0, "train"), (3.0, "test")],
    )


def test_single_timestamp_yields_empty_test_set(spark):
    split = splits.split_by_time(examples(spark, [5] * 4))
    assert (split.train.count(), split.test.count(), split.usable) == (4, 0, False)
    assert collect_rows(statistics.compute_drift(split, ["x"])) == []
    with pytest.raises(NotEnoughDataError, match="4 train and 0 test"):
        split.require_both_sides()


def test_sweep_percentages_are_clamped_for_cutoff_only(spark):
    split_plan_df = splits.build_split_plan(
        examples(spark, range(1, 201)), baseline_pct=29, sweep_pcts=[0, 100]
    )
    expected = [
        (0, "sweep", "0-100", timestamp_at_minute(2), 2, 198, True),
        (29, "baseline", "29-71", timestamp_at_minute(58), 58, 142, True),
        (100, "sweep", "100-0", timestamp_at_minute(198), 198, 2, True),
    ]
    assert_same_rows(split_plan_df, expected)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    minutes=st.lists(st.integers(0, 30), min_size=1, max_size=40),
    train_pct=st.integers(1, 99),
)
def test_split_uses_earliest_cutoff_that_reaches_train_pct(spark, minutes, train_pct):
    split = splits.split_by_time(examples(spark, minutes), train_pct)
    cutoff = min(
        m
        for m in minutes
        if sum(other <= m for other in minutes) * 100 >= train_pct * len(minutes)
    )
    train, test = (
        sorted(x for _, x in collect_rows(df)) for df in (split.train, split.test)
    )
    assert train == sorted(m for m in minutes if m <= cutoff)
    assert test == sorted(m for m in minutes if m > cutoff)
    assert (split.train_rows, split.test_rows) == (len(train), len(test))


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_approx_cutoffs_are_within_rank_error_bound(spark, many_tasks, request, tables):
    data_dir = request.getfixturevalue(tables)
    timestamps = [
        ts for (ts,) in collect_rows(inputs.examples(spark, data_dir).select("ts"))
    ]
    estimates = collect_rows(preparation.time_cutoffs(spark, data_dir))
    assert [train_pct for train_pct, *_ in estimates] == [30, 40, 50, 60, 70, 80]
    for train_pct, cutoff, example_count in estimates:
        assert example_count == len(timestamps)
        assert_approx_quantile(cutoff, timestamps, train_pct / 100)


def test_empty_input_yields_no_cutoffs(spark, empty_dir):
    assert collect_rows(preparation.time_cutoffs(spark, empty_dir)) == []


def test_train_and_test_scans_prune_date_partitions(spark, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    rows = [
        (make_timestamp(f"03-{day:02} {hour}:00"),)
        for day in range(1, 6)
        for hour in (10, 14)
    ]
    split = splits.split_by_time(
        splits.materialize_by_date(make_df(spark, "ts timestamp", rows)), 50
    )
    for df, partition_filter, expected in (split.train, "<= 19785", rows[:5]), (
        split.test,
        ">= 19785",
        rows[5:],
    ):
        assert (
            partition_filter
            in get_physical_plan(df).split("PartitionFilters")[1].split("]")[0]
        )
        assert_same_rows(df.select("ts"), expected)
