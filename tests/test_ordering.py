import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sunledger.operators import ordering
from sunledger.operators.lookups import LookupTable
from sunledger.queries import evaluation, figures, inputs
from tests.comparison import (
    assert_approx_quantile,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
)
from tests.tables import make_df

pytestmark = pytest.mark.usefixtures("many_tasks")


def make_skewed_groups() -> dict[int | None, list[float]]:
    """Return values by group key: one dominant group with many zeros, plus a few small groups."""
    rng = random.Random(1)
    large_group = [0.0] * 900 + [rng.gauss(0, 100) for _ in range(1101)]
    return {
        1: large_group,
        None: [rng.random() for _ in range(300)],
        2: [5.0],
        3: [1.0, 2.0],
        4: [0.1] * 60,
    }


@pytest.mark.parametrize("group_limit", [0, 100, 10_000])
def test_quantiles_are_exact_for_any_group_size_limit(spark, group_limit):
    groups = make_skewed_groups()
    quantiles = {"low": 0.0, "q1": 0.25, "median": 0.5, "p90": 0.9, "top": 1.0}
    df = make_df(
        spark,
        "plant int, x double",
        [(plant, x) for plant, values in groups.items() for x in values],
    )
    expected = [
        (plant, len(x), *np.quantile(x, list(quantiles.values())).tolist())
        for plant, x in groups.items()
    ]
    assert_same_rows(
        ordering.exact_quantiles(df, ["plant"], "x", quantiles, group_limit), expected
    )


def test_large_group_quartiles_are_exact_without_full_sort(spark, monkeypatch):
    df = spark.range(0, 200_002, numPartitions=8).select(
        F.lit(1).alias("plant"), F.randn(1).alias("x")
    )
    original_running_totals = ordering.running_totals
    sorted_row_counts = []

    def spy(counts_df, *columns):
        sorted_row_counts.append(counts_df.count())
        return original_running_totals(counts_df, *columns)

    monkeypatch.setattr(ordering, "running_totals", spy)
    quartiles_df = ordering.exact_quantiles(
        df, ["plant"], "x", {"q1": 0.25, "median": 0.5, "q3": 0.75}
    )
    assert_same_rows(
        quartiles_df, [(1, 200_002, *df.toPandas().x.quantile([0.25, 0.5, 0.75]))]
    )
    assert 0 < sum(sorted_row_counts) < 3_000


def test_row_index_follows_sort_order_with_nulls_first(spark):
    values = [None] * 5 + sorted(make_skewed_groups()[1])
    indexed_df = ordering.with_row_index(
        make_df(spark, "x double", [(x,) for x in reversed(values)]), ["x"], "place"
    )
    assert_same_rows(indexed_df.select("place", "x"), enumerate(values))


def test_duplicate_sort_keys_are_spread_across_partitions(spark):
    skewed_df = spark.range(0, 16_000, numPartitions=16).select(F.lit(0).alias("x"))
    partition_sizes_df = (
        ordering.with_row_index(skewed_df, ["x"], "place")
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert max(size for _, size in partition_sizes_df.collect()) <= 4_000


def test_running_totals_accumulate_across_partitions(spark):
    weights = [i % 7 for i in range(500)]
    totals_df = ordering.running_totals(
        make_df(spark, "key int, w bigint", enumerate(weights)), ["key"], ["w"]
    )
    expected = [
        (key, weight, sum(weights[: key + 1]), sum(weights))
        for key, weight in enumerate(weights)
    ]
    assert_same_rows(totals_df, expected)


def test_equal_frequency_bin_edges_are_computed_per_column_and_subset(spark):
    df = make_df(
        spark,
        "even double, heavy double, flat double",
        [(n, max(n, 60), 7) for n in range(1, 101)],
    )
    subset_filters = [F.lit(True), F.col("even") <= 40, F.lit(False)]
    expected = [[[25, 50, 75], [60, 75], [7]], [[10, 20, 30], [60], [7]], [[], [], []]]
    assert ordering.equal_frequency_edges(df, df.columns, 4, subset_filters) == expected


@pytest.mark.parametrize(
    "limit, join", [(3 * 24 + 10, "BroadcastHashJoin"), (3 * 24 + 9, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(spark, limit, join):
    names_df = make_df(
        spark, "key int, name string", [(1, "one"), (2, "two"), (None, "none")]
    )
    joined_df = LookupTable(names_df, ["key"], limit).join_to(
        make_df(spark, "key int", [(1,), (1,), (None,), (3,)])
    )
    assert_same_rows(joined_df, [(1, "one"), (1, "one"), (None, "none")])
    assert join in get_physical_plan(joined_df)


@pytest.mark.parametrize(
    "keys, unmatched", [([1], [None, 3]), ([1, None], [3]), ([], [1, None, 3])]
)
def test_lookup_join_on_integer_key_is_null_safe(spark, keys, unmatched):
    lookup = LookupTable(make_df(spark, "key long", [(key,) for key in keys]), ["key"])
    df = make_df(spark, "key long", [(1,), (None,), (3,)])
    assert_same_rows(lookup.join_to(df, "left_anti"), [(key,) for key in unmatched])


def test_approx_quartiles_are_within_rank_error_bound(spark, medium_dir):
    power_by_plant = (
        inputs.load_clean_readings(spark, medium_dir)
        .select("plant_id", "ac_power")
        .toPandas()
        .groupby("plant_id")
        .ac_power
    )
    estimates = collect_rows(figures.plant_quartiles_approx(spark, medium_dir))
    assert len(estimates) == power_by_plant.ngroups
    for plant_id, count, min_power, *quartiles, max_power in estimates:
        values = power_by_plant.get_group(plant_id)
        assert (count, min_power, max_power) == (
            len(values),
            values.min(),
            values.max(),
        )
        for estimate, probability in zip(quartiles, (0.25, 0.5, 0.75), strict=True):
            assert_approx_quantile(estimate, values, probability)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_approx_residual_quantiles_are_within_rank_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    residuals_by_group = {}
    for ts, model, residual in collect_rows(
        inputs.predictions(spark, data_dir).select("ts", "model", "residual")
    ):
        residuals_by_group.setdefault((model, ts.hour), []).append(residual)
    estimates = collect_rows(evaluation.residual_quantiles_approx(spark, data_dir))
    assert len(estimates) == len(residuals_by_group)
    for model, hour, count, *quantiles in estimates:
        assert count == len(residuals_by_group[model, hour])
        for estimate, probability in zip(quantiles, (0.05, 0.5, 0.95), strict=True):
            assert_approx_quantile(
                estimate, residuals_by_group[model, hour], probability
            )
