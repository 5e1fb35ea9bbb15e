"""Tests that physical query plans will scale to a large fleet."""

import re

import pytest
from pyspark.sql import functions as F

from sunledger.models import grouped
from sunledger.operators import availability, readings
from sunledger.queries import (
    evaluation,
    figures,
    fleet,
    preparation,
    quality,
    statistics,
)
from sunledger.queries.catalog import QUERIES
from tests.comparison import get_physical_plan

ANALYTIC_MODULES = [
    module.__name__
    for module in (evaluation, figures, fleet, preparation, quality, statistics)
]
ANALYTIC_QUERIES = [
    name for name, query in QUERIES.items() if query.__module__ in ANALYTIC_MODULES
]

# These queries aggregate both sides to per-key counts before joining, so the join cannot be skewed.
COUNT_JOIN_QUERIES = {"repeated_weather_keys", "stage_counts"}


def get_sort_merge_join_inputs(plan: str) -> list[str]:
    """Return the plan node that feeds the sort on each side of every sort-merge join."""
    nodes = [
        (len(line) - len(line.lstrip(" :+-")), line.lstrip(" :+-"))
        for line in plan.splitlines()
    ]
    parents, inputs = {}, []
    for index, (depth, node) in enumerate(nodes):
        parents[depth] = node
        if parents.get(depth - 3, "").startswith("SortMergeJoin"):
            inputs.append(nodes[index + 1][1])
    return inputs


@pytest.mark.parametrize("name", ANALYTIC_QUERIES)
def test_plans_avoid_cross_joins_python_udfs_and_unsplittable_skew(
    spark, small_dir, many_tasks, monkeypatch, name
):
    dataframe_cls, plans = type(spark.range(1)), []
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or original_checkpoint(df),
    )
    plans.append(get_physical_plan(QUERIES[name](spark, small_dir)))

    for plan in plans:
        assert not re.search("CartesianProduct|NestedLoopJoin|Python|Pandas", plan)
        for child_node in re.findall(r"Exchange SinglePartition.*\n(.*)", plan):
            assert "Aggregate(keys=[], functions=[partial_" in child_node
        # AQE splits a skewed join partition only if both sides read directly from a shuffle.
        assert name in COUNT_JOIN_QUERIES or all(
            node.startswith("Exchange") for node in get_sort_merge_join_inputs(plan)
        )


def test_scans_prune_columns_push_down_filters_and_parse_timestamps_once(
    spark, small_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(figures.hourly_profile(spark, small_dir))
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "date_time:string,plant_id:bigint,ac_power:double",
        "date_time:string,plant_id:bigint,ac_power:double",
        "date_time:string,plant_id:bigint,irradiation:double",
    ]
    assert all(
        "IsNotNull(plant_id)" in filters
        for filters in re.findall(r"PushedFilters: \[(.*?)\]", plan)
    )
    assert plan.count("gettimestamp(") == 3


def test_largest_errors_applies_window_group_limit_before_shuffle(spark, small_dir):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        get_physical_plan(evaluation.largest_errors(spark, small_dir)),
    )


def test_lag_features_skip_partial_aggregation_before_shuffle(spark):
    series_df = spark.range(200).selectExpr(
        "id % 2 AS plant_id", "timestamp_seconds(id div 2 * 900) AS ts", "id"
    )
    features_df = grouped.build_lag_features(
        series_df.withColumn("ac_power", F.col("id").cast("double"))
    )
    pre_shuffle_plan = (
        get_physical_plan(features_df)
        .partition("Generate")[0]
        .rpartition("Exchange")[2]
    )
    assert "Aggregate" not in pre_shuffle_plan
    assert sorted(row[2:] for row in features_df.collect()) == [
        (n, n - 2, n - 4, n - 192) for n in range(192, 200)
    ]


def test_skew_join_is_optimized_even_before_aggregation_on_join_key(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    row_id = F.col("id")
    generation_df = spark.range(0, 60_000, numPartitions=8).select(
        F.timestamp_seconds(
            F.when(row_id % 3 == 0, 0).otherwise(row_id % 1000) * 900
        ).alias("ts"),
        (row_id % 3).alias("plant_id"),
        row_id.cast("string").alias("source_key"),
        (F.rand(1) - 0.01).alias("ac_power"),
    )
    weather_df = spark.range(3000).select(
        F.timestamp_seconds(row_id % 1000 * 900).alias("ts"),
        (row_id % 3).alias("plant_id"),
        F.rand(2).alias("irradiation"),
    )
    outages_df = availability.find_daylight_outages(
        readings.join_weather(generation_df, weather_df, ["irradiation"])
    )
    assert outages_df.collect()
    assert "skew=true" in get_physical_plan(outages_df)
