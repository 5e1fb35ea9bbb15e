"""Tests that results stay exact when executors lose shuffle files and cached blocks between passes of a job."""

import pytest

from sunledger.operators import ordering
from sunledger.queries.catalog import QUERIES, get_reference_sql
from tests.comparison import assert_matches_sql, collect_rows

MULTI_PASS_QUERIES = [
    "sampled_series",
    "plant_box_stats",
    "train_test_drift",
    "upsert_resent_readings",
    "stream_hourly_power",
]


def simulate_executor_loss(spark) -> None:
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize("name", MULTI_PASS_QUERIES)
def test_results_are_unchanged_by_executor_loss_after_each_action(
    spark, awkward_dir, many_tasks, monkeypatch, name
):
    def with_executor_loss(action):
        def wrapper(df):
            result = action(df)
            simulate_executor_loss(spark)
            return result

        return wrapper

    dataframe_cls = type(spark.range(1))
    for action_name in ("checkpoint", "collect"):
        monkeypatch.setattr(
            dataframe_cls,
            action_name,
            with_executor_loss(getattr(dataframe_cls, action_name)),
        )
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), get_reference_sql(name), awkward_dir
    )


def test_row_index_is_deterministic_on_recomputation(spark, many_tasks):
    indexed_df = ordering.with_row_index(
        spark.range(5000).selectExpr("id % 3 AS tied", "id"), ["tied"], "place"
    )
    before = collect_rows(indexed_df)
    simulate_executor_loss(spark)
    assert collect_rows(indexed_df) == before
