from pyspark.sql import functions as F

from sunledger.operators import lookups
from sunledger.plans.resends import CurrentReadings
from sunledger.sources.feeds import GENERATION_SCHEMA
from tests.comparison import assert_same_rows, get_physical_plan
from tests.tables import make_timestamp, make_df


def test_bloom_filter_matches_all_keys_without_shuffle(spark, many_tasks):
    df = spark.range(5000)
    keys_df = df.filter(F.col("id") % 50 == 0)
    candidates_df, unmatched_df = lookups.KeyBloomFilter(keys_df, ["id"]).divide(df)
    assert_same_rows(candidates_df, keys_df)
    assert_same_rows(candidates_df.union(unmatched_df), df)
    assert "Exchange hashpartitioning" not in get_physical_plan(unmatched_df)


def test_merge_leaves_bloom_filter_false_positives_unchanged(
    spark, warehouse, monkeypatch
):
    def make_batch(plant_ids: range, power: float, received_at: str):
        rows = [
            (
                None,
                plant_id,
                "A",
                power,
                power,
                None,
                make_timestamp(received_at),
                "north",
                make_timestamp("03-01 12:00"),
            )
            for plant_id in plant_ids
        ]
        return make_df(spark, f"{GENERATION_SCHEMA}, feed string, ts timestamp", rows)

    monkeypatch.setattr(lookups, "FILTER_WORDS", 1)
    current = CurrentReadings(warehouse)
    current.initialize(make_batch(range(100), 1.0, "03-01 12:05"))
    current.merge(make_batch(range(80, 110), 2.0, "03-02 12:00"))
    outcomes = [(1.0, "kept")] * 80 + [(2.0, "updated")] * 20 + [(2.0, "inserted")] * 10
    expected = [(plant_id, *outcome) for plant_id, outcome in enumerate(outcomes)]
    assert_same_rows(
        current.table.read().select("plant_id", "ac_power", "outcome"), expected
    )
