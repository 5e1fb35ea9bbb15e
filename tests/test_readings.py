import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from sunledger.operators import quality, readings
from sunledger.queries import inputs
from sunledger.sources.feeds import union_by_name
from tests.comparison import assert_same_rows, get_physical_plan, collect_rows
from tests.tables import NAN, make_timestamp, make_df

NOON = make_timestamp("03-01 12:00")
GENERATION_SCHEMA = "ts timestamp, plant_id bigint, source_key string"
WEATHER_SCHEMA = "ts timestamp, plant_id bigint, ambient_temperature double, module_temperature double, irradiation double"


def make_clean_row(dc_power=10.0, irradiation=0.5) -> tuple:
    return NOON, 1, "A", 9.0, dc_power, 20.0, 30.0, irradiation, 12, 1, 3


@pytest.mark.parametrize(
    "weather_rows, expected", [(0, [None] * 2), (1, [0.5] * 2), (2, [0.5] * 4)]
)
def test_weather_join_fans_out_on_duplicates_and_keeps_unmatched_readings(
    spark, weather_rows, expected
):
    generation_df = make_df(spark, GENERATION_SCHEMA, [(NOON, 1, "A"), (NOON, 1, "B")])
    weather_df = make_df(
        spark,
        WEATHER_SCHEMA,
        [(NOON, 1, 20, 30, 0.5)] * weather_rows + [(NOON, 2, 20, 30, 0.9)],
    )
    assert [
        row.irradiation
        for row in readings.join_weather(generation_df, weather_df).collect()
    ] == expected


def test_skewed_weather_join_matches_regular_join(spark, awkward_dir, many_tasks):
    feeds = inputs.generation(spark, awkward_dir), inputs.weather(spark, awkward_dir)
    skew_joined_df = readings.join_weather(*feeds, crowd_limit=1)
    assert "LeftSemi" in get_physical_plan(skew_joined_df)
    assert_same_rows(skew_joined_df, readings.join_weather(*feeds))


def test_null_keys_never_match(spark):
    generation_df = make_df(
        spark, GENERATION_SCHEMA, [(None, 1, "A"), (NOON, None, "A")]
    )
    weather_df = make_df(
        spark, WEATHER_SCHEMA, [(None, 1, 20, 30, 0.5), (NOON, None, 20, 30, 0.5)]
    )
    assert (
        collect_rows(
            readings.join_weather(generation_df, weather_df).select("irradiation")
        )
        == [(None,)] * 2
    )


def test_union_matches_columns_by_name_and_keeps_duplicates(spark):
    union_df = union_by_name(
        [
            make_df(spark, "a int, b int", [(1, 2)]),
            make_df(spark, "b int, a int", [(2, 1)]),
        ]
    )
    assert collect_rows(union_df) == [(1, 2), (1, 2)]


def test_night_readings_pass_cleaning_but_not_daylight_filter(spark):
    df = make_df(
        spark,
        readings.CLEAN_SCHEMA,
        [make_clean_row(irradiation=value) for value in (None, NAN, 0, 1)],
    )
    assert_same_rows(
        readings.clean(readings.clean(df)).select("irradiation"), [(0.0,), (1.0,)]
    )
    assert_same_rows(readings.filter_daylight(df).select("irradiation"), [(1.0,)])


def test_missing_feature_drops_row_or_raises_in_strict_mode_for_daylight_only(spark):
    valid_rows = [make_clean_row(), make_clean_row(dc_power=None, irradiation=0)]
    assert (
        readings.examples(
            make_df(spark, readings.CLEAN_SCHEMA, valid_rows), strict=True
        ).count()
        == 1
    )

    invalid_df = make_df(
        spark, readings.CLEAN_SCHEMA, [*valid_rows, make_clean_row(dc_power=NAN)]
    )
    vectors_df = readings.to_feature_vectors(readings.examples(invalid_df))
    assert collect_rows(vectors_df) == [
        (NOON, 1, "A", 9.0, [0.5, 20, 30, 10, 12, 1, 3])
    ]
    with pytest.raises(
        SparkRuntimeException,
        match="Missing feature in daylight reading 1 A 2024-03-01 12:00",
    ):
        readings.examples(invalid_df, strict=True).count()


def test_duplicate_key_audit_accounts_for_join_fan_out(spark, awkward_dir):
    generation_df = inputs.generation(spark, awkward_dir)
    weather_df = inputs.weather(spark, awkward_dir)
    extra_row_count = (
        quality.repeated_weather_keys(generation_df, weather_df)
        .agg(F.sum("extra_rows"))
        .first()[0]
    )
    assert (
        extra_row_count
        == readings.build_raw_readings(generation_df, weather_df).count()
        - generation_df.count()
        > 0
    )
