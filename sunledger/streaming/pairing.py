"""Incremental join of readings and weather, where either side may arrive first and in any batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.columns import PLANT_TIME_KEY, WEATHER_MEASURES
from sunledger.sources.feeds import union_by_name

JOINED_SCHEMA = (
    "ts timestamp, plant_id bigint, source_key string, dc_power double, ac_power double, "
    "ambient_temperature double, module_temperature double, irradiation double"
)
ARRIVAL_SCHEMA = f"{JOINED_SCHEMA}, is_weather boolean"


def union_streams(generation: DataFrame, weather: DataFrame) -> DataFrame:
    """Union the generation and weather streams, tagging each row with `is_weather`."""
    return union_by_name(
        [
            generation.withColumn("is_weather", F.lit(False)),
            weather.withColumn("is_weather", F.lit(True)),
        ]
    )


def join_incremental(new_df: DataFrame, buffered_df: DataFrame) -> DataFrame:
    """Join readings to weather on plant and timestamp, excluding pairs where both rows are from `buffered_df`."""
    df = union_by_name(
        [
            new_df.withColumn("is_new", F.lit(True)),
            buffered_df.withColumn("is_new", F.lit(False)),
        ]
    )
    readings_df = df.filter(~F.col("is_weather")).drop(*WEATHER_MEASURES)
    weather_df = df.filter("is_weather").select(
        *PLANT_TIME_KEY, *WEATHER_MEASURES, F.col("is_new").alias("weather_is_new")
    )
    return readings_df.join(weather_df, list(PLANT_TIME_KEY)).filter(
        F.col("is_new") | F.col("weather_is_new")
    )


def unmatched(df: DataFrame) -> DataFrame:
    """Return the readings in `df` that have no matching weather row in `df`."""
    weather_keys_df = df.filter("is_weather").select(*PLANT_TIME_KEY).distinct()
    return df.filter(~F.col("is_weather")).join(
        weather_keys_df, list(PLANT_TIME_KEY), "left_anti"
    )
