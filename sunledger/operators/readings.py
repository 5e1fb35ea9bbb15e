"""Transform generation and weather data into raw readings, clean readings and labelled examples."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.columns import (
    CALENDAR_COLUMNS,
    FEATURES,
    LABEL,
    PLANT_TIME_KEY,
    READING_KEY,
    WEATHER_MEASURES,
)
from sunledger.functions import quote_column_names
from sunledger.functions.numbers import is_finite, is_present, all_not_null
from sunledger.functions.times import calendar_parts, canonical_time
from sunledger.operators.lookups import find_skewed_keys

# One weather row is expected per plant and timestamp. Keys above this row count are skewed and joined separately.
WEATHER_SKEW_THRESHOLD = 1_000

# Measures a reading must have to be used for modelling.
REQUIRED_MEASURES = (LABEL, "irradiation")

CLEAN_COLUMNS = (
    *READING_KEY,
    "ac_power",
    "dc_power",
    *WEATHER_MEASURES,
    *CALENDAR_COLUMNS,
)
CLEAN_SCHEMA = (
    "ts timestamp, plant_id bigint, source_key string, ac_power double, dc_power double, "
    "ambient_temperature double, module_temperature double, irradiation double, hour int, day int, month int"
)


def join_weather(
    generation: DataFrame,
    weather: DataFrame,
    weather_columns: Sequence[str] = WEATHER_MEASURES,
    keep_unmatched: bool = True,
    crowd_limit: int = WEATHER_SKEW_THRESHOLD,
) -> DataFrame:
    """Left join readings to weather on plant and timestamp, keeping every match.

    Weather data grows with the fleet, so there is no broadcast hint. The timestamp in the join key distributes
    a large plant across tasks, and adaptive query execution (AQE) handles skew on the readings side. AQE cannot
    split the weather side of a left join, so a first pass finds keys with more than `crowd_limit` weather rows.
    Readings with those keys always match, so they use an inner join, where both sides can be split.

    Pass `keep_unmatched=False` to drop unmatched readings and skip the skew detection pass.
    """
    join_keys = list(PLANT_TIME_KEY)
    valid_weather = weather.filter(all_not_null(*join_keys)).select(
        *join_keys, *weather_columns
    )
    if not keep_unmatched:
        joined = generation.join(valid_weather, join_keys)
    elif (
        skewed_keys := find_skewed_keys(valid_weather, join_keys, crowd_limit)
    ).is_empty:
        joined = generation.join(valid_weather, join_keys, "left")
    else:
        non_skewed = skewed_keys.join_to(generation, "left_anti").join(
            skewed_keys.join_to(valid_weather, "left_anti"), join_keys, "left"
        )
        skewed = skewed_keys.join_to(generation, "left_semi").join(
            skewed_keys.join_to(valid_weather, "left_semi"), join_keys
        )
        joined = non_skewed.unionByName(skewed)
    return joined.select(*quote_column_names(generation.columns), *weather_columns)


def build_raw_readings(
    generation: DataFrame, weather: DataFrame, keep_unmatched: bool = True
) -> DataFrame:
    """Build raw readings from the generation columns, a canonical `date_time`, calendar parts and weather.

    Columns derived from `ts` are added after the join to keep them out of the shuffle.
    """
    generation_columns = quote_column_names(
        name for name in generation.columns if name != "feed"
    )
    joined = join_weather(generation, weather, keep_unmatched=keep_unmatched)
    enriched = joined.withColumns(
        {"date_time": canonical_time("ts"), **calendar_parts("ts")}
    )
    return enriched.select(*generation_columns, *CALENDAR_COLUMNS, *WEATHER_MEASURES)


def drop_missing(
    readings: DataFrame, required_columns: Sequence[str] = REQUIRED_MEASURES
) -> DataFrame:
    """Drop rows where a required measure is null or NaN."""
    return readings.filter(is_present(*required_columns))


def clean(raw_readings: DataFrame) -> DataFrame:
    """Build the modelling table, keeping nighttime readings, duplicates and rows missing optional measures."""
    return drop_missing(raw_readings).select(*CLEAN_COLUMNS)


def is_daylight() -> Column:
    """Check that irradiation is positive. NaN is excluded explicitly because Spark orders it above any number."""
    return is_present("irradiation") & (F.col("irradiation") > 0)


def filter_daylight(readings: DataFrame) -> DataFrame:
    return readings.filter(is_daylight())


def has_features(features: Sequence[str] = FEATURES) -> Column:
    """Check that all features are finite. Calendar parts are always valid integers when `ts` is not null."""
    measures = [name for name in features if name not in CALENDAR_COLUMNS]
    return F.col("ts").isNotNull() & (is_finite(*measures) if measures else F.lit(True))


def examples(clean_readings: DataFrame, strict: bool = False) -> DataFrame:
    """Return daylight readings with a finite label and finite features.

    Other daylight rows are dropped, or fail the job if `strict` is set.
    """
    is_complete = has_features() & is_finite(LABEL)
    if strict:
        reading_id = F.concat_ws(" ", "plant_id", "source_key", canonical_time("ts"))
        missing_feature_error = F.raise_error(
            F.concat(F.lit("Missing feature in daylight reading "), reading_id)
        )
        condition = (
            F.when(~is_daylight(), False)
            .when(is_complete, True)
            .otherwise(missing_feature_error)
        )
    else:
        condition = is_daylight() & is_complete
    return clean_readings.filter(condition).select(*READING_KEY, LABEL, *FEATURES)


def feature_array(features: Sequence[str] = FEATURES) -> Column:
    return F.array(*(F.col(name).cast("double") for name in features))


def to_feature_vectors(
    examples_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Convert examples to a `label` column and an array of unscaled `features`."""
    label = F.col(LABEL).alias("label")
    vector = feature_array(features).alias("features")
    return examples_df.select(*READING_KEY, label, vector)
