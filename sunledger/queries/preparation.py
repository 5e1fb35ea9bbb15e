"""Data preparation queries that turn the source feeds into train and test examples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.columns import LABEL, POWER_MEASURES, READING_KEY, WEATHER_MEASURES
from sunledger.functions.times import calendar_parts
from sunledger.operators import readings, splits
from sunledger.queries import inputs
from sunledger.queries.inputs import (
    CLEAN_SQL,
    EXAMPLES_SQL,
    GENERATION_SQL,
    RAW_SQL,
    SIDES_SQL,
)
from sunledger.session import checkpoint


def union_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the readings of all plants, regardless of each feed's column order and timestamp format."""
    return inputs.generation(spark, data_dir).select(
        "feed", *READING_KEY, *POWER_MEASURES
    )


UNION_PLANTS_SQL = f"{GENERATION_SQL} SELECT feed, ts, plant_id, source_key, dc_power, ac_power FROM generation"


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hour, day, month and epoch seconds from each reading's timestamp."""
    calendar_columns = {**calendar_parts("ts"), "epoch_seconds": F.unix_seconds("ts")}
    return (
        inputs.generation(spark, data_dir)
        .select(*READING_KEY)
        .withColumns(calendar_columns)
    )


CALENDAR_FEATURES_SQL = f"""{GENERATION_SQL}
SELECT ts, plant_id, source_key, hour(ts)::INT AS hour, day(ts)::INT AS day, month(ts)::INT AS month,
       epoch(ts)::BIGINT AS epoch_seconds
FROM generation
"""


def weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join readings to all weather rows with the same plant and timestamp, without persisting the result."""
    return inputs.load_raw_readings(spark, data_dir).select(
        *READING_KEY, *POWER_MEASURES, *WEATHER_MEASURES
    )


WEATHER_JOIN_SQL = f"""{RAW_SQL}
SELECT ts, plant_id, source_key, dc_power, ac_power, ambient_temperature, module_temperature, irradiation
FROM raw
"""


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw readings with missing AC power or irradiation, keeping all columns."""
    return readings.drop_missing(inputs.load_matched_readings(spark, data_dir))


DROP_MISSING_SQL = (
    f"{RAW_SQL} SELECT * FROM raw WHERE NOT isnan(ac_power) AND NOT isnan(irradiation)"
)


def daylight_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean readings with positive irradiation."""
    return readings.filter_daylight(inputs.load_clean_readings(spark, data_dir))


DAYLIGHT_ROWS_SQL = f"{CLEAN_SQL} SELECT * FROM clean WHERE irradiation > 0"


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled examples with their seven features assembled into an array."""
    return readings.to_feature_vectors(inputs.examples(spark, data_dir))


FEATURE_VECTORS_SQL = f"""{EXAMPLES_SQL}
SELECT ts, plant_id, source_key, ac_power AS label,
       [irradiation, ambient_temperature, module_temperature, dc_power, hour, day, month] AS features
FROM examples
"""


def time_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cutoff timestamp for each training percentage in a single pass."""
    return splits.approximate_cutoffs(inputs.examples(spark, data_dir))


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each example to train or test using the baseline split, which trains on the earliest 80%."""
    labels = checkpoint(
        inputs.examples(spark, data_dir).select(
            *READING_KEY, F.col(LABEL).alias("label")
        )
    )
    return splits.split_by_time(labels).with_side()


TIME_SPLIT_SQL = (
    f"{SIDES_SQL} SELECT ts, plant_id, source_key, ac_power AS label, side FROM sides"
)


def split_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact cutoff and train/test row counts for the baseline split and each sweep split."""
    return splits.build_split_plan(inputs.examples(spark, data_dir))


SPLIT_PLAN_SQL = f"""{SIDES_SQL}, cuts AS (
    SELECT train_pct, (SELECT min(ts) FROM progress WHERE so_far * 100 >= total * train_pct) AS cutoff
    FROM (SELECT unnest([30, 40, 50, 60, 70, 80]) AS train_pct)
)
SELECT train_pct, CASE WHEN train_pct = 80 THEN 'baseline' ELSE 'sweep' END AS run,
       train_pct || '-' || (100 - train_pct) AS split_label, cutoff, train_rows, test_rows,
       train_rows > 0 AND test_rows > 0 AS usable
FROM (SELECT *, (SELECT count(*) FROM examples WHERE ts <= cutoff) AS train_rows,
                (SELECT count(*) FROM examples WHERE ts > cutoff) AS test_rows FROM cuts)
"""
