"""Data quality audits for the feeds: parsing, join coverage and row counts per stage.

The weather join audits pre-aggregate each side by plant and timestamp, so they measure join fan-out
without materializing it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.columns import (
    INVERTER_KEY,
    LABEL,
    PLANT_TIME_KEY,
    POWER_MEASURES,
    WEATHER_MEASURES,
)
from sunledger.functions.metrics import row_count
from sunledger.functions.numbers import (
    finite_or_null,
    is_finite,
    is_present,
    all_not_null,
    population_std,
    has_multiple_values,
)
from sunledger.functions.times import (
    DAY,
    HOUR,
    LATE_AFTER,
    REPORT_INTERVAL,
    arrived_late,
    calendar_parts,
    canonical_time,
    parse_time,
    utc_date,
)
from sunledger.operators.lookups import LookupTable
from sunledger.operators.readings import is_daylight
from sunledger.operators.timelines import sessionize
from sunledger.session import checkpoint

# A sensor is considered stuck after this many consecutive reports with identical values.
MIN_STUCK_REPORTS = 4

DELAY_THRESHOLDS = {"after_1h": HOUR, "after_6h": LATE_AFTER, "after_24h": DAY}


def audit_timestamps(rows: DataFrame, pattern: str) -> DataFrame:
    """Return the parsed timestamp and row count for each distinct `date_time` string."""
    parsed_df = (
        rows.groupBy("date_time")
        .agg(row_count())
        .withColumn("ts", parse_time("date_time", pattern))
    )
    return parsed_df.withColumns(
        {
            "canonical_time": canonical_time("ts"),
            **calendar_parts("ts"),
            "epoch_seconds": F.unix_seconds("ts"),
        }
    )


def repeated_weather_keys(generation_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Find (plant, timestamp) keys with multiple weather rows, and count the `extra_rows` from join fan-out."""
    versions_df = (
        weather_df.filter(all_not_null(*PLANT_TIME_KEY))
        .groupBy(*PLANT_TIME_KEY, *WEATHER_MEASURES)
        .count()
    )
    duplicates_df = (
        versions_df.groupBy(*PLANT_TIME_KEY)
        .agg(F.sum("count").alias("weather_rows"), row_count("distinct_versions"))
        .filter(F.col("weather_rows") > 1)
    )
    reading_counts_df = generation_df.groupBy(*PLANT_TIME_KEY).agg(
        row_count("readings")
    )
    return (
        duplicates_df.join(reading_counts_df, list(PLANT_TIME_KEY), "left")
        .fillna(0, ["readings"])
        .withColumn("extra_rows", F.col("readings") * (F.col("weather_rows") - 1))
    )


def weather_coverage(generation_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Count readings without matching weather, and weather timestamps without readings, per plant and date."""
    reading_count = F.col("readings")
    has_weather = F.col("has_weather")
    tagged_keys_df = generation_df.select(
        *PLANT_TIME_KEY, F.lit(False).alias("is_weather")
    ).unionByName(weather_df.select(*PLANT_TIME_KEY, F.lit(True).alias("is_weather")))
    timestamps_df = (
        tagged_keys_df.filter(all_not_null(*PLANT_TIME_KEY))
        .groupBy(*PLANT_TIME_KEY)
        .agg(
            F.count_if(~F.col("is_weather")).alias("readings"),
            F.bool_or("is_weather").alias("has_weather"),
        )
    )
    daily_df = timestamps_df.groupBy(
        "plant_id", utc_date("ts").alias("reading_date")
    ).agg(
        F.sum(reading_count).alias("readings"),
        F.sum(F.when(has_weather, 0).otherwise(reading_count)).alias(
            "unmatched_readings"
        ),
        F.count_if(has_weather).alias("weather_times"),
        F.count_if(reading_count == 0).alias("unused_weather_times"),
    )
    return daily_df.withColumn(
        "matched_share", 1 - F.try_divide("unmatched_readings", reading_count)
    )


def profile_measures(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Profile each measure per group: missing value counts, and the signs, range and spread of finite values.

    All measures are computed in a single aggregation; only the results are unpivoted into rows.
    """

    def build_profile(measure: str) -> Column:
        finite_value = finite_or_null(measure)
        return F.struct(
            F.lit(measure).alias("measure"),
            row_count(),
            F.count_if(F.col(measure).isNull()).alias("null_count"),
            (F.count(measure) - F.count(finite_value)).alias("non_finite_count"),
            F.count_if(finite_value == 0).alias("zero_count"),
            F.count_if(finite_value < 0).alias("negative_count"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            F.avg(finite_value).alias("mean_value"),
            population_std(finite_value).alias("std_dev"),
        )

    profiles_df = rows.groupBy(*keys).agg(
        F.array(*map(build_profile, measures)).alias("profiles")
    )
    return profiles_df.select(*keys, F.inline("profiles"))


def stage_counts(generation_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Count the rows per plant at each stage, from the input files to the training examples.

    Each stage's filter splits into a predicate on the reading and one on the weather row, so the number of
    joined rows that pass for a plant and timestamp is the product of two counts.
    """
    reading_counts_df = generation_df.groupBy(*PLANT_TIME_KEY).agg(
        row_count("readings"),
        F.count_if(is_present(LABEL)).alias("labelled"),
        F.count_if(is_finite(*POWER_MEASURES)).alias("complete"),
    )
    weather_counts_df = weather_df.groupBy(*PLANT_TIME_KEY).agg(
        row_count("skies"),
        F.count_if(is_present("irradiation")).alias("measured"),
        F.count_if(is_daylight()).alias("lit"),
        F.count_if(is_daylight() & is_finite(*WEATHER_MEASURES)).alias(
            "lit_and_complete"
        ),
    )

    def count_joined_rows(
        reading_count_col: str, weather_count_col: str, default_weather_count: int = 0
    ) -> Column:
        return F.sum(
            F.col(reading_count_col)
            * F.coalesce(weather_count_col, F.lit(default_weather_count))
        )

    return (
        reading_counts_df.join(weather_counts_df, list(PLANT_TIME_KEY), "left")
        .groupBy("plant_id")
        .agg(
            F.sum("readings").alias("generation_rows"),
            count_joined_rows("readings", "skies", default_weather_count=1).alias(
                "raw_rows"
            ),
            count_joined_rows("labelled", "measured").alias("clean_rows"),
            count_joined_rows("labelled", "lit").alias("daylight_rows"),
            count_joined_rows("complete", "lit_and_complete").alias("example_rows"),
        )
    )


def find_stuck_sensors(
    weather_df: DataFrame, min_reports: int = MIN_STUCK_REPORTS
) -> DataFrame:
    """Find runs of consecutive reports in which a weather sensor repeated the same three values.

    Such rows pass cleaning, so the models would learn that power changes while the weather does not. A run
    ends at a report with a different or missing value, or at a timestamp with conflicting reports.
    """

    def get_consistent_value(measure: str) -> Column:
        return F.when(
            F.bool_and(is_finite(measure)) & ~has_multiple_values(measure),
            F.max(measure),
        ).alias(measure)

    sensor_keys = ["plant_id", "source_key"]
    reports_df = (
        weather_df.filter(all_not_null(*sensor_keys, "ts"))
        .groupBy(*sensor_keys, "ts")
        .agg(*map(get_consistent_value, WEATHER_MEASURES))
    )
    runs_df = sessionize(
        reports_df, sensor_keys, REPORT_INTERVAL, alike=WEATHER_MEASURES
    )
    return runs_df.filter(F.col("times") >= min_reports).withColumnRenamed(
        "times", "reports"
    )


def find_mistyped_inverter_keys(generation_df: DataFrame) -> DataFrame:
    """Find inverter keys that differ from a more frequent key in their plant only by case or surrounding spaces.

    All other jobs match keys exactly, so they treat each variant as a separate inverter.
    """
    key_counts_df = checkpoint(
        generation_df.filter(all_not_null(*INVERTER_KEY))
        .groupBy(*INVERTER_KEY)
        .agg(row_count())
        .withColumn("folded", F.lower(F.trim("source_key")))
    )
    most_frequent = F.min(
        F.struct((-F.col("row_count")).alias("rarity"), "source_key", "row_count")
    )
    join_keys = ["plant_id", "folded"]
    canonical_df = key_counts_df.groupBy(*join_keys).agg(
        most_frequent["source_key"].alias("likely_key"),
        most_frequent["row_count"].alias("likely_key_rows"),
    )
    joined_df = LookupTable(canonical_df, join_keys).join_to(key_counts_df)
    return joined_df.filter(F.col("source_key") != F.col("likely_key")).drop("folded")


def arrival_delays(rows: DataFrame) -> DataFrame:
    """Count the rows that arrive before their event time or after each delay threshold, per feed and plant.

    This shows how many rows a streaming join would treat as late for a given allowed lateness.
    """
    return (
        rows.filter(all_not_null(*PLANT_TIME_KEY))
        .groupBy("feed", "plant_id")
        .agg(
            row_count(),
            F.count_if(F.col("received_at") < F.col("ts")).alias("ahead_of_time"),
            *(
                F.count_if(arrived_late(seconds)).alias(name)
                for name, seconds in DELAY_THRESHOLDS.items()
            ),
        )
    )
