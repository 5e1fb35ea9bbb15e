"""Reporting gaps and outages of inverters and weather sensors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.columns import (
    INVERTER_KEY,
    LABEL,
    PLANT_TIME_KEY,
    READING_KEY,
    WEATHER_MEASURES,
)
from sunledger.functions.numbers import finite_or_null, is_finite, all_not_null
from sunledger.functions.times import HOUR, MINUTE, REPORT_INTERVAL
from sunledger.operators import timelines

WEATHER_TOLERANCE = 30 * MINUTE

# Irradiation, in kW per square metre, above which a working inverter always produces power.
CLEAR_DAYLIGHT_IRRADIATION = 0.1


def impute_nearest_weather(
    generation_df: DataFrame, weather_df: DataFrame, tolerance: int = WEATHER_TOLERANCE
) -> DataFrame:
    """Return readings with no valid weather at their timestamp, joined to the plant's nearest weather in time.

    Weather is valid if its irradiation is finite. Rows with the same plant and timestamp are averaged.
    """
    valid_weather_df = (
        weather_df.filter(all_not_null(*PLANT_TIME_KEY) & is_finite("irradiation"))
        .groupBy(*PLANT_TIME_KEY)
        .agg(
            *(
                F.avg(finite_or_null(measure)).alias(measure)
                for measure in WEATHER_MEASURES
            )
        )
    )
    readings_df = generation_df.filter(all_not_null(*PLANT_TIME_KEY)).select(
        *READING_KEY, LABEL
    )
    joined_df = timelines.nearest_join(
        readings_df, valid_weather_df, ["plant_id"], tolerance, "weather_ts"
    )
    return joined_df.filter(~F.col("weather_ts").eqNullSafe(F.col("ts")))


def find_reporting_gaps(
    generation_df: DataFrame, interval: int = REPORT_INTERVAL
) -> DataFrame:
    """Find gaps with at least one missed report between each inverter's first and last reading."""
    gaps_df = timelines.find_gaps(
        generation_df.filter(all_not_null(*READING_KEY)), INVERTER_KEY, 2 * interval
    )
    gap_seconds = F.unix_seconds("next_seen") - F.unix_seconds("last_seen")
    return gaps_df.withColumn("missed_reports", F.floor(gap_seconds / interval) - 1)


def _aggregate_inverter_status(
    readings_df: DataFrame, min_irradiation: float
) -> DataFrame:
    """Compute mean finite `power` and `sunshine`, and a `down` flag, per inverter and timestamp.

    An inverter is down if all its rows at that timestamp report no output in clear daylight.
    """
    return (
        readings_df.filter(all_not_null("source_key"))
        .groupBy(*INVERTER_KEY, "ts")
        .agg(
            F.bool_and(
                (F.col(LABEL) <= 0) & (F.col("irradiation") > min_irradiation)
            ).alias("down"),
            F.avg(finite_or_null(LABEL)).alias("power"),
            F.avg(finite_or_null("irradiation")).alias("sunshine"),
        )
    )


def find_daylight_outages(
    readings_df: DataFrame,
    min_irradiation: float = CLEAR_DAYLIGHT_IRRADIATION,
    interval: int = REPORT_INTERVAL,
) -> DataFrame:
    """Sessionize each inverter's downtime into outages. A missing report or one with output ends an outage."""
    down_df = _aggregate_inverter_status(readings_df, min_irradiation).filter("down")
    return timelines.sessionize(down_df, INVERTER_KEY, interval).withColumnRenamed(
        "times", "down_times"
    )


def estimate_outage_energy_loss(
    readings_df: DataFrame,
    min_irradiation: float = CLEAR_DAYLIGHT_IRRADIATION,
    interval: int = REPORT_INTERVAL,
) -> DataFrame:
    """Estimate clear-daylight availability and lost energy for each inverter that had an outage.

    The loss is the irradiation during outages times the inverter's yield while producing. It is null for an
    inverter that never produced in clear daylight.
    """
    is_down = F.col("down")
    irradiation = F.col("sunshine")
    is_producing = (F.col("power") > 0) & (irradiation > min_irradiation)
    power_per_irradiation = F.sum(F.when(is_producing, F.col("power"))) / F.sum(
        F.when(is_producing, irradiation)
    )
    down_count = F.count_if(is_down)
    producing_count = F.count_if(is_producing)
    return (
        _aggregate_inverter_status(readings_df, min_irradiation)
        .groupBy(*INVERTER_KEY)
        .agg(
            down_count.alias("down_times"),
            F.try_divide(producing_count, producing_count + down_count).alias(
                "availability"
            ),
            (
                F.sum(F.when(is_down, irradiation))
                * power_per_irradiation
                * (interval / HOUR)
            ).alias("lost_kwh"),
        )
        .filter(F.col("down_times") > 0)
    )
