"""Alternatives to the standard set of seven features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.columns import FEATURES
from sunledger.functions.times import utc_date

# DC power is measured at the same time as the label, so it is not available at forecast time.
WEATHER_ONLY_FEATURES = tuple(name for name in FEATURES if name != "dc_power")

DERIVED_FEATURES = ("day_of_week", "season", "sun_heat", "temperature_gap")
EXTENDED_FEATURES = (*FEATURES, *DERIVED_FEATURES)


def with_derived_features(examples: DataFrame) -> DataFrame:
    """Add the day of week (Monday = 1), the season (December to February = 0) and two weather interaction features."""
    return examples.withColumns(
        {
            "day_of_week": F.weekday(utc_date("ts")) + 1,
            "season": F.floor(F.col("month") % 12 / 3).cast("int"),
            "sun_heat": F.col("irradiation") * F.col("module_temperature"),
            "temperature_gap": F.col("module_temperature")
            - F.col("ambient_temperature"),
        }
    )
