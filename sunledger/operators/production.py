"""Production metrics and peer comparisons for plants and inverters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.columns import (
    INVERTER_KEY,
    LABEL,
    PLANT_TIME_KEY,
    POWER_MEASURES,
    READING_KEY,
)
from sunledger.functions.metrics import row_count
from sunledger.functions.numbers import (
    finite_or_null,
    is_finite,
    all_not_null,
    population_std,
)
from sunledger.functions.times import HOUR, REPORT_INTERVAL, period_start, utc_date
from sunledger.operators.lookups import LookupTable
from sunledger.operators.ordering import exact_quantiles
from sunledger.operators.readings import filter_daylight
from sunledger.session import checkpoint

MIN_PEERS = 3
UNDERPERFORMANCE_RATIO = 0.8
BANDS_PER_UNIT = 20


def slot_power(generation_df: DataFrame, interval: int = REPORT_INTERVAL) -> DataFrame:
    """Compute each inverter's mean finite `power` per time `slot`, so that duplicate readings count once."""
    return (
        generation_df.filter(all_not_null(*READING_KEY) & is_finite(LABEL))
        .groupBy(*INVERTER_KEY, period_start("ts", interval).alias("slot"))
        .agg(F.avg(LABEL).alias("power"))
    )


def daily_plant_energy(
    generation_df: DataFrame, interval: int = REPORT_INTERVAL
) -> DataFrame:
    """Compute energy, peak power and the number of reporting inverters per plant and date.

    Grouping sets produce the per-slot totals and the distinct inverters in a single pass.
    """
    day_keys = ["plant_id", "reading_date"]
    totals_df = (
        slot_power(generation_df, interval)
        .withColumn("reading_date", utc_date("slot"))
        .groupingSets(
            [[*day_keys, "slot"], [*day_keys, "source_key"]],
            *day_keys,
            "slot",
            "source_key",
        )
        .agg(F.sum("power").alias("power"), row_count())
    )
    is_slot_total = F.col("slot").isNotNull()
    plant_power = F.when(is_slot_total, F.col("power"))
    return totals_df.groupBy(*day_keys).agg(
        F.count("source_key").alias("inverters"),
        F.sum(F.when(is_slot_total, F.col("row_count"))).alias("inverter_slots"),
        (F.sum(plant_power) * (interval / HOUR)).alias("energy_kwh"),
        F.max(plant_power).alias("peak_kw"),
    )


def inverter_efficiency(generation_df: DataFrame) -> DataFrame:
    """Compute each inverter's AC-to-DC ratio while producing, and compare it with its plant's.

    The relative efficiency does not depend on the unit in which a plant reports DC power.
    """
    is_producing = (
        is_finite(*POWER_MEASURES) & (F.col("ac_power") > 0) & (F.col("dc_power") > 0)
    )
    inverters_df = checkpoint(
        generation_df.filter(all_not_null(*INVERTER_KEY) & is_producing)
        .groupBy(*INVERTER_KEY)
        .agg(row_count(), F.sum("ac_power").alias("ac"), F.sum("dc_power").alias("dc"))
    )
    plants_df = inverters_df.groupBy("plant_id").agg(
        (F.sum("ac") / F.sum("dc")).alias("plant_efficiency")
    )
    efficiency = F.col("ac") / F.col("dc")
    return (
        LookupTable(plants_df, ["plant_id"])
        .join_to(inverters_df)
        .select(
            *INVERTER_KEY,
            "row_count",
            efficiency.alias("efficiency"),
            "plant_efficiency",
            F.try_divide(efficiency, "plant_efficiency").alias("relative_efficiency"),
        )
    )


def with_peer_power(readings_df: DataFrame, min_peers: int = MIN_PEERS) -> DataFrame:
    """Return each inverter's `power` per daylight timestamp with `peer_power`, the exact median for its plant.

    Timestamps with fewer than `min_peers` reporting inverters are excluded.
    """
    power_df = checkpoint(
        filter_daylight(readings_df)
        .filter(all_not_null("source_key") & is_finite(LABEL))
        .groupBy(*INVERTER_KEY, "ts")
        .agg(F.avg(LABEL).alias("power"))
    )
    medians_df = exact_quantiles(power_df, PLANT_TIME_KEY, "power", {"peer_power": 0.5})
    return LookupTable(
        medians_df.filter(F.col("row_count") >= min_peers).drop("row_count"),
        PLANT_TIME_KEY,
    ).join_to(power_df)


def find_underperforming_inverters(
    readings_df: DataFrame,
    max_ratio: float = UNDERPERFORMANCE_RATIO,
    min_peers: int = MIN_PEERS,
) -> DataFrame:
    """Find the dates on which an inverter produced less than `max_ratio` of the peer median at the same timestamps."""
    ratio = F.when(F.sum("peer_power") > 0, F.sum("power") / F.sum("peer_power"))
    return (
        with_peer_power(readings_df, min_peers)
        .groupBy(*INVERTER_KEY, utc_date("ts").alias("reading_date"))
        .agg(row_count("compared_times"), ratio.alias("output_ratio"))
        .filter(F.col("output_ratio") < max_ratio)
    )


def power_curve(
    readings_df: DataFrame, bands_per_unit: int = BANDS_PER_UNIT
) -> DataFrame:
    """Aggregate AC power and module temperature per plant and irradiation band."""
    return (
        filter_daylight(readings_df)
        .filter(is_finite(LABEL, "irradiation"))
        .groupBy(
            "plant_id", F.floor(F.col("irradiation") * bands_per_unit).alias("band")
        )
        .agg(
            row_count(),
            F.avg("irradiation").alias("mean_irradiation"),
            F.avg(LABEL).alias("mean_ac_power"),
            population_std(LABEL).alias("std_ac_power"),
            F.avg(finite_or_null("module_temperature")).alias(
                "mean_module_temperature"
            ),
        )
    )
