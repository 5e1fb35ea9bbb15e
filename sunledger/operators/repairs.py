"""Normalize DC power units and resample readings to a regular time grid."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.columns import INVERTER_KEY, LABEL, POWER_MEASURES, READING_KEY
from sunledger.functions.metrics import row_count
from sunledger.functions.numbers import finite_or_null, is_finite, all_not_null
from sunledger.functions.times import DAY, HOUR, REPORT_INTERVAL, period_number
from sunledger.operators.lookups import LookupTable

# Power is interpolated between measured slots that start at most this many seconds apart.
MAX_INTERPOLATION_GAP = HOUR


def estimate_dc_scale_factors(generation: DataFrame) -> DataFrame:
    """Estimate each plant's `dc_factor`: the power of ten nearest to its median DC/AC ratio while producing.

    Rounding is monotonic, so the lower median of the rounded ratios is exact and needs only one count per
    plant and power of ten. The factor defaults to 1 for plants that never produce.
    """
    dc, ac = map(F.col, POWER_MEASURES)
    # The ratio of extreme values can overflow or underflow, so fall back to the difference of their logarithms.
    log_ratio = F.coalesce(
        finite_or_null(F.log10(F.try_divide(dc, ac))), F.log10(dc) - F.log10(ac)
    )
    exponent = F.when(is_finite(dc, ac) & (dc > 0) & (ac > 0), F.floor(log_ratio + 0.5))
    exponent_counts = (
        generation.filter(all_not_null("plant_id"))
        .select("plant_id", exponent.alias("exponent"))
        .groupBy("plant_id", "exponent")
        .agg(F.count("exponent").alias("rows"))
    )
    plant_window = Window.partitionBy("plant_id")
    reaches_median = 2 * F.sum("rows").over(plant_window.orderBy("exponent")) >= F.sum(
        "rows"
    ).over(plant_window)
    median_exponent = F.zeroifnull(
        F.min(F.when(F.col("past_middle"), F.col("exponent")))
    )
    return (
        exponent_counts.withColumn("past_middle", reaches_median)
        .groupBy("plant_id")
        .agg(
            F.format_string("1e%d", median_exponent).cast("double").alias("dc_factor"),
            F.sum("rows").alias("producing_rows"),
        )
    )


def with_corrected_dc(generation: DataFrame, factors: DataFrame) -> DataFrame:
    """Return each reading with its plant's `dc_factor` (default 1) and its DC power divided by that factor."""
    factor = F.coalesce("dc_factor", F.lit(1.0))
    joined = LookupTable(factors.select("plant_id", "dc_factor"), ["plant_id"]).join_to(
        generation, "left"
    )
    corrected_dc = F.try_divide("dc_power", factor).alias("corrected_dc_power")
    return joined.select(
        *READING_KEY, LABEL, "dc_power", factor.alias("dc_factor"), corrected_dc
    )


def resample_to_slots(
    generation: DataFrame, max_gap_seconds: int = MAX_INTERPOLATION_GAP
) -> DataFrame:
    """Resample AC power to fixed time slots, covering every date on which an inverter has a finite value.

    A slot with `state` "measured" holds the mean of its `row_count` readings. An "interpolated" slot is filled
    linearly between measured slots at most `max_gap_seconds` apart, even across dates. The rest are "missing",
    with null power. Slots near midnight are replicated to the adjacent date so each date is filled independently.
    """
    slots_per_day = DAY // REPORT_INTERVAL
    max_gap_slots = max_gap_seconds // REPORT_INTERVAL
    slot_no = F.col("slot_no")
    day_no = F.col("day_no")
    days_in_range = F.sequence(
        F.floor((slot_no - max_gap_slots) / slots_per_day),
        F.floor((slot_no + max_gap_slots) / slots_per_day),
    )
    daily_slots = (
        generation.filter(all_not_null(*READING_KEY) & is_finite(LABEL))
        .groupBy(*INVERTER_KEY, period_number("ts", REPORT_INTERVAL).alias("slot_no"))
        .agg(row_count(), F.avg(LABEL).alias("power"))
        .withColumn("day_no", F.explode(days_in_range))
        .groupBy(*INVERTER_KEY, day_no)
        .agg(
            F.sort_array(F.collect_list(F.struct(slot_no, "row_count", "power"))).alias(
                "measured"
            ),
            F.bool_or(F.floor(slot_no / slots_per_day) == day_no).alias("reported"),
        )
        .filter("reported")
    )
    # Each interval runs from one measured slot up to, but excluding, the next. A date's first and last are open-ended.
    prev_slots = F.array_prepend("measured", F.get("measured", -1))
    intervals = daily_slots.select(
        *INVERTER_KEY,
        day_no,
        F.inline(F.arrays_zip(prev_slots, "measured")).alias("before", "after"),
    )
    prev_slot = F.col("before")
    next_slot = F.col("after")
    start = F.greatest(prev_slot.slot_no, day_no * slots_per_day)
    end = F.least(next_slot.slot_no, (day_no + 1) * slots_per_day) - 1
    slots = intervals.withColumn(
        "slot_no", F.explode(F.when(start <= end, F.sequence(start, end)))
    )

    is_measured = slot_no == prev_slot.slot_no
    gap = next_slot.slot_no - prev_slot.slot_no
    interpolated_power = (
        prev_slot.power
        + (next_slot.power - prev_slot.power) * (slot_no - prev_slot.slot_no) / gap
    )
    return slots.select(
        *INVERTER_KEY,
        F.timestamp_seconds(slot_no * REPORT_INTERVAL).alias("slot_start"),
        F.when(is_measured, prev_slot.row_count).otherwise(0).alias("row_count"),
        F.when(is_measured, prev_slot.power)
        .when(gap <= max_gap_slots, interpolated_power)
        .alias(LABEL),
        F.when(is_measured, "measured")
        .when(gap <= max_gap_slots, "interpolated")
        .otherwise("missing")
        .alias("state"),
    )
