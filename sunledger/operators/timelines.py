"""Time series operators: gap detection, sessionization and nearest-timestamp joins.

One series may hold a large fraction of all rows, so it is never sorted as a whole. It is bucketed into days or
shorter periods, whose size is bounded by whole-second timestamps, and only boundary results are merged afterwards.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions.times import (
    DAY,
    period_number,
    period_start,
    second_of_day,
    shift_time,
)


def find_gaps(df: DataFrame, keys: Sequence[str], min_gap_seconds: int) -> DataFrame:
    """Find consecutive distinct timestamps (`last_seen`, `next_seen`) at least `min_gap_seconds` apart, per series."""
    times = F.col("times")
    # A day has at most 86,400 distinct timestamps, and the key is shuffled once per day instead of per row.
    daily_times = df.groupBy(*keys, period_number("ts", DAY).alias("day_no")).agg(
        F.sort_array(F.collect_set(F.unix_seconds("ts"))).alias("times")
    )

    def build_interval(start, end):
        return F.struct(start.alias("earlier"), end.alias("later"))

    def is_gap(interval):
        return interval.later - interval.earlier >= min_gap_seconds

    intraday_gaps = F.filter(
        F.transform(times, lambda ts, i: build_interval(F.get(times, i - 1), ts)),
        is_gap,
    )
    daily_bounds = daily_times.select(
        *keys,
        F.array_min(times).alias("first"),
        F.array_max(times).alias("last"),
        intraday_gaps.alias("inner"),
    )
    overnight_interval = build_interval(
        F.lag("last").over(Window.partitionBy(*keys).orderBy("first")), F.col("first")
    )
    return (
        daily_bounds.withColumn("steps", F.array_append("inner", overnight_interval))
        .select(*keys, F.inline(F.filter("steps", is_gap)))
        .select(
            *keys,
            F.timestamp_seconds("earlier").alias("last_seen"),
            F.timestamp_seconds("later").alias("next_seen"),
        )
    )


def _merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    max_gap_seconds: int,
    alike: Sequence[str],
    overnight: bool,
) -> DataFrame:
    """Merge each key's consecutive intervals that are at most `max_gap_seconds` apart and have equal values
    in the `alike` columns. If `overnight` is set, merge only across day boundaries."""
    window = Window.partitionBy(*keys).orderBy("first_ts")
    prev_end = F.lag("last_ts").over(window)
    extends_previous = F.col("first_ts") <= shift_time(prev_end, max_gap_seconds)
    for name in alike:
        extends_previous &= F.col(name) == F.lag(name).over(window)
    if overnight:
        extends_previous &= period_number("first_ts", DAY) > period_number(
            prev_end, DAY
        )
    return (
        intervals.withColumn("_opens", F.when(extends_previous, 0).otherwise(1))
        .withColumn("_chain", F.sum("_opens").over(window))
        .groupBy(*keys, *alike, "_chain")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("times").alias("times"),
        )
        .drop("_chain")
    )


def sessionize(
    events: DataFrame,
    keys: Sequence[str],
    max_gap_seconds: int,
    alike: Sequence[str] = (),
) -> DataFrame:
    """Group each series into sessions in which consecutive events are at most `max_gap_seconds` apart.

    `events` must have one row per series and `ts`. Each session has `first_ts`, `last_ts` and an event count,
    `times`. A session also ends when any of the `alike` columns changes or is null.
    """
    point_intervals = events.select(
        *keys,
        *alike,
        period_number("ts", DAY).alias("_day"),
        F.col("ts").alias("first_ts"),
        F.col("ts").alias("last_ts"),
        F.lit(1).alias("times"),
    )
    daily_sessions = _merge_intervals(
        point_intervals, [*keys, "_day"], max_gap_seconds, alike, overnight=False
    )
    # Only sessions near midnight are regrouped into one window partition per series. The others are final.
    is_interior = (second_of_day("first_ts") >= max_gap_seconds) & (
        second_of_day("last_ts") < DAY - max_gap_seconds
    )
    regrouped = daily_sessions.withColumn("_day", F.when(is_interior, F.col("_day")))
    return _merge_intervals(
        regrouped, [*keys, "_day"], max_gap_seconds, alike, overnight=True
    ).drop("_day")


def nearest_join(
    df: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    tolerance: int,
    matched_ts_column: str,
) -> DataFrame:
    """Left join each row to the candidate with the nearest timestamp within `tolerance` seconds.

    `candidates` must have one row per key and `ts`, which is returned as `matched_ts_column`. Ties go to the
    earlier candidate. Each candidate is assigned the interval in which it is the nearest, so a row joins on key
    and period and matches at most one interval. The large side is scanned once, with no fan-out.
    """
    epoch_seconds = F.col("_second")
    period = F.col("_period")
    candidate_period = period_number("ts", tolerance)
    exploded_candidates = candidates.withColumn(
        "_second", F.unix_seconds("ts")
    ).withColumn(
        "_period", F.explode(F.sequence(candidate_period - 1, candidate_period + 1))
    )
    window = Window.partitionBy(*keys, "_period").orderBy("_second")
    lower_bound = F.floor((F.lag(epoch_seconds).over(window) + epoch_seconds) / 2) + 1
    upper_bound = F.floor((F.lead(epoch_seconds).over(window) + epoch_seconds) / 2)
    intervals = (
        exploded_candidates.withColumns(
            {
                "_from": F.greatest(
                    lower_bound, epoch_seconds - tolerance, period * tolerance
                ),
                "_to": F.least(
                    upper_bound, epoch_seconds + tolerance, (period + 1) * tolerance - 1
                ),
            }
        )
        .filter(F.col("_from") <= F.col("_to"))
        .withColumnsRenamed(
            {"ts": matched_ts_column, **{key: f"_{key}" for key in keys}}
        )
    )
    # Join on the period's start instead of its number to force a separate shuffle of the intervals.
    # Adaptive query execution only splits a skewed key when both join sides have their own shuffle.
    join_condition = [
        *(F.col(key) == F.col(f"_{key}") for key in keys),
        period_start("ts", tolerance) == F.timestamp_seconds(period * tolerance),
        F.unix_seconds("ts").between(F.col("_from"), F.col("_to")),
    ]
    temp_columns = ["_second", "_period", "_from", "_to", *(f"_{key}" for key in keys)]
    return df.join(intervals, join_condition, "left").drop(*temp_columns)
