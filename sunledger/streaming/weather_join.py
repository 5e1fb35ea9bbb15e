"""Streaming left join of inverter readings with weather."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from sunledger.columns import PLANT_TIME_KEY
from sunledger.functions.numbers import all_not_null
from sunledger.functions.times import (
    HOUR,
    LATE_AFTER,
    MICROS_PER_SECOND,
    arrived_late,
    period_number,
)
from sunledger.sources import files
from sunledger.sources.feeds import union_by_name
from sunledger.sources.tables import BatchTable, HourlyLog, collect_epoch_hours
from sunledger.sources.warehouse import Warehouse
from sunledger.streaming.job import StreamJob, for_each_batch
from sunledger.streaming.pairing import (
    ARRIVAL_SCHEMA,
    JOINED_SCHEMA,
    union_streams,
    join_incremental,
    unmatched,
)


class WeatherJoinJob(StreamJob):
    """Left-joins two streams whose rows may arrive up to `allowed_lateness` seconds after their event time.

    Each feed must arrive in `received_at` order. Matches are appended as soon as both rows are available. An
    unmatched reading is appended once every feed has passed the end of its hour plus the allowed lateness, so
    an idle feed delays unmatched readings, just as it would hold back a watermark.

    Spark's stream-stream join derives its watermark from `ts`, so one logger with a clock set in the future
    would expire state for the whole fleet. It also cannot split a hot key. This job instead buffers rows in a
    state table partitioned by hour, and each batch runs a regular join against only the hours it touches or
    expires. An idle feed therefore does not slow batches down. A batch reads only state written by earlier
    batches, so a replayed batch starts from the same state.
    """

    name = "readings_joined"

    def __init__(
        self,
        warehouse: Warehouse,
        generation: DataFrame,
        weather: DataFrame,
        feeds: Sequence[str],
        allowed_lateness: int = LATE_AFTER,
    ):
        super().__init__(warehouse)
        self._arrivals = union_streams(generation, weather)
        self._feeds = feeds
        self._patience = allowed_lateness
        self._joined = BatchTable(self.spark, self.table_path, JOINED_SCHEMA)
        self._waiting = HourlyLog(
            self.spark, warehouse.state_path(self.name, "waiting"), ARRIVAL_SCHEMA
        )
        self.set_aside = BatchTable(
            self.spark,
            f"{self.table_path}_set_aside",
            f"reason string, feed string, date_time string, received_at timestamp, {JOINED_SCHEMA}",
        )

    def writer(self) -> DataStreamWriter:
        reject_reason = F.when(~all_not_null(*PLANT_TIME_KEY), "keyless").when(
            arrived_late(self._patience), "late"
        )
        flagged_df = self._arrivals.withColumn("reason", reject_reason).select(
            *self.set_aside.columns, "is_weather"
        )
        return for_each_batch(flagged_df, self._advance)

    def result(self) -> DataFrame:
        return self._joined.read()

    def drain(self) -> DataFrame:
        """Process all available data, then flush buffered unmatched readings with null weather columns.

        They are written to the next batch's directory. If the stream resumes, that batch overwrites them and
        they remain buffered, so draining early never changes the final result.
        """
        super().drain()
        last_progress = max(
            map(self._progress, (0, 1)), key=lambda progress: progress["batch_no"]
        )
        next_batch = last_progress["batch_no"] + 1
        self._joined.write(
            next_batch,
            unmatched(
                self._waiting.read_hours(last_progress["open_hours"], next_batch)
            ),
        )
        return self.result()

    def _advance(self, batch_df: DataFrame, batch_no: int) -> None:
        progress = self._progress(batch_no - 1)
        last_received_by_feed = progress["clocks"]
        prev_open_hours = set(progress["open_hours"])
        for feed, batch_max in (
            batch_df.groupBy("feed")
            .agg(F.max(F.unix_micros("received_at")))
            .dropna()
            .collect()
        ):
            last_received_by_feed[feed] = max(
                batch_max, last_received_by_feed.get(feed, batch_max)
            )
        watermark_hour = self._first_open_hour(last_received_by_feed)
        is_open = period_number("ts", HOUR) >= watermark_hour

        valid_df = batch_df.filter(F.col("reason").isNull()).select(
            *self._waiting.columns
        )
        batch_hours = collect_epoch_hours(valid_df)
        buffered_df = self._waiting.read_hours(prev_open_hours & batch_hours, batch_no)
        expired_df = self._waiting.read_hours(
            (hour for hour in prev_open_hours if hour < watermark_hour), batch_no
        )
        unmatched_df = unmatched(expired_df.union(valid_df.filter(~is_open)))

        self.set_aside.write(batch_no, batch_df.filter(F.col("reason").isNotNull()))
        self._joined.write(
            batch_no,
            union_by_name([join_incremental(valid_df, buffered_df), unmatched_df]),
        )
        self._waiting.append(batch_no, valid_df.filter(is_open))
        open_hours = sorted(
            hour for hour in prev_open_hours | batch_hours if hour >= watermark_hour
        )
        new_progress = {
            "batch_no": batch_no,
            "clocks": last_received_by_feed,
            "open_hours": open_hours,
        }
        files.write_note(self.spark, self._progress_path(batch_no), new_progress)

    def _first_open_hour(self, last_received_by_feed: dict[str, int]) -> float:
        """Return the earliest epoch hour for which any feed can still deliver an on-time row."""
        if any(feed not in last_received_by_feed for feed in self._feeds):
            return -math.inf
        return (
            min(last_received_by_feed.values()) // MICROS_PER_SECOND - self._patience
        ) // HOUR

    def _progress(self, batch_no: int) -> dict:
        initial_progress = {"batch_no": -1, "clocks": {}, "open_hours": []}
        return (
            files.read_metadata(self.spark, self._progress_path(batch_no))
            or initial_progress
        )

    def _progress_path(self, batch_no: int) -> str:
        """Return the progress file path. Two files alternate so a batch never overwrites its starting state."""
        return self.warehouse.state_path(self.name, f"progress-{batch_no % 2}.json")
