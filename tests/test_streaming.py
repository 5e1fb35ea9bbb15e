"""Test streaming jobs across micro-batches, failures and restarts against batch SQL over the full dataset."""

import os
from collections import Counter
from datetime import UTC, datetime, timedelta

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sunledger.columns import PLANT_TIME_KEY, READING_KEY
from sunledger.functions.numbers import is_finite, all_not_null
from sunledger.functions.times import arrived_late
from sunledger.models.estimators import PowerModel
from sunledger.plans import scoring
from sunledger.queries import inputs, streams
from sunledger.sources import files
from sunledger.sources.feeds import SCORED_READINGS, Telemetry, union_by_name
from sunledger.sources.tables import BatchTable, HourlyLog, PartitionedTable
from sunledger.streaming.hourly import HourlyPowerJob
from sunledger.streaming.ingest import ReadingIngestJob
from sunledger.streaming.predictions import StreamingPredictionJob, ensure_model
from sunledger.streaming.summaries import ErrorMonitorJob, InverterStatusJob
from sunledger.streaming.weather_join import WeatherJoinJob
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.fleets import SMALL_GBT
from tests.stops import list_data_files, stopping_at
from tests.tables import make_timestamp, write_table

STREAMING_FEEDS = [
    "generation_dayfirst",
    "generation_iso",
    "weather",
    "scored_readings",
]
BATCH_BOUNDARY_STRINGS = [
    "01-01 00:00",
    "03-09 20:00",
    "03-10 14:00",
    "03-11 02:00",
    "12-31 00:00",
]
BATCH_BOUNDARIES = [
    make_timestamp(text).replace(tzinfo=UTC) for text in BATCH_BOUNDARY_STRINGS
]


@pytest.fixture
def deliver(awkward_dir, tmp_path):
    """Provide a function that writes the given batches of edge-case data, split by arrival time, to the feed directories."""

    def write_batches(*batch_ids: int, feeds=STREAMING_FEEDS) -> None:
        for name in feeds:
            table = pq.read_table(f"{awkward_dir}/{name}.parquet")
            arrival_time = pc.field(
                "ts" if name == "scored_readings" else "received_at"
            )
            for batch_id in batch_ids:
                path = tmp_path / f"{name}.parquet" / f"{batch_id}.parquet"
                path.parent.mkdir(exist_ok=True)
                pq.write_table(
                    table.filter(
                        (arrival_time >= BATCH_BOUNDARIES[batch_id])
                        & (arrival_time < BATCH_BOUNDARIES[batch_id + 1])
                    ),
                    path,
                )
                os.utime(path, (1e9 + batch_id, 1e9 + batch_id))

    return write_batches


@pytest.fixture
def telemetry(spark, tmp_path):
    return Telemetry.in_folder(spark, str(tmp_path))


def make_weather_join_job(warehouse, telemetry) -> WeatherJoinJob:
    feed_names = [feed.name for feed in telemetry.feeds]
    return WeatherJoinJob(
        warehouse,
        telemetry.generation_stream(1),
        telemetry.weather_stream(1),
        feed_names,
    )


def test_ingestion_deduplicates_across_batches_and_replays(
    warehouse, telemetry, deliver, awkward_dir
):
    deliver(0, 3)
    with stopping_at(PartitionedTable, "append_new", call_no=2, after=True):
        ReadingIngestJob(warehouse, telemetry.generation_stream(1)).drain()
    deliver(2, 1)
    job = ReadingIngestJob(warehouse, telemetry.generation_stream(1))

    assert_matches_sql(job.drain(), streams.STREAM_INGEST_READINGS_SQL, awkward_dir)
    null_key_df = telemetry.generation().filter(~all_not_null(*READING_KEY))
    assert_same_rows(job.quarantine.read(), null_key_df.select(job.quarantine.columns))


def test_ingestion_drops_late_duplicates_but_keeps_changed_power(
    warehouse, telemetry, tmp_path
):
    reading = (1, "A", None, float("nan"))
    months_later = make_timestamp("12-01 00:00")
    original_rows = [
        ("01-03-2024 12:00", *reading, None, make_timestamp("03-01 12:05"))
    ]
    redelivered_rows = [
        ("2024-03-01 12:00:00", *values, "resent", months_later)
        for values in (reading, (1, "A", None, None))
    ]
    for batch_id, (day_first_rows, iso_rows) in enumerate(
        [(original_rows, []), ([], redelivered_rows)]
    ):
        write_table(
            tmp_path / f"generation_dayfirst.parquet/{batch_id}.parquet",
            "generation_dayfirst",
            day_first_rows,
        )
        write_table(
            tmp_path / f"generation_iso.parquet/{batch_id}.parquet",
            "generation_iso",
            iso_rows,
        )
        ingested_df = ReadingIngestJob(warehouse, telemetry.generation_stream()).drain()
    assert_same_rows(ingested_df.select("ac_power"), [(float("nan"),), (None,)])


@pytest.mark.parametrize(
    "job, sql",
    [
        (HourlyPowerJob, streams.STREAM_HOURLY_POWER_SQL),
        (InverterStatusJob, streams.STREAM_INVERTER_STATUS_SQL),
        (ErrorMonitorJob, streams.STREAM_ERROR_MONITOR_SQL),
    ],
    ids=["hourly power", "inverter status", "error monitor"],
)
def test_streaming_aggregations_count_late_rows_once(
    spark, warehouse, telemetry, deliver, tmp_path, awkward_dir, job, sql
):
    def drain():
        if job is ErrorMonitorJob:
            return job(
                warehouse, SCORED_READINGS.in_folder(str(tmp_path)).stream(spark, 1)
            ).drain()
        return job(warehouse, telemetry.generation_stream(1)).drain()

    deliver(1, 3)
    with stopping_at(PartitionedTable, "replace_partitions", call_no=2, after=True):
        drain()
    deliver(0, 2)
    assert_matches_sql(drain(), sql, awkward_dir)


def test_late_reading_rewrites_only_its_hourly_partition(
    warehouse, telemetry, tmp_path
):
    write_table(
        tmp_path / "generation_dayfirst.parquet/0.parquet", "generation_dayfirst", []
    )
    file_snapshots = []
    for batch_id, hours in enumerate([(10, 11, 12), (11,)]):
        readings = [
            (f"2024-03-01 {hour}:15:00", 1, "A", 2.0, 1.0, None, None) for hour in hours
        ]
        write_table(
            tmp_path / f"generation_iso.parquet/{batch_id}.parquet",
            "generation_iso",
            readings,
        )
        job = HourlyPowerJob(warehouse, telemetry.generation_stream())
        job.drain()
        file_snapshots.append(list_data_files(job.table_path))
    assert (len(file_snapshots[0] & file_snapshots[1]), len(file_snapshots[1])) == (
        2,
        3,
    )
    assert_same_rows(job.result().select("row_count"), [(1,), (2,), (1,)])


def test_running_stream_picks_up_new_files(warehouse, telemetry, deliver, awkward_dir):
    deliver(0)
    job = InverterStatusJob(warehouse, telemetry.generation_stream())
    query = job.start(every="200 milliseconds")
    try:
        query.processAllAvailable()
        deliver(1, 2, 3)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(job.result(), streams.STREAM_INVERTER_STATUS_SQL, awkward_dir)


@pytest.mark.parametrize(
    "stop", [(BatchTable, "write", 3), (files, "write_note", 1, True)]
)
def test_weather_join_recovers_from_early_drains_and_failures(
    warehouse, telemetry, deliver, awkward_dir, stop
):
    deliver(0, 1)
    make_weather_join_job(warehouse, telemetry).drain()
    deliver(2, 3)
    with stopping_at(*stop):
        make_weather_join_job(warehouse, telemetry).drain()

    for _ in range(2):
        job = make_weather_join_job(warehouse, telemetry)
        assert_matches_sql(job.drain(), streams.STREAM_WEATHER_JOIN_SQL, awkward_dir)
    invalid_df = union_by_name([telemetry.generation(), telemetry.weather()]).filter(
        ~all_not_null(*PLANT_TIME_KEY) | arrived_late()
    )
    quarantined_df = job.set_aside.read().drop("reason")
    assert_same_rows(quarantined_df, invalid_df.select(quarantined_df.columns))


def test_weather_join_evicts_hours_behind_all_feed_watermarks(
    spark, warehouse, telemetry, deliver
):
    deliver(0, 1)
    make_weather_join_job(warehouse, telemetry).drain()
    oldest_open_hour = min(
        files.read_metadata(
            spark, warehouse.state_path(WeatherJoinJob.name, "progress-1.json")
        )["open_hours"]
    )
    assert datetime(1970, 1, 1) + timedelta(hours=oldest_open_hour) == make_timestamp(
        "03-10 07:00"
    )


def test_idle_feed_does_not_increase_rows_read_per_batch(
    spark, warehouse, telemetry, tmp_path, monkeypatch
):
    read_hours = HourlyLog.read_hours
    rows_read = Counter()

    def read_and_count_rows(log, hours, before_batch):
        df = read_hours(log, hours, before_batch)
        rows_read[before_batch] += df.count()
        return df

    monkeypatch.setattr(HourlyLog, "read_hours", read_and_count_rows)
    for name in ("generation_dayfirst", "weather"):
        write_table(tmp_path / f"{name}.parquet/0.parquet", name, [])
    for batch_id in range(10):
        ts = make_timestamp("03-01 00:00") + timedelta(minutes=30 * batch_id)
        path = tmp_path / f"generation_iso.parquet/{batch_id}.parquet"
        write_table(
            path,
            "generation_iso",
            [(str(ts), plant_id, "A", 2.0, 1.0, None, ts) for plant_id in range(20)],
        )
        os.utime(path, (1e9 + batch_id, 1e9 + batch_id))

    assert make_weather_join_job(warehouse, telemetry).drain().count() == 200
    assert [rows_read[batch_id] for batch_id in range(10)] == [0, 20] * 5
    assert (
        spark.read.parquet(warehouse.state_path(WeatherJoinJob.name, "waiting")).count()
        == 200
    )


def test_streaming_predictions_match_batch_scoring_in_any_arrival_order(
    spark, warehouse, telemetry, deliver, awkward_dir
):
    history = Telemetry.in_folder(spark, awkward_dir)
    model_dir = warehouse.model_path(scoring.MODEL_NAME)
    generation_feeds = STREAMING_FEEDS[:2]
    weather_feeds = ["weather"]

    def create_job() -> StreamingPredictionJob:
        ensure_model(warehouse, history, SMALL_GBT)
        return StreamingPredictionJob(
            warehouse, telemetry.generation_stream(), telemetry.weather_stream()
        )

    deliver(0, 1, 2)
    query = create_job().start(every="200 milliseconds")
    model_files = list_data_files(model_dir)
    try:
        for feeds in generation_feeds[:1], weather_feeds:
            deliver(3, feeds=feeds)
            query.processAllAvailable()
    finally:
        query.stop()
    count_before_restart = create_job().result().count()
    deliver(3, feeds=generation_feeds[1:])
    with stopping_at(HourlyLog, "append", after=True):
        create_job().drain()
    streamed_df = create_job().drain()

    assert list_data_files(model_dir) == model_files
    assert 0 < count_before_restart < streamed_df.count()
    is_after_cutoff = (
        F.unix_micros("ts") > PowerModel.card(spark, model_dir)["cutoff_micros"]
    )
    batch_df = scoring.fill_missing_power(
        warehouse, inputs.load_raw_readings(spark, awkward_dir)
    ).filter(is_after_cutoff)
    assert_same_rows(
        streamed_df.drop("residual"),
        batch_df.select(streamed_df.drop("residual").columns),
    )
    assert streamed_df.filter(
        F.col("residual").isNull() == is_finite("ac_power")
    ).isEmpty()
