"""Queries that run each streaming job in a scratch warehouse until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from sunledger.queries.evaluation import ERROR_SUMMARY_SQL
from sunledger.queries.inputs import FEEDS_SQL, GENERATION_SQL, PREDICTIONS_SQL
from sunledger.sources.feeds import SCORED_READINGS, Telemetry
from sunledger.sources.warehouse import Warehouse
from sunledger.streaming.hourly import HourlyPowerJob
from sunledger.streaming.ingest import ReadingIngestJob
from sunledger.streaming.predictions import StreamingPredictionJob, ensure_model
from sunledger.streaming.summaries import ErrorMonitorJob, InverterStatusJob
from sunledger.streaming.weather_join import WeatherJoinJob

# These runs backfill weeks of history at once and then stop. Hourly partitions keep the later micro-batches
# of a live job small, but here they would only create more files.
CATCH_UP_PARTITION_HOURS = 24


def _read_generation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return Telemetry.in_folder(spark, data_dir).generation_stream()


def stream_ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both generation feeds into one table, deduplicating redelivered readings."""
    generation = _read_generation_stream(spark, data_dir)
    return ReadingIngestJob(
        Warehouse.scratch(spark), generation, CATCH_UP_PARTITION_HOURS
    ).drain()


STREAM_INGEST_READINGS_SQL = f"""{GENERATION_SQL}
SELECT DISTINCT ts, plant_id, source_key, dc_power, ac_power
FROM generation WHERE plant_id IS NOT NULL AND source_key IS NOT NULL AND ts IS NOT NULL
"""


def stream_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the generation and weather streams, allowing either side to arrive up to six hours late."""
    telemetry = Telemetry.in_folder(spark, data_dir)
    streams = telemetry.generation_stream(), telemetry.weather_stream()
    return WeatherJoinJob(
        Warehouse.scratch(spark), *streams, [feed.name for feed in telemetry.feeds]
    ).drain()


STREAM_WEATHER_JOIN_SQL = f"""{FEEDS_SQL}
SELECT ts, plant_id, g.source_key, dc_power, ac_power, ambient_temperature, module_temperature, irradiation
FROM (FROM generation WHERE plant_id IS NOT NULL AND received_at <= ts + INTERVAL 6 HOUR) g
LEFT JOIN (FROM skies WHERE received_at <= ts + INTERVAL 6 HOUR) USING (ts, plant_id)
"""


def stream_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streaming readings with a model trained once on historical data."""
    warehouse = Warehouse.scratch(spark)
    telemetry = Telemetry.in_folder(spark, data_dir)
    ensure_model(warehouse, telemetry)
    return StreamingPredictionJob(
        warehouse, telemetry.generation_stream(), telemetry.weather_stream()
    ).drain()


def stream_hourly_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate hourly AC power per plant from streaming readings."""
    generation = _read_generation_stream(spark, data_dir)
    return HourlyPowerJob(
        Warehouse.scratch(spark), generation, CATCH_UP_PARTITION_HOURS
    ).drain()


STREAM_HOURLY_POWER_SQL = f"""{GENERATION_SQL}
SELECT plant_id, date_trunc('hour', ts) AS hour_start, count(*) AS row_count,
       count(*) FILTER (ac_power > 0) AS producing_rows, avg(ac_power) AS mean_ac_power,
       max(ac_power) AS max_ac_power
FROM generation WHERE plant_id IS NOT NULL AND ts IS NOT NULL AND isfinite(ac_power) GROUP BY ALL
"""


def stream_inverter_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one status row per inverter with its latest reading and the last time it produced power."""
    return InverterStatusJob(
        Warehouse.scratch(spark), _read_generation_stream(spark, data_dir)
    ).drain()


STREAM_INVERTER_STATUS_SQL = f"""{GENERATION_SQL}
SELECT plant_id, source_key, max(ts) AS last_ts,
       last(ac_power ORDER BY ts, received_at, ac_power) AS last_ac_power,
       max(ts) FILTER (ac_power > 0) AS last_producing_ts, count(*) AS row_count,
       count(*) FILTER (received_at > ts + INTERVAL 6 HOUR) AS late_rows
FROM generation
WHERE plant_id IS NOT NULL AND source_key IS NOT NULL AND ts IS NOT NULL AND isfinite(ac_power) GROUP BY ALL
"""


def stream_error_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain error metrics per model over a 24-hour sliding window of streaming scored readings."""
    return ErrorMonitorJob(
        Warehouse.scratch(spark), SCORED_READINGS.in_folder(data_dir).stream(spark)
    ).drain()


STREAM_ERROR_MONITOR_SQL = f"""{PREDICTIONS_SQL}
SELECT model, time_bucket(INTERVAL 6 HOUR, ts) - to_hours(hours_back) AS window_start, {ERROR_SUMMARY_SQL}
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM predictions) GROUP BY 1, 2
"""
