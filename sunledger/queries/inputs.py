"""Shared query inputs, derived from a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from sunledger.columns import INVERTER_KEY
from sunledger.operators import evaluation, readings, splits
from sunledger.session import checkpoint, materialize_as_parquet
from sunledger.sources.feeds import SCORED_READINGS, Telemetry


def generation(spark: SparkSession, data_dir: str) -> DataFrame:
    return Telemetry.in_folder(spark, data_dir).generation()


def weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return Telemetry.in_folder(spark, data_dir).weather()


def load_raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.build_raw_readings(
        generation(spark, data_dir), weather(spark, data_dir)
    )


def load_matched_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw readings that have a matching weather row."""
    return readings.build_raw_readings(
        generation(spark, data_dir), weather(spark, data_dir), keep_unmatched=False
    )


def materialize_daylight_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the raw daylight readings so the join runs only once for both training and scoring."""
    return materialize_as_parquet(
        readings.filter_daylight(load_matched_readings(spark, data_dir)).select(
            *readings.CLEAN_COLUMNS
        )
    )


def load_clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.clean(load_matched_readings(spark, data_dir))


def materialize_clean_readings(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Checkpoint the given columns of the clean readings so multi-pass operators do not recompute the join."""
    return checkpoint(load_clean_readings(spark, data_dir).select(*columns))


def examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.examples(load_clean_readings(spark, data_dir))


def materialize_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.materialize_by_date(examples(spark, data_dir))


def materialize_examples_without_inverter(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Materialize the examples without the inverter key, for queries that only report aggregate error metrics."""
    return splits.materialize_by_date(examples(spark, data_dir).drop(*INVERTER_KEY))


def build_baseline_split(spark: SparkSession, data_dir: str) -> splits.TimeSplit:
    return splits.split_by_time(materialize_examples(spark, data_dir))


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.with_residuals(SCORED_READINGS.in_folder(data_dir).read(spark))


ISO_TIME_SQL = r"""CASE WHEN regexp_full_match(date_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
    AND NOT contains(date_time, '0000') THEN try_strptime(date_time, '%Y-%m-%d %H:%M:%S') END"""

DAY_FIRST_TIME_SQL = r"""CASE WHEN regexp_full_match(date_time, '\d\d-\d\d-\d{4} ([01]\d|2[0-3]):[0-5]\d')
    AND NOT contains(date_time, '0000') THEN try_strptime(date_time, '%d-%m-%Y %H:%M') END"""

RMSE_SQL = "sqrt(avg(residual * residual))"

R2_SQL = "CASE WHEN min(ac_power) < max(ac_power) THEN 1 - avg(residual * residual) / var_pop(ac_power) END"

# Each fragment below is a WITH clause without a final SELECT, and adds CTEs to the previous one.
GENERATION_SQL = f"""
WITH generation AS (
    SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at)
    FROM (SELECT *, {DAY_FIRST_TIME_SQL} AS ts, 'generation_dayfirst' AS feed FROM generation_dayfirst
          UNION ALL BY NAME
          SELECT *, {ISO_TIME_SQL} AS ts, 'generation_iso' AS feed FROM generation_iso)
)"""

FEEDS_SQL = f"""{GENERATION_SQL}, skies AS (
    SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at),
           {ISO_TIME_SQL} AS ts, 'weather' AS feed
    FROM weather
)"""

RAW_SQL = f"""{FEEDS_SQL}, raw AS (
    SELECT strftime(g.ts, '%Y-%m-%d %H:%M:%S') AS date_time, g.plant_id, g.source_key, dc_power, ac_power,
           status_note, g.received_at, g.ts,
           hour(g.ts)::INT AS hour, day(g.ts)::INT AS day, month(g.ts)::INT AS month,
           ambient_temperature, module_temperature, irradiation
    FROM generation g LEFT JOIN skies w ON g.plant_id = w.plant_id AND g.ts = w.ts
)"""

CLEAN_SQL = f"""{RAW_SQL}, clean AS (
    SELECT ts, plant_id, source_key, ac_power, dc_power, ambient_temperature, module_temperature,
           irradiation, hour, day, month
    FROM raw WHERE NOT isnan(ac_power) AND NOT isnan(irradiation)
)"""

EXAMPLES_SQL = f"""{CLEAN_SQL}, examples AS (
    SELECT * FROM clean
    WHERE irradiation > 0 AND isfinite(irradiation) AND isfinite(ac_power) AND isfinite(dc_power)
      AND isfinite(ambient_temperature) AND isfinite(module_temperature)
)"""

SIDES_SQL = f"""{EXAMPLES_SQL}, progress AS (
    SELECT ts, count(*) OVER (ORDER BY ts) AS so_far, count(*) OVER () AS total FROM examples
), baseline AS (
    SELECT min(ts) AS cutoff FROM progress WHERE so_far * 100 >= total * 80
), sides AS (
    SELECT *, CASE WHEN ts <= (SELECT cutoff FROM baseline) THEN 'train' ELSE 'test' END AS side FROM examples
)"""

PREDICTION_ROWS_SQL = """
    SELECT make_timestamp(epoch_us(ts)) AS ts, plant_id, source_key, ac_power, prediction,
           ac_power - prediction AS residual, model
    FROM scored_readings WHERE isfinite(ac_power) AND isfinite(prediction)
"""

PREDICTIONS_SQL = f"WITH predictions AS ({PREDICTION_ROWS_SQL})"
