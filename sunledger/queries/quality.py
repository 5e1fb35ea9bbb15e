"""Data quality checks on the raw feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.columns import POWER_MEASURES, WEATHER_MEASURES
from sunledger.operators import quality
from sunledger.queries import inputs
from sunledger.queries.inputs import EXAMPLES_SQL, FEEDS_SQL, GENERATION_SQL
from sunledger.sources.feeds import Telemetry, union_by_name


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed value and row count of each distinct timestamp string, per feed."""
    return union_by_name(
        quality.audit_timestamps(feed.read(spark), feed.time_pattern).select(
            F.lit(feed.name).alias("feed"), "*"
        )
        for feed in Telemetry.in_folder(spark, data_dir).feeds
    )


PARSE_TIMESTAMPS_SQL = f"""{FEEDS_SQL}
SELECT feed, date_time, count(*) AS row_count, ts, strftime(ts, '%Y-%m-%d %H:%M:%S') AS canonical_time,
       hour(ts)::INT AS hour, day(ts)::INT AS day, month(ts)::INT AS month, epoch(ts)::BIGINT AS epoch_seconds
FROM (SELECT feed, date_time, ts FROM generation UNION ALL SELECT feed, date_time, ts FROM skies)
GROUP BY feed, date_time, ts
"""


def repeated_weather_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (plant, timestamp) weather keys and count the extra rows they add to the join."""
    return quality.repeated_weather_keys(
        inputs.generation(spark, data_dir), inputs.weather(spark, data_dir)
    )


REPEATED_WEATHER_KEYS_SQL = f"""{FEEDS_SQL}, repeated AS (
    SELECT plant_id, ts, count(*) AS weather_rows,
           count(DISTINCT (ambient_temperature, module_temperature, irradiation)) AS distinct_versions
    FROM skies WHERE plant_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL HAVING count(*) > 1
)
SELECT r.*, count(g.ts) AS readings, count(g.ts) * (weather_rows - 1) AS extra_rows
FROM repeated r LEFT JOIN generation g ON g.plant_id = r.plant_id AND g.ts = r.ts
GROUP BY r.plant_id, r.ts, weather_rows, distinct_versions
"""


def weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute join coverage between readings and weather, per plant and date."""
    return quality.weather_coverage(
        inputs.generation(spark, data_dir), inputs.weather(spark, data_dir)
    )


WEATHER_COVERAGE_SQL = f"""{FEEDS_SQL}, marks AS (
    SELECT plant_id, ts, true AS is_reading,
           EXISTS (FROM skies w WHERE w.plant_id = g.plant_id AND w.ts = g.ts) AS met
    FROM generation g
    UNION ALL
    SELECT DISTINCT plant_id, ts, false, EXISTS (FROM generation g WHERE w.plant_id = g.plant_id AND w.ts = g.ts)
    FROM skies w
)
SELECT plant_id, ts::DATE AS reading_date, count(*) FILTER (is_reading) AS readings,
       count(*) FILTER (is_reading AND NOT met) AS unmatched_readings,
       count(*) FILTER (NOT is_reading) AS weather_times,
       count(*) FILTER (NOT is_reading AND NOT met) AS unused_weather_times,
       1 - unmatched_readings / nullif(readings, 0) AS matched_share
FROM marks WHERE plant_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
"""


def measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measure per feed and plant: missing, zero and negative counts, and summary statistics."""
    telemetry = Telemetry.in_folder(spark, data_dir)
    keys = ["feed", "plant_id"]
    generation = quality.profile_measures(
        telemetry.unparsed(telemetry.generation_feeds), keys, POWER_MEASURES
    )
    weather = quality.profile_measures(
        telemetry.unparsed(telemetry.weather_feeds), keys, WEATHER_MEASURES
    )
    return generation.unionByName(weather)


MEASURE_PROFILE_SQL = f"""{FEEDS_SQL}, measures AS (
    SELECT feed, plant_id, unnest(['dc_power', 'ac_power']) AS measure, unnest([dc_power, ac_power]) AS x
    FROM generation
    UNION ALL
    SELECT feed, plant_id, unnest(['ambient_temperature', 'module_temperature', 'irradiation']),
           unnest([ambient_temperature, module_temperature, irradiation])
    FROM skies
)
SELECT feed, plant_id, measure, count(*) AS row_count, count(*) FILTER (x IS NULL) AS null_count,
       count(*) FILTER (NOT isfinite(x)) AS non_finite_count, count(*) FILTER (finite = 0) AS zero_count,
       count(*) FILTER (finite < 0) AS negative_count, min(finite) AS min_value, max(finite) AS max_value,
       avg(finite) AS mean_value, stddev_pop(finite) AS std_dev
FROM (SELECT *, CASE WHEN isfinite(x) THEN x END AS finite FROM measures) GROUP BY ALL
"""


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per plant at each pipeline stage, from input files to training examples."""
    return quality.stage_counts(
        inputs.generation(spark, data_dir), inputs.weather(spark, data_dir)
    )


STAGE_COUNTS_SQL = f"""{EXAMPLES_SQL}
SELECT plant_id, count(*) FILTER (stage = 1) AS generation_rows, count(*) FILTER (stage = 2) AS raw_rows,
       count(*) FILTER (stage = 3) AS clean_rows, count(*) FILTER (stage = 4) AS daylight_rows,
       count(*) FILTER (stage = 5) AS example_rows
FROM (SELECT plant_id, 1 AS stage FROM generation
      UNION ALL SELECT plant_id, 2 FROM raw
      UNION ALL SELECT plant_id, 3 FROM clean
      UNION ALL SELECT plant_id, 4 FROM clean WHERE irradiation > 0
      UNION ALL SELECT plant_id, 5 FROM examples)
GROUP BY plant_id
"""


def frozen_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least an hour in which a weather sensor was stuck on the same values."""
    return quality.find_stuck_sensors(inputs.weather(spark, data_dir))


FROZEN_SENSORS_SQL = f"""{FEEDS_SQL}, reports AS (
    SELECT ts, plant_id, source_key, if(count(DISTINCT state) = 1 AND bool_and(finite), min(state), NULL) AS state
    FROM (SELECT *, struct_pack(plant_id, source_key, ambient_temperature, module_temperature, irradiation) AS state,
                 isfinite(ambient_temperature + module_temperature + irradiation) IS TRUE AS finite FROM skies)
    WHERE plant_id IS NOT NULL AND source_key IS NOT NULL AND ts IS NOT NULL GROUP BY ts, plant_id, source_key
), chained AS (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY plant_id, source_key ORDER BY ts) AS episode
    FROM (SELECT *, ts - lag(ts) OVER sensor <= INTERVAL 15 MINUTE AND state = lag(state) OVER sensor AS continues
          FROM reports WINDOW sensor AS (PARTITION BY plant_id, source_key ORDER BY ts))
)
SELECT state.*, first_ts, last_ts, reports
FROM (SELECT state, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS reports
      FROM chained GROUP BY state, episode HAVING count(*) >= 4)
"""


def mistyped_inverter_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inverter keys that differ from another key in the same plant only by case or surrounding spaces."""
    telemetry = Telemetry.in_folder(spark, data_dir)
    return quality.find_mistyped_inverter_keys(
        telemetry.unparsed(telemetry.generation_feeds)
    )


MISTYPED_INVERTER_KEYS_SQL = f"""{GENERATION_SQL}
SELECT plant_id, source_key, count(*) AS row_count, first(source_key) OVER spellings AS likely_key,
       first(count(*)) OVER spellings AS likely_key_rows
FROM generation WHERE plant_id IS NOT NULL AND source_key IS NOT NULL GROUP BY plant_id, source_key
WINDOW spellings AS (PARTITION BY plant_id, lower(trim(source_key, ' ')) ORDER BY count(*) DESC, source_key)
QUALIFY source_key <> likely_key
"""


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival delays at the collector, per feed and plant."""
    return quality.arrival_delays(
        union_by_name(
            [inputs.generation(spark, data_dir), inputs.weather(spark, data_dir)]
        )
    )


ARRIVAL_DELAYS_SQL = f"""{FEEDS_SQL}
SELECT feed, plant_id, count(*) AS row_count, count(*) FILTER (received_at < ts) AS ahead_of_time,
       count(*) FILTER (received_at > ts + INTERVAL 1 HOUR) AS after_1h,
       count(*) FILTER (received_at > ts + INTERVAL 6 HOUR) AS after_6h,
       count(*) FILTER (received_at > ts + INTERVAL 24 HOUR) AS after_24h
FROM (FROM generation UNION ALL BY NAME FROM skies) WHERE plant_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
"""
