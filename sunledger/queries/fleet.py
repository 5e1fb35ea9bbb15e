"""Availability and production queries for plants and inverters."""

from pyspark.sql import DataFrame, SparkSession

from sunledger.operators import availability, production
from sunledger.queries import inputs
from sunledger.queries.inputs import CLEAN_SQL, FEEDS_SQL, GENERATION_SQL
from sunledger.sources.feeds import Telemetry


def nearest_weather_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings with missing weather, imputed from the plant's nearest observation within 30 minutes."""
    generation = inputs.generation(spark, data_dir)
    weather = inputs.weather(spark, data_dir)
    return availability.impute_nearest_weather(generation, weather)


NEAREST_WEATHER_FILL_SQL = f"""{FEEDS_SQL}, usable AS (
    SELECT plant_id, ts, avg(ambient_temperature) FILTER (isfinite(ambient_temperature)) AS ambient_temperature,
           avg(module_temperature) FILTER (isfinite(module_temperature)) AS module_temperature,
           avg(irradiation) AS irradiation
    FROM skies WHERE isfinite(irradiation) GROUP BY plant_id, ts
), orphans AS (
    SELECT *, row_number() OVER () AS row_id FROM generation ANTI JOIN usable USING (plant_id, ts)
    WHERE plant_id IS NOT NULL AND ts IS NOT NULL
)
SELECT o.ts, o.plant_id, source_key, ac_power, u.ts AS weather_ts,
       ambient_temperature, module_temperature, irradiation
FROM orphans o LEFT JOIN usable u
  ON o.plant_id = u.plant_id AND u.ts BETWEEN o.ts - INTERVAL 30 MINUTE AND o.ts + INTERVAL 30 MINUTE
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY abs(epoch(u.ts) - epoch(o.ts)), u.ts) = 1
"""


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in which an inverter missed its 15-minute reports."""
    return availability.find_reporting_gaps(inputs.generation(spark, data_dir))


REPORTING_GAPS_SQL = f"""{GENERATION_SQL}
SELECT plant_id, source_key, lag(ts) OVER (PARTITION BY plant_id, source_key ORDER BY ts) AS last_seen,
       ts AS next_seen, date_diff('second', last_seen, next_seen) // 900 - 1 AS missed_reports
FROM generation WHERE plant_id IS NOT NULL AND source_key IS NOT NULL AND ts IS NOT NULL
QUALIFY missed_reports > 0
"""


def daily_plant_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily AC energy and peak power per plant, counting duplicate readings once."""
    return production.daily_plant_energy(inputs.generation(spark, data_dir))


DAILY_PLANT_ENERGY_SQL = f"""{GENERATION_SQL}, slots AS (
    SELECT plant_id, source_key, time_bucket(INTERVAL 15 MINUTE, ts) AS slot, avg(ac_power) AS power
    FROM generation
    WHERE plant_id IS NOT NULL AND source_key IS NOT NULL AND ts IS NOT NULL AND isfinite(ac_power)
    GROUP BY ALL
)
SELECT plant_id, slot::DATE AS reading_date, count(DISTINCT source_key) AS inverters,
       count(*) AS inverter_slots, 0.25 * sum(power) AS energy_kwh, max(plant_power) AS peak_kw
FROM (SELECT *, sum(power) OVER (PARTITION BY plant_id, slot) AS plant_power FROM slots) GROUP BY ALL
"""


def inverter_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each inverter's efficiency (AC-to-DC power ratio) with that of its plant."""
    telemetry = Telemetry.in_folder(spark, data_dir)
    return production.inverter_efficiency(
        telemetry.unparsed(telemetry.generation_feeds)
    )


INVERTER_EFFICIENCY_SQL = f"""{GENERATION_SQL}
SELECT plant_id, source_key, count(*) AS row_count, sum(ac_power) / sum(dc_power) AS efficiency,
       sum(sum(ac_power)) OVER plant / sum(sum(dc_power)) OVER plant AS plant_efficiency,
       efficiency / plant_efficiency AS relative_efficiency
FROM generation
WHERE plant_id IS NOT NULL AND source_key IS NOT NULL
  AND isfinite(ac_power) AND isfinite(dc_power) AND ac_power > 0 AND dc_power > 0
GROUP BY plant_id, source_key WINDOW plant AS (PARTITION BY plant_id)
"""


def underperforming_inverters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which an inverter's output was well below the median for its plant."""
    return production.find_underperforming_inverters(
        inputs.load_clean_readings(spark, data_dir)
    )


UNDERPERFORMING_INVERTERS_SQL = f"""{CLEAN_SQL}, powers AS (
    SELECT plant_id, source_key, ts, avg(ac_power) AS power
    FROM clean WHERE irradiation > 0 AND isfinite(ac_power) AND source_key IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT *, median(power) OVER peers AS peer_power FROM powers
    WINDOW peers AS (PARTITION BY plant_id, ts) QUALIFY count(*) OVER peers >= 3
)
SELECT plant_id, source_key, ts::DATE AS reading_date, count(*) AS compared_times,
       sum(power) / nullif(sum(peer_power), 0) AS output_ratio
FROM compared GROUP BY 1, 2, 3 HAVING sum(peer_power) > 0 AND output_ratio < 0.8
"""


def daylight_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages in which an inverter kept reporting but produced no power despite sufficient irradiation."""
    return availability.find_daylight_outages(
        inputs.load_clean_readings(spark, data_dir)
    )


DAYLIGHT_OUTAGES_SQL = f"""{CLEAN_SQL}, down AS (
    SELECT plant_id, source_key, ts FROM clean WHERE source_key IS NOT NULL
    GROUP BY ALL HAVING bool_and(ac_power <= 0 AND irradiation > 0.1)
), steps AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY plant_id, source_key ORDER BY ts) AS step FROM down
), chained AS (
    SELECT *, sum(if(step <= INTERVAL 15 MINUTE, 0, 1))
              OVER (PARTITION BY plant_id, source_key ORDER BY ts) AS outage
    FROM steps
)
SELECT plant_id, source_key, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS down_times
FROM chained GROUP BY plant_id, source_key, outage
"""


def outage_energy_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the energy each inverter lost to daylight outages, for prioritizing repairs."""
    return availability.estimate_outage_energy_loss(
        inputs.load_clean_readings(spark, data_dir)
    )


OUTAGE_ENERGY_LOSS_SQL = f"""{CLEAN_SQL}, times AS (
    SELECT plant_id, source_key, ts, bool_and(ac_power <= 0 AND irradiation > 0.1) AS down,
           avg(ac_power) FILTER (isfinite(ac_power)) AS power,
           avg(irradiation) FILTER (isfinite(irradiation)) AS sun, power > 0 AND sun > 0.1 AS working
    FROM clean WHERE source_key IS NOT NULL GROUP BY plant_id, source_key, ts
)
SELECT plant_id, source_key, count(*) FILTER (down) AS down_times,
       count(*) FILTER (working) / nullif(count(*) FILTER (working OR down), 0) AS availability,
       0.25 * sum(sun) FILTER (down) * sum(power) FILTER (working) / sum(sun) FILTER (working) AS lost_kwh
FROM times GROUP BY plant_id, source_key HAVING down_times > 0
"""


def plant_power_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plant's power curve (AC power vs. irradiation)."""
    return production.power_curve(inputs.load_clean_readings(spark, data_dir))


PLANT_POWER_CURVE_SQL = f"""{CLEAN_SQL}
SELECT plant_id, floor(irradiation * 20)::BIGINT AS band, count(*) AS row_count,
       avg(irradiation) AS mean_irradiation, avg(ac_power) AS mean_ac_power,
       stddev_pop(ac_power) AS std_ac_power,
       avg(module_temperature) FILTER (isfinite(module_temperature)) AS mean_module_temperature
FROM clean WHERE isfinite(ac_power) AND isfinite(irradiation) AND irradiation > 0 GROUP BY ALL
"""
