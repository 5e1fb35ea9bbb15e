"""Queries that build the datasets for the report's figures, one query per dataset."""

from pyspark.sql import DataFrame, SparkSession

from sunledger.columns import LABEL, READING_KEY
from sunledger.operators import distributions, grids
from sunledger.queries import inputs
from sunledger.queries.inputs import CLEAN_SQL, PREDICTIONS_SQL

# Continues a WITH clause that defines points(name, x, y, x_min, x_max, y_min, y_max).
GRID_CELLS_SQL = """, ranged AS (
    SELECT *, x_min - if(x_min = x_max, 0.5, 0) AS x_lo, x_max + if(x_min = x_max, 0.5, 0) AS x_hi,
              y_min - if(y_min = y_max, 0.5, 0) AS y_lo, y_max + if(y_min = y_max, 0.5, 0) AS y_hi
    FROM points
), cells AS (
    SELECT name, least(50, 1 + floor(50 * (x - x_lo) / (x_hi - x_lo)))::INT AS x_bin,
           least(50, 1 + floor(50 * (y - y_lo) / (y_hi - y_lo)))::INT AS y_bin,
           count(*) AS row_count, x_lo, x_hi, y_lo, y_hi
    FROM ranged GROUP BY ALL
)"""

AXIS_EXTREMES_SQL = """min(x) OVER (PARTITION BY name) AS x_min, max(x) OVER (PARTITION BY name) AS x_max,
    min(y) OVER (PARTITION BY name) AS y_min, max(y) OVER (PARTITION BY name) AS y_max"""


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50x50 histogram of actual vs. predicted values per model."""
    return grids.actual_vs_predicted(inputs.predictions(spark, data_dir))


ACTUAL_VS_PREDICTED_SQL = f"""{PREDICTIONS_SQL}, points AS (
    SELECT model AS name, ac_power AS x, prediction AS y,
           min(least(x, y)) OVER (PARTITION BY model) AS x_min,
           max(greatest(x, y)) OVER (PARTITION BY model) AS x_max, x_min AS y_min, x_max AS y_max
    FROM predictions
){GRID_CELLS_SQL}
SELECT name AS model, x_bin AS actual_bin, y_bin AS predicted_bin, row_count, x_lo AS lo, x_hi AS hi FROM cells
"""


def residual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50x50 histogram of residuals vs. predicted values per model."""
    return grids.residual_vs_predicted(inputs.predictions(spark, data_dir))


RESIDUAL_VS_PREDICTED_SQL = f"""{PREDICTIONS_SQL}, points AS (
    SELECT *, {AXIS_EXTREMES_SQL} FROM (SELECT model AS name, prediction AS x, residual AS y FROM predictions)
){GRID_CELLS_SQL}
SELECT name AS model, x_bin AS predicted_bin, y_bin AS residual_bin, row_count,
       x_lo AS predicted_lo, x_hi AS predicted_hi, y_lo AS residual_lo, y_hi AS residual_hi
FROM cells
"""


def feature_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 2D histograms of AC power vs. irradiation, DC power and module temperature."""
    return grids.feature_relationships(
        inputs.materialize_clean_readings(
            spark, data_dir, LABEL, *grids.PLOTTED_FEATURES
        )
    )


FEATURE_RELATIONSHIPS_SQL = f"""{CLEAN_SQL}, points AS (
    SELECT *, {AXIS_EXTREMES_SQL}
    FROM (SELECT unnest(['irradiation', 'dc_power', 'module_temperature']) AS name,
                 unnest([irradiation, dc_power, module_temperature]) AS x, ac_power AS y FROM clean)
    WHERE isfinite(x) AND isfinite(y)
){GRID_CELLS_SQL}
SELECT name AS feature, x_bin AS feature_bin, y_bin AS power_bin, row_count,
       x_lo AS feature_lo, x_hi AS feature_hi, y_lo AS power_lo, y_hi AS power_hi
FROM cells
"""


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet-wide mean AC power by hour of day."""
    return distributions.hourly_profile(inputs.load_clean_readings(spark, data_dir))


HOURLY_PROFILE_SQL = f"""{CLEAN_SQL}
SELECT hour, count(*) AS row_count, avg(ac_power) AS mean_ac_power FROM clean GROUP BY hour
"""


def power_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of AC power with 50 equal-width bins."""
    return distributions.histogram(
        inputs.materialize_clean_readings(spark, data_dir, LABEL)
    )


POWER_HISTOGRAM_SQL = f"""{CLEAN_SQL}, points AS (
    SELECT *, {AXIS_EXTREMES_SQL}
    FROM (SELECT 'ac_power' AS name, ac_power AS x, ac_power AS y FROM clean WHERE isfinite(ac_power))
){GRID_CELLS_SQL}
SELECT bin, lo + (bin - 1) * (hi - lo) / 50 AS bin_lo, lo + bin * (hi - lo) / 50 AS bin_hi,
       coalesce(row_count, 0) AS row_count
FROM (SELECT DISTINCT unnest(range(1, 51))::INT AS bin, x_lo AS lo, x_hi AS hi FROM cells)
LEFT JOIN cells ON bin = x_bin
"""


FENCED_READINGS_SQL = f"""{CLEAN_SQL}, quartiles AS (
    SELECT plant_id, quantile_cont(ac_power, 0.25) AS q1, quantile_cont(ac_power, 0.5) AS median,
           quantile_cont(ac_power, 0.75) AS q3
    FROM clean WHERE isfinite(ac_power) GROUP BY plant_id
), fenced AS (
    SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM clean JOIN quartiles USING (plant_id) WHERE isfinite(ac_power)
)"""


def plant_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact AC power quartiles and box plot whiskers per plant."""
    return distributions.BoxPlot(
        inputs.materialize_clean_readings(spark, data_dir, "plant_id", LABEL)
    ).stats()


PLANT_BOX_STATS_SQL = f"""{FENCED_READINGS_SQL}
SELECT plant_id, count(*) AS row_count, q1, median, q3,
       least(q1, min(ac_power) FILTER (ac_power >= low)) AS whisker_low,
       greatest(q3, max(ac_power) FILTER (ac_power <= high)) AS whisker_high,
       count(*) FILTER (ac_power NOT BETWEEN low AND high) AS outlier_count
FROM fenced GROUP BY plant_id, q1, median, q3
"""


def plant_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings whose AC power is outside their plant's 1.5 * IQR fences."""
    return distributions.BoxPlot(
        inputs.materialize_clean_readings(spark, data_dir, *READING_KEY, LABEL)
    ).outliers()


PLANT_OUTLIERS_SQL = f"""{FENCED_READINGS_SQL}
SELECT ts, plant_id, source_key, ac_power, if(ac_power < low, 'low', 'high') AS side,
       if(ac_power < low, low, high) AS fence
FROM fenced WHERE ac_power NOT BETWEEN low AND high
"""


def plant_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate AC power quartiles per plant in a single pass."""
    return distributions.approximate_quartiles(
        inputs.load_clean_readings(spark, data_dir)
    )


def sampled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample every 100th clean reading in timestamp order."""
    return distributions.systematic_sample(
        inputs.materialize_clean_readings(spark, data_dir, *READING_KEY, LABEL)
    )


SAMPLED_SERIES_SQL = f"""{CLEAN_SQL}
SELECT row_number() OVER (ORDER BY ts, plant_id, source_key NULLS FIRST, ac_power) - 1 AS row_position,
       ts, plant_id, source_key, ac_power
FROM clean QUALIFY row_position % 100 = 0
"""
