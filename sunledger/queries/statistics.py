"""Statistical checks on the examples: feature correlations, drift and a persistence baseline."""

from pyspark.sql import DataFrame, SparkSession

from sunledger.operators import readings, splits, statistics
from sunledger.queries import inputs
from sunledger.queries.inputs import R2_SQL, RMSE_SQL, SIDES_SQL

VARIABLE_NAMES_SQL = """unnest(range(8)) AS place,
    unnest(['irradiation', 'ambient_temperature', 'module_temperature', 'dc_power',
            'hour', 'day', 'month', 'ac_power']) AS variable"""

VARIABLES_SQL = f"""{SIDES_SQL}, variables AS MATERIALIZED (
    SELECT row_id, side, {VARIABLE_NAMES_SQL},
           unnest([irradiation, ambient_temperature, module_temperature, dc_power,
                   hour, day, month, ac_power]) AS x
    FROM (SELECT *, row_number() OVER () AS row_id FROM sides)
)"""


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the seven features and AC power."""
    return statistics.compute_correlations(inputs.examples(spark, data_dir))


FEATURE_CORRELATIONS_SQL = f"""{VARIABLES_SQL}, names AS (SELECT {VARIABLE_NAMES_SQL}), pairs AS (
    SELECT a.variable AS variable_a, b.variable AS variable_b, a.x, b.x AS y
    FROM variables a JOIN variables b ON a.row_id = b.row_id AND a.place < b.place
)
SELECT variable_a, variable_b, count(x) AS row_count,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM (SELECT a.variable AS variable_a, b.variable AS variable_b FROM names a JOIN names b ON a.place < b.place)
LEFT JOIN pairs USING (variable_a, variable_b)
GROUP BY variable_a, variable_b
"""


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each feature and the label between the train and test periods."""
    return statistics.compute_drift(inputs.build_baseline_split(spark, data_dir))


TRAIN_TEST_DRIFT_SQL = f"""{VARIABLES_SQL}, counted AS (
    SELECT variable, x, count(*) FILTER (side = 'train') AS train, count(*) FILTER (side = 'test') AS test
    FROM variables GROUP BY ALL
), totals AS (
    SELECT variable, min(x) FILTER (side = 'train') AS lo, max(x) FILTER (side = 'train') AS hi,
           count(*) FILTER (side = 'train') AS train_rows, avg(x) FILTER (side = 'train') AS train_mean,
           count(*) FILTER (side = 'test') AS test_rows, avg(x) FILTER (side = 'test') AS test_mean
    FROM variables GROUP BY variable HAVING train_rows > 0 AND test_rows > 0
)
SELECT variable, train_mean, test_mean, max(abs(difference)) AS ks_distance,
       sum(if(x BETWEEN lo AND hi, 0, test)) / sum(test) AS outside_share
FROM (SELECT *, sum(train) OVER below / train_rows - sum(test) OVER below / test_rows AS difference
      FROM counted JOIN totals USING (variable) WINDOW below AS (PARTITION BY variable ORDER BY x))
GROUP BY ALL
"""


def persistence_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the persistence baseline (AC power 24 hours earlier) on the test set, per plant."""
    clean_df = inputs.materialize_clean_readings(spark, data_dir, "*")
    return statistics.evaluate_persistence_baseline(
        clean_df, splits.split_by_time(readings.examples(clean_df))
    )


PERSISTENCE_BASELINE_SQL = f"""{SIDES_SQL}, forecasts AS (
    SELECT plant_id, ac_power, ac_power - (
        SELECT avg(c.ac_power) FROM clean c
        WHERE c.plant_id = s.plant_id AND c.source_key = s.source_key AND c.ts = s.ts - INTERVAL 24 HOUR
          AND isfinite(c.ac_power)) AS residual
    FROM sides s WHERE side = 'test'
)
SELECT *
FROM (SELECT plant_id, count(*) AS test_rows, count(residual) AS forecast_rows FROM forecasts GROUP BY ALL)
LEFT JOIN (SELECT plant_id, {RMSE_SQL} AS rmse, {R2_SQL} AS r2
           FROM forecasts WHERE residual IS NOT NULL GROUP BY plant_id) USING (plant_id)
"""
