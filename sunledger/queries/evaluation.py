"""Accuracy metrics and error analysis for the stored predictions."""

from pyspark.sql import DataFrame, SparkSession

from sunledger.columns import TREE_MODEL
from sunledger.operators import evaluation
from sunledger.queries import inputs
from sunledger.queries.inputs import PREDICTIONS_SQL, R2_SQL, RMSE_SQL


def prediction_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scored readings of all models with their residuals."""
    return inputs.predictions(spark, data_dir)


PREDICTION_RESIDUALS_SQL = f"{PREDICTIONS_SQL} SELECT * FROM predictions"


def model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the predictions table to the gradient-boosted tree (GBT) model."""
    return evaluation.for_model(inputs.predictions(spark, data_dir), TREE_MODEL)


MODEL_PREDICTIONS_SQL = (
    f"{PREDICTIONS_SQL} SELECT * FROM predictions WHERE model = 'GBTRegressor'"
)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, R-squared and the range of actual and predicted values per model."""
    return evaluation.regression_metrics(inputs.predictions(spark, data_dir))


REGRESSION_METRICS_SQL = f"""{PREDICTIONS_SQL}
SELECT model, count(*) AS row_count, {RMSE_SQL} AS rmse, {R2_SQL} AS r2,
       least(min(ac_power), min(prediction)) AS lo, greatest(max(ac_power), max(prediction)) AS hi
FROM predictions GROUP BY model
"""


def prediction_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the endpoints of the identity line (predicted = actual) for each model."""
    return regression_metrics(spark, data_dir).select("model", "lo", "hi")


PREDICTION_BOUNDS_SQL = f"SELECT model, lo, hi FROM ({REGRESSION_METRICS_SQL})"


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error metrics by plant, by inverter and by hour of day."""
    return evaluation.error_by_segment(inputs.predictions(spark, data_dir))


ERROR_SUMMARY_SQL = (
    f"count(*) AS row_count, avg(residual) AS bias, {RMSE_SQL} AS rmse, {R2_SQL} AS r2"
)

ERROR_BY_SEGMENT_SQL = f"""{PREDICTIONS_SQL}
SELECT model, 'inverter' AS segment, plant_id, source_key, NULL::INT AS hour, {ERROR_SUMMARY_SQL}
FROM predictions GROUP BY model, plant_id, source_key
UNION ALL
SELECT model, 'plant', plant_id, NULL, NULL, {ERROR_SUMMARY_SQL} FROM predictions GROUP BY model, plant_id
UNION ALL
SELECT model, 'hour', NULL, NULL, hour(ts)::INT, {ERROR_SUMMARY_SQL} FROM predictions GROUP BY model, hour(ts)
"""


def daily_error_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and rolling seven-day error metrics per model and plant."""
    return evaluation.daily_error_trend(inputs.predictions(spark, data_dir))


DAILY_ERROR_TREND_SQL = f"""{PREDICTIONS_SQL}, days AS (
    SELECT model, plant_id, ts::DATE AS reading_date, count(*) AS row_count, avg(residual) AS bias,
           {RMSE_SQL} AS rmse
    FROM predictions GROUP BY ALL
)
SELECT d.*, count(*) AS row_count_7d, {RMSE_SQL} AS rmse_7d
FROM days d JOIN predictions p
  ON p.model = d.model AND p.plant_id = d.plant_id AND p.ts::DATE BETWEEN reading_date - 6 AND reading_date
GROUP BY ALL
"""


def largest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten predictions with the largest absolute error per model and plant."""
    return evaluation.largest_errors(inputs.predictions(spark, data_dir))


LARGEST_ERRORS_SQL = f"""{PREDICTIONS_SQL}
SELECT model, plant_id,
       row_number() OVER (PARTITION BY model, plant_id
           ORDER BY abs(residual) DESC, ts, source_key NULLS FIRST, ac_power, prediction)::INT AS error_rank,
       ts, source_key, ac_power, prediction, residual
FROM predictions QUALIFY error_rank <= 10
"""


def model_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the linear and GBT models per plant on the readings that both scored."""
    return evaluation.head_to_head(inputs.predictions(spark, data_dir))


MODEL_HEAD_TO_HEAD_SQL = f"""{PREDICTIONS_SQL}, errors AS (
    SELECT model, plant_id, source_key, ts, max(abs(residual)) AS miss
    FROM predictions WHERE source_key IS NOT NULL GROUP BY ALL
)
SELECT plant_id, count(l.miss + t.miss) AS paired, count(*) - count(l.miss + t.miss) AS unpaired,
       count(*) FILTER (l.miss < t.miss) AS linear_wins, count(*) FILTER (t.miss < l.miss) AS tree_wins,
       count(*) FILTER (l.miss = t.miss) AS ties,
       avg(l.miss) FILTER (t.miss IS NOT NULL) AS linear_mae, avg(t.miss) FILTER (l.miss IS NOT NULL) AS tree_mae
FROM (FROM errors WHERE model = 'LinearRegression') l
FULL JOIN (FROM errors WHERE model = 'GBTRegressor') t USING (plant_id, source_key, ts)
GROUP BY plant_id
"""


def residual_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate residual quantiles per model and hour of day."""
    return evaluation.residual_bands(inputs.predictions(spark, data_dir))
