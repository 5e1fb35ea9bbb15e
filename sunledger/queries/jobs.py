"""Jobs that persist their output. Each runs in a scratch warehouse along with its upstream stages."""

from pyspark.sql import DataFrame, SparkSession

from sunledger.plans import export, prepare, repairs, report, train
from sunledger.plans.resends import CurrentReadings
from sunledger.queries import evaluation, figures, inputs
from sunledger.queries.inputs import (
    CLEAN_SQL,
    GENERATION_SQL,
    ISO_TIME_SQL,
    PREDICTION_ROWS_SQL,
)
from sunledger.sources.feeds import GENERATION_RESENDS, Telemetry
from sunledger.sources.warehouse import Warehouse


def _prepare_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    prepare.build_raw(warehouse, Telemetry.in_folder(spark, data_dir))
    prepare.build_clean(warehouse)
    return warehouse


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the raw and clean tables, and return the clean table used for modelling."""
    return _prepare_warehouse(spark, data_dir).table(prepare.CLEAN_TABLE)


CLEAN_READINGS_SQL = f"{CLEAN_SQL} SELECT * FROM clean"


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both models, run the training size sweep, write all results, and return the stored predictions."""
    return train.train_and_evaluate(_prepare_warehouse(spark, data_dir))


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw, clean and predictions tables to CSV, and return control totals read from the files."""
    warehouse = _prepare_warehouse(spark, data_dir)
    warehouse.replace_table(
        train.PREDICTIONS_TABLE, inputs.predictions(spark, data_dir)
    )
    export.export_tables(warehouse)
    return export.export_totals(warehouse)


CSV_EXPORT_SQL = f"""{CLEAN_SQL}
SELECT table_name, plant_id, count(*) AS row_count, min(ts) AS first_ts, max(ts) AS last_ts,
       sum(ac_power) FILTER (isfinite(ac_power)) AS ac_power_sum, sum(length(texts))::BIGINT AS text_chars
FROM (SELECT 'readings_raw' AS table_name, plant_id, ts, ac_power, concat(source_key, status_note) AS texts
      FROM raw
      UNION ALL SELECT 'readings_clean', plant_id, ts, ac_power, concat(source_key) FROM clean
      UNION ALL SELECT 'predictions', plant_id, ts, ac_power, concat(source_key, model)
      FROM ({PREDICTION_ROWS_SQL}))
GROUP BY ALL
"""


def report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the figure datasets from CSV exports, and return the stored and covered row counts of each."""
    warehouse = Warehouse.scratch(spark)
    exports = {
        prepare.CLEAN_TABLE: inputs.load_clean_readings(spark, data_dir),
        train.PREDICTIONS_TABLE: inputs.predictions(spark, data_dir),
    }
    export.export_frames(warehouse, exports)
    report.store_data_figures(warehouse)
    return report.data_figure_summary(warehouse)


REPORT_TABLES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS dataset, {figure} AS figure, count(*) AS stored_rows,
               coalesce(sum({weight}), 0)::BIGINT AS covered_rows FROM ({sql})"""
    for name, figure, weight, sql in [
        ("regression_metrics", 1, "row_count", evaluation.REGRESSION_METRICS_SQL),
        ("actual_vs_predicted", 2, "row_count", figures.ACTUAL_VS_PREDICTED_SQL),
        ("residual_vs_predicted", 3, "row_count", figures.RESIDUAL_VS_PREDICTED_SQL),
        ("sampled_series", 5, "1", figures.SAMPLED_SERIES_SQL),
        ("feature_relationships", 6, "row_count", figures.FEATURE_RELATIONSHIPS_SQL),
        ("hourly_profile", 6, "row_count", figures.HOURLY_PROFILE_SQL),
        ("power_histogram", 7, "row_count", figures.POWER_HISTOGRAM_SQL),
        ("plant_box_stats", 7, "row_count", figures.PLANT_BOX_STATS_SQL),
        ("plant_outliers", 7, "1", figures.PLANT_OUTLIERS_SQL),
    ]
)


def upsert_resent_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per inverter and timestamp, upsert the resent readings, and return the merged table."""
    current_readings = CurrentReadings(Warehouse.scratch(spark))
    current_readings.initialize(inputs.generation(spark, data_dir))
    resends = Telemetry(
        spark, (GENERATION_RESENDS.in_folder(data_dir),), weather_feeds=()
    )
    current_readings.merge(resends.generation())
    return current_readings.table.read()


UPSERT_RESENT_READINGS_SQL = f"""{GENERATION_SQL}, deliveries AS (
    SELECT plant_id, source_key, ts, dc_power, ac_power, received_at, false AS resent FROM generation
    UNION ALL
    SELECT plant_id, source_key, {ISO_TIME_SQL}, dc_power, ac_power, make_timestamp(epoch_us(received_at)), true
    FROM generation_resends
)
SELECT * EXCLUDE (resent),
       CASE WHEN NOT resent THEN 'kept'
            WHEN bool_and(resent) OVER (PARTITION BY plant_id, source_key, ts) THEN 'inserted'
            ELSE 'updated' END AS outcome
FROM deliveries
WHERE plant_id IS NOT NULL AND source_key IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY plant_id, source_key, ts
    ORDER BY received_at DESC, resent, ac_power DESC NULLS LAST, dc_power DESC NULLS LAST) = 1
"""


def correct_dc_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each plant's DC power scale factor, and write all readings with DC power in the same unit as AC power."""
    return repairs.correct_dc_units(
        Warehouse.scratch(spark), Telemetry.in_folder(spark, data_dir)
    )


CORRECT_DC_UNITS_SQL = f"""{GENERATION_SQL}, factors AS (
    SELECT plant_id, pow(10, floor(log10(quantile_disc(dc_power / ac_power, 0.5)) + 0.5)) AS factor
    FROM generation WHERE isfinite(dc_power) AND isfinite(ac_power) AND dc_power > 0 AND ac_power > 0 GROUP BY ALL
)
SELECT ts, plant_id, source_key, ac_power, dc_power, coalesce(factor, 1) AS dc_factor,
       dc_power / dc_factor AS corrected_dc_power
FROM generation LEFT JOIN factors USING (plant_id)
"""


def regular_inverter_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each inverter's AC power resampled to 15-minute intervals, with short gaps interpolated."""
    return repairs.write_resampled_series(
        Warehouse.scratch(spark), Telemetry.in_folder(spark, data_dir)
    )


REGULAR_INVERTER_SERIES_SQL = f"""{GENERATION_SQL}, measured AS (
    SELECT plant_id, source_key, time_bucket(INTERVAL 15 MINUTE, ts) AS slot_start, count(*) AS n,
           struct_pack(second := epoch(slot_start), power := avg(ac_power)) AS point
    FROM generation
    WHERE plant_id IS NOT NULL AND source_key IS NOT NULL AND ts IS NOT NULL AND isfinite(ac_power) GROUP BY 1, 2, 3
), grid AS (
    SELECT plant_id, source_key, unnest(range(midnight, midnight + INTERVAL 1 DAY, INTERVAL 15 MINUTE)) AS slot_start
    FROM (SELECT DISTINCT plant_id, source_key, slot_start::DATE::TIMESTAMP AS midnight FROM measured)
), framed AS (
    SELECT *, last(point IGNORE NULLS) OVER (PARTITION BY plant_id, source_key ORDER BY slot_start) AS a,
           last(point IGNORE NULLS) OVER (PARTITION BY plant_id, source_key ORDER BY slot_start DESC) AS b
    FROM grid LEFT JOIN measured USING (plant_id, source_key, slot_start)
)
SELECT plant_id, source_key, slot_start, coalesce(n, 0) AS row_count,
       CASE WHEN n > 0 THEN point.power WHEN b.second - a.second <= 3600
            THEN a.power + (b.power - a.power) * (epoch(slot_start) - a.second) / (b.second - a.second) END AS ac_power,
       CASE WHEN n > 0 THEN 'measured' WHEN b.second - a.second <= 3600 THEN 'interpolated' ELSE 'missing' END AS state
FROM framed
"""
