"""Queries that fit models to predict AC power."""

from pyspark.sql import DataFrame, SparkSession

from sunledger.columns import LABEL, READING_KEY
from sunledger.models import experiments, explain, features, grouped, sequence
from sunledger.models.estimators import BoostedTrees, ElasticNet
from sunledger.models.experiments import Run
from sunledger.operators import readings, splits
from sunledger.plans import scoring, train, versions
from sunledger.queries import inputs
from sunledger.sources.warehouse import Warehouse


def linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the elastic-net baseline and return its coefficients."""
    train_df = inputs.build_baseline_split(spark, data_dir).train
    return explain.linear_terms(ElasticNet().fit(train_df), train_df)


def linear_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the elastic-net baseline and return its test set predictions."""
    return Run.fit(
        inputs.build_baseline_split(spark, data_dir), ElasticNet()
    ).predictions()


def gbt_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the gradient-boosted tree (GBT) model and return its test set predictions."""
    return Run.fit(
        inputs.build_baseline_split(spark, data_dir), BoostedTrees()
    ).predictions()


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare RMSE and R-squared of the linear baseline and the GBT model on the 20% test set."""
    return train.compare_models(
        Warehouse.scratch(spark),
        splits.split_by_time(
            inputs.materialize_examples_without_inverter(spark, data_dir)
        ),
    )


def split_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how GBT accuracy varies with training set size."""
    examples = inputs.materialize_examples_without_inverter(spark, data_dir)
    return experiments.sensitivity_curve(
        experiments.sweep_metrics(examples, splits.SWEEP_PCTS)
    )


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the seven features by their importance in the GBT model."""
    examples = splits.materialize_for_single_fit(inputs.examples(spark, data_dir))
    model = BoostedTrees().fit(splits.split_by_time(examples).train)
    return train.store_importances(Warehouse.scratch(spark), model)


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the GBT model, then predict AC power for all daylight readings."""
    warehouse = Warehouse.scratch(spark)
    daylight_readings = inputs.materialize_daylight_readings(spark, data_dir)
    scoring.fit_and_save(
        warehouse,
        splits.split_by_time(readings.examples(readings.clean(daylight_readings))),
    )
    return scoring.fill_missing_power(warehouse, daylight_readings)


def weather_only_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test set predictions using only the weather and calendar features available at forecast time."""
    estimator = BoostedTrees(features.WEATHER_ONLY_FEATURES)
    return (
        Run.fit(inputs.build_baseline_split(spark, data_dir), estimator)
        .predictions()
        .drop("model")
    )


def extended_feature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GBT test set predictions using additional weekday, season and weather interaction features."""
    examples = features.with_derived_features(
        inputs.materialize_examples(spark, data_dir)
    )
    run = Run.fit(
        splits.split_by_time(examples), BoostedTrees(features.EXTENDED_FEATURES)
    )
    return run.scored().select(
        *READING_KEY, LABEL, *features.DERIVED_FEATURES, "prediction"
    )


def boosting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the train and test error after each boosting iteration."""
    return experiments.boosting_curve(
        splits.split_by_time(
            inputs.materialize_examples_without_inverter(spark, data_dir)
        )
    )


def tree_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune tree depth and learning rate on a validation period, and report the best model's test error."""
    return experiments.grid_search(
        splits.split_by_time(
            inputs.materialize_examples_without_inverter(spark, data_dir)
        )
    )


def blocked_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate both models on five consecutive time blocks and return the metrics per fold."""
    return experiments.blocked_cross_validation(
        inputs.materialize_examples_without_inverter(spark, data_dir)
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the GBT model on an expanding window and report which versions were promoted."""
    return versions.retrain_and_promote(
        Warehouse.scratch(spark),
        inputs.materialize_examples_without_inverter(spark, data_dir),
    )


def per_inverter_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate linear model for each inverter and report its test error."""
    return grouped.fit_per_inverter_models(inputs.build_baseline_split(spark, data_dir))


def plant_autoregression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a seasonal autoregressive model per plant to forecast mean AC power 15 minutes ahead."""
    clean_readings = inputs.materialize_clean_readings(spark, data_dir, "*")
    return grouped.fit_plant_autoregression(
        clean_readings, splits.split_by_time(readings.examples(clean_readings))
    )


def prediction_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature Shapley values for each GBT prediction on the test set."""
    run = Run.fit(inputs.build_baseline_split(spark, data_dir), BoostedTrees())
    return explain.attributions(run.model, run.split.test)


def sequence_model_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each inverter's next-day AC power with a recurrent network trained on all inverter time series."""
    return sequence.next_day_forecast(inputs.load_raw_readings(spark, data_dir))


def sequence_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the recurrent network against two naive baselines on the held-out last day, per plant."""
    return sequence.backtest(inputs.load_raw_readings(spark, data_dir))
