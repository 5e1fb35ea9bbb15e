"""Train and save the boosted model in one job, then use it to predict power in later jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.columns import LABEL, READING_KEY
from sunledger.functions.numbers import is_present
from sunledger.models.estimators import BoostedTrees, PowerModel
from sunledger.operators.readings import filter_daylight, has_features
from sunledger.operators.splits import TimeSplit
from sunledger.sources.warehouse import Warehouse

MODEL_NAME = "ac_power_trees"
FILLED_TABLE = "readings_filled"


def fit_and_save(
    warehouse: Warehouse, split: TimeSplit, estimator: BoostedTrees = BoostedTrees()
) -> PowerModel:
    """Fit on the training set and overwrite the saved model, recording its training cutoff."""
    model = estimator.fit(split.train)
    model_path = warehouse.model_path(MODEL_NAME)
    model.save(
        warehouse.spark,
        model_path,
        cutoff_micros=split.cutoff_micros,
        train_rows=split.train_rows,
    )
    return model


def fill_missing_power(
    warehouse: Warehouse, raw_readings: DataFrame, model: PowerModel | None = None
) -> DataFrame:
    """Score daylight readings with `model` (default: the saved model) and overwrite the table of imputed power.

    Where the meter value is missing, `estimated` is true and `filled_power` is the prediction.
    """
    model = model or PowerModel.load(warehouse.spark, warehouse.model_path(MODEL_NAME))
    is_missing = ~is_present(LABEL)
    imputed = model.predict(
        filter_daylight(raw_readings).filter(has_features(model.features))
    ).select(
        *READING_KEY,
        LABEL,
        "prediction",
        is_missing.alias("estimated"),
        F.when(is_missing, F.col("prediction"))
        .otherwise(F.col(LABEL))
        .alias("filled_power"),
    )
    return warehouse.replace_table(FILLED_TABLE, imputed)
