"""Versioning and champion/challenger promotion for the boosted model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.errors import MissingInputError
from sunledger.models.estimators import BoostedTrees, PowerModel
from sunledger.models.experiments import accuracies
from sunledger.operators.splits import NUM_FOLDS, build_time_blocks
from sunledger.sources.literals import create_local_dataframe
from sunledger.sources.tables import BatchTable
from sunledger.sources.warehouse import Warehouse

_DECISION_SCHEMA = (
    "version int, train_rows bigint, trial_rows bigint, rmse double, r2 double, "
    "rival_version int, rival_rmse double, promoted boolean"
)


class ModelRegistry:
    """Stores every model version and its promotion decision.

    A decision is written after its model is saved, and the serving version (the champion) is derived only from
    the decisions. A failure therefore never leaves a partially saved model serving, and the version can be resubmitted.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._decisions = BatchTable(
            warehouse.spark, warehouse.table_path("model_versions"), _DECISION_SCHEMA
        )

    def submit(
        self, version: int, model: PowerModel, train_rows: int, holdout: DataFrame
    ) -> None:
        """Save a version, and promote it if it is the first or has a lower holdout RMSE than the champion."""
        spark = self._warehouse.spark
        champion_version = self._last_promoted(before=version)
        model.save(spark, self._folder(version), train_rows=train_rows)
        candidates = (
            [model]
            if champion_version is None
            else [model, self.load(champion_version)]
        )
        metrics, *champion_metrics = accuracies(
            holdout, [(candidate, F.lit(True)) for candidate in candidates]
        )
        champion_rmse = champion_metrics[0].rmse if champion_metrics else None
        decision = (
            version,
            train_rows,
            *metrics,
            champion_version,
            champion_rmse,
            champion_version is None or metrics.rmse < champion_rmse,
        )
        self._decisions.write(
            version, create_local_dataframe(spark, [decision], _DECISION_SCHEMA)
        )

    def load(self, version: int) -> PowerModel:
        return PowerModel.load(self._warehouse.spark, self._folder(version))

    def in_service(self) -> PowerModel:
        version = self._last_promoted()
        if version is None:
            raise MissingInputError(
                "No model version is in service. Run the retraining job first."
            )
        return self.load(version)

    def record(self) -> DataFrame:
        """Return the version history: challenger and champion metrics, promotion decision and `in_service` flag."""
        return self._decisions.read().withColumn(
            "in_service", F.col("version").eqNullSafe(self._last_promoted())
        )

    def _last_promoted(self, before: int = 2**31) -> int | None:
        promotions = self._decisions.read().filter(
            F.col("promoted") & (F.col("version") < before)
        )
        return promotions.agg(F.max("version")).first()[0]

    def _folder(self, version: int) -> str:
        return self._warehouse.model_path(f"version-{version}")


def retrain_and_promote(
    warehouse: Warehouse,
    examples: DataFrame,
    estimator: BoostedTrees = BoostedTrees(),
    num_blocks: int = NUM_FOLDS,
) -> DataFrame:
    """Train version k on the first k time blocks, evaluate it on the next, and return the version history.

    Versions with an empty training or holdout set are skipped. Fits do not depend on promotions, so they run in parallel.
    """
    folds = [
        block
        for block in build_time_blocks(examples, num_blocks)
        if block.rows and block.earlier_rows
    ]
    registry = ModelRegistry(warehouse)
    for fold, model in zip(
        folds, estimator.fit_each(examples, [fold.is_earlier for fold in folds])
    ):
        registry.submit(
            fold.number - 1, model, fold.earlier_rows, examples.filter(fold.is_inside)
        )
    return registry.record()
