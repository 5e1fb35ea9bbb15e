"""The two fleet-wide AC power models, implemented as MLlib pipelines."""

import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    LinearRegression,
    LinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.columns import FEATURES, LABEL, LINEAR_MODEL, TREE_MODEL
from sunledger.errors import MissingInputError, NotEnoughDataError
from sunledger.functions.metrics import residual, row_count
from sunledger.functions.numbers import is_finite, deterministic_mean
from sunledger.models import boosting, leaves, moments
from sunledger.models.kernels.leaf_tables import LeafTables
from sunledger.operators.ordering import equal_frequency_edges
from sunledger.session import checkpoint, run_concurrently
from sunledger.sources import files
from sunledger.sources.literals import create_local_dataframe

VECTOR = "features"
WEIGHT = "weight"

# (min, max) cells per task. Boosting launches hundreds of stages, and below the minimum, task startup dominates.
# Above the maximum, a partition is hard to cache. Partitions grow once the task count reaches `_BUSY_TASKS`.
CELLS_PER_TASK = (80_000, 2_000_000)
_BUSY_TASKS = 256

# Below this cell count, job launch overhead dominates training time, and MLlib jobs launch faster than Python jobs.
PACKED_FROM_CELLS = 250_000


def _partition_count(num_cells: int) -> int:
    """Derive the partition count from the data size, never the cluster size, because MLlib samples per partition."""
    min_cells, max_cells = CELLS_PER_TASK
    return max(
        math.ceil(num_cells / max_cells),
        min(_BUSY_TASKS, math.ceil(num_cells / min_cells)),
    )


@dataclass(frozen=True)
class PowerModel:
    """A fitted regressor with its preprocessing stages and ordered feature names."""

    name: str
    features: tuple[str, ...]
    steps: PipelineModel

    @property
    def regressor(self) -> LinearRegressionModel | GBTRegressionModel:
        return self.steps.stages[-1]

    @cached_property
    def leaf_tables(self) -> LeafTables:
        """The boosted trees as lookup tables for scoring."""
        return leaves.build_leaf_tables(
            SparkSession.active(), self.steps, self.features
        )

    def with_vector(self, rows: DataFrame) -> DataFrame:
        """Add the regressor's feature vector column. All feature values must be finite."""
        return (
            PipelineModel(self.steps.stages[:-1])
            .transform(rows)
            .select(rows["*"], VECTOR)
        )

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add the unclipped `prediction` column."""
        if isinstance(self.regressor, GBTRegressionModel):
            return rows.withColumn(
                "prediction", leaves.prediction(self.leaf_tables, self.features)
            )
        coefficients = zip(
            self.features, self.regressor.coefficients.toArray().tolist()
        )
        weighted_sum = sum(
            F.col(name) * coefficient for name, coefficient in coefficients
        )
        return rows.withColumn("prediction", weighted_sum + self.regressor.intercept)

    def score(self, rows: DataFrame) -> DataFrame:
        """Add `prediction`, and `residual` where the label is finite."""
        return self.predict(rows).withColumn(
            "residual", F.when(is_finite(LABEL), residual())
        )

    def save(self, spark: SparkSession, folder: str, **facts: Any) -> None:
        """Overwrite the model in `folder`. The model card is written last, with `facts` as extra metadata."""
        files.write_note(spark, f"{folder}/card.json", {})
        self.steps.write().overwrite().save(f"{folder}/steps")
        files.write_note(
            spark,
            f"{folder}/card.json",
            {"name": self.name, "features": self.features, **facts},
        )

    @staticmethod
    def card(spark: SparkSession, folder: str) -> dict[str, Any]:
        """Read the model card in `folder`. The card is empty unless the save completed."""
        return files.read_metadata(spark, f"{folder}/card.json")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "PowerModel":
        card = cls.card(spark, folder)
        if not card:
            raise MissingInputError(
                f"No finished model at {folder}. Fit and save one first."
            )
        return cls(
            card["name"], tuple(card["features"]), PipelineModel.load(f"{folder}/steps")
        )


@dataclass(frozen=True)
class ElasticNet:
    """The linear baseline, regularized on standardized features.

    The objective depends only on the means and covariances of the training data. SQL aggregates compute those far
    faster than MLlib's passes over vectors, so MLlib is fitted on a few synthetic points with the same moments, which
    gives the same solution. The regressor's training summary therefore describes the synthetic points.
    """

    features: tuple[str, ...] = FEATURES
    penalty: float = 0.1
    l1_ratio: float = 0.5

    def fit(self, train: DataFrame) -> PowerModel:
        columns = (*self.features, LABEL)
        points = moments.matching_points(train, columns)
        if not len(points):
            raise NotEnoughDataError(
                "There are no examples to fit the linear model on."
            )
        # Rounding error can give a constant column a tiny variance, which standardization would amplify.
        has_variance = dict(zip(columns, (points != points[0]).any(axis=0)))
        zeroed_cols = {
            name: F.lit(0.0)
            for name in self.features
            if not (has_variance[name] and has_variance[LABEL])
        }
        points_df = create_local_dataframe(
            train.sparkSession,
            points.tolist(),
            ", ".join(f"`{name}` double" for name in columns),
        )
        # The normal equations are built in a single pass, so a tight tolerance adds no extra passes over the data.
        regression = LinearRegression(
            labelCol=LABEL,
            regParam=self.penalty,
            elasticNetParam=self.l1_ratio,
            solver="normal",
            maxIter=1000,
            tol=1e-12,
        )
        assembler = VectorAssembler(inputCols=list(self.features), outputCol=VECTOR)
        fitted = regression.fit(
            assembler.transform(points_df.coalesce(1).withColumns(zeroed_cols))
        )
        return PowerModel(
            LINEAR_MODEL, self.features, PipelineModel([assembler, fitted])
        )

    def fit_each(
        self, examples: DataFrame, subsets: Sequence[Column]
    ) -> list[PowerModel]:
        """Fit one model per subset of the examples."""
        return run_concurrently(
            examples.sparkSession,
            lambda subset: self.fit(examples.filter(subset)),
            subsets,
        )


@dataclass(frozen=True, eq=False)
class Cells:
    """Examples pre-aggregated for boosting, plus the pipeline stages that apply the same binning to new rows."""

    steps: list[Transformer]
    vectors: DataFrame | boosting.PackedCells

    @property
    def packed(self) -> bool:
        return isinstance(self.vectors, boosting.PackedCells)

    def model(
        self, features: tuple[str, ...], fitted: GBTRegressionModel
    ) -> PowerModel:
        return PowerModel(TREE_MODEL, features, PipelineModel([*self.steps, fitted]))


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted trees with squared error and no subsampling.

    Boosting scans its input once per level of every tree and uses only each feature's bin. The examples are
    therefore pre-aggregated into one cell per combination of bins, holding the row count and mean label.
    Under squared error this produces the same trees. A small fleet has about half as many cells as examples;
    the reduction improves only once the bin combinations saturate. Large sets of cells are packed into blocks,
    which take far less time and memory to scan than MLlib's rows.
    """

    features: tuple[str, ...] = FEATURES
    trees: int = 60
    max_depth: int = 6
    learning_rate: float = 0.1
    max_bins: int = 64
    seed: int = 42

    def fit(self, train: DataFrame) -> PowerModel:
        """Fit a single model. Scans `train` twice for the bin edges and once to aggregate the cells."""
        return self.fit_each(train, [F.lit(True)])[0]

    def fit_each(
        self, examples: DataFrame, subsets: Sequence[Column]
    ) -> list[PowerModel]:
        """Fit one model per subset of the examples, concurrently."""
        return fit_boosted_models(
            examples.sparkSession,
            [(self, cells) for cells in self.fold_each(examples, subsets)],
        )

    def fold_each(self, examples: DataFrame, subsets: Sequence[Column]) -> list[Cells]:
        """Aggregate each subset into cells using its own bins. All subsets share the scans that compute bin edges."""
        # Integer features, such as the hour, have low cardinality and need no binning.
        continuous_cols = [
            name
            for name, dtype in examples.select(*self.features).dtypes
            if dtype == "double"
        ]
        if continuous_cols and subsets:
            all_edges = equal_frequency_edges(
                examples, continuous_cols, self.max_bins, subsets
            )
            bucketizers = [
                [_build_bucketizer(continuous_cols, edges)] for edges in all_edges
            ]
        else:
            bucketizers = [[] for _ in subsets]
        input_cols = [
            f"{name}_bin" if name in continuous_cols else name for name in self.features
        ]

        def aggregate_subset(i: int) -> Cells:
            return _aggregate_into_cells(
                examples.filter(subsets[i]),
                bucketizers[i],
                input_cols,
                self.max_bins + 1,
            )

        return run_concurrently(
            examples.sparkSession, aggregate_subset, range(len(subsets))
        )

    def boost(self, cells: Cells) -> PowerModel:
        """Fit on pre-aggregated cells, which are reusable across configurations with the same features and bins."""
        estimator = self.regressor()
        fitted = (
            boosting.fit_each([(cells.vectors, estimator)])[0]
            if cells.packed
            else estimator.fit(cells.vectors)
        )
        return cells.model(self.features, fitted)

    def regressor(self) -> GBTRegressor:
        return GBTRegressor(
            labelCol=LABEL,
            weightCol=WEIGHT,
            maxIter=self.trees,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            maxBins=self.max_bins + 1,
            seed=self.seed,
        )


def fit_boosted_models(
    spark: SparkSession, fits: Sequence[tuple[BoostedTrees, Cells]]
) -> list[PowerModel]:
    """Fit each estimator on its cells. All fits on packed cells share one Spark job per tree level."""
    packed_fits = {
        i: (cells.vectors, estimator.regressor())
        for i, (estimator, cells) in enumerate(fits)
        if cells.packed
    }
    packed_models = dict(
        zip(packed_fits, boosting.fit_each(list(packed_fits.values())))
    )

    def build_model(i: int) -> PowerModel:
        estimator, cells = fits[i]
        return (
            cells.model(estimator.features, packed_models[i])
            if cells.packed
            else estimator.boost(cells)
        )

    return run_concurrently(spark, build_model, range(len(fits)))


def _build_bucketizer(measures: list[str], edges: list[list[float]]) -> Bucketizer:
    """Build a Bucketizer whose bins include their upper edge.

    Bin 0 is left empty: MLlib only estimates whether zeros occur, and might merge it into bin 1.
    """
    splits = [
        [
            -math.inf,
            -sys.float_info.max,
            *(math.nextafter(edge, math.inf) for edge in col_edges),
            math.inf,
        ]
        for col_edges in edges
    ]
    return Bucketizer(
        splitsArray=splits,
        inputCols=measures,
        outputCols=[f"{name}_bin" for name in measures],
    )


def _aggregate_into_cells(
    train: DataFrame,
    bucketizers: list[Bucketizer],
    input_cols: list[str],
    max_values: int,
) -> Cells:
    binned_df = PipelineModel(bucketizers).transform(train)
    # MLlib samples its input, and floating-point rounding breaks ties between splits. A seeded fit is therefore
    # reproducible only if the cells' labels, partitioning and order depend solely on the examples.
    cells_df = checkpoint(
        binned_df.groupBy(*input_cols).agg(
            deterministic_mean(LABEL).alias(LABEL), row_count(WEIGHT)
        )
    )
    if not (num_cells := cells_df.count()):
        raise NotEnoughDataError("There are no examples to fit the trees on.")
    assembler = VectorAssembler(inputCols=input_cols, outputCol=VECTOR)
    if num_cells >= PACKED_FROM_CELLS and (
        packed := boosting.pack(cells_df, num_cells, max_values)
    ):
        return Cells([*bucketizers, assembler], packed)
    vectors_df = assembler.transform(
        cells_df.repartition(
            _partition_count(num_cells), *input_cols
        ).sortWithinPartitions(*input_cols)
    )
    # Bucketizer marks its output as categorical. Clear that metadata so the trees split on thresholds.
    return Cells(
        [*bucketizers, assembler],
        checkpoint(vectors_df.select(VECTOR, LABEL, WEIGHT).withMetadata(VECTOR, {})),
    )


Estimator = ElasticNet | BoostedTrees
