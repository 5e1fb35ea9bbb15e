"""Convert boosted trees to per-leaf feature bounds for vectorized batch scoring in Spark tasks."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.columns import LABEL
from sunledger.models.kernels import shapley
from sunledger.models.kernels.leaf_tables import LeafTables
from sunledger.session import make_unique_path


def extract_leaf_bounds(
    spark: SparkSession, regressor: GBTRegressionModel
) -> list[shapley.Leaves]:
    """Extract each tree's leaf bounds from the saved MLlib model. Depth and tree count limit the data collected."""
    model_path = make_unique_path(spark, "trees")
    regressor.save(model_path)
    node_rows = (
        spark.read.parquet(f"{model_path}/data")
        .select("treeID", "nodeData.*")
        .collect()
    )
    nodes = {(node.treeID, node.id): node for node in node_rows}

    def iter_leaves(tree_id: int, node_id: int, region: np.ndarray) -> Iterator[tuple]:
        """Yield the leaves under a node. `region` holds each feature's lower bound, upper bound and row coverage."""
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            yield node.prediction, *region
            return
        feature = node.split.featureIndex
        threshold = node.split.leftCategoriesOrThreshold[0]
        lower, upper, coverage = region[:, feature]
        for child_id, bounds in (node.leftChild, (lower, threshold)), (
            node.rightChild,
            (threshold, upper),
        ):
            child_region = region.copy()
            child_fraction = (
                nodes[tree_id, child_id].impurityStats[0] / node.impurityStats[0]
            )
            child_region[:, feature] = (*bounds, coverage * child_fraction)
            yield from iter_leaves(tree_id, child_id, child_region)

    root_region = np.tile([[-math.inf], [math.inf], [1.0]], regressor.numFeatures)
    trees = []
    for tree_id, weight in enumerate(regressor.treeWeights):
        values, *regions = map(np.array, zip(*iter_leaves(tree_id, 0, root_region)))
        trees.append(shapley.Leaves(weight * values, *regions))
    return trees


def build_leaf_tables(
    spark: SparkSession, steps: PipelineModel, features: Sequence[str]
) -> LeafTables:
    """Build lookup tables from a pipeline's final stage, with bounds in raw feature units so rows need no binning."""
    *bucketizers, _, regressor = steps.stages
    splits = {
        name: np.array(edges)
        for stage in bucketizers
        for name, edges in zip(stage.getInputCols(), stage.getSplitsArray())
    }

    def unbin_feature(name: str, bounds: np.ndarray) -> np.ndarray:
        if name not in splits:
            return bounds
        next_bins = np.clip(np.floor(bounds) + 1, 0, len(splits[name]) - 1).astype(int)
        return np.nextafter(splits[name][next_bins], -math.inf)

    def to_raw_units(bounds: np.ndarray) -> np.ndarray:
        return np.column_stack(list(map(unbin_feature, features, bounds.T)))

    return LeafTables(
        [
            (tree.value, to_raw_units(tree.above), to_raw_units(tree.up_to))
            for tree in extract_leaf_bounds(spark, regressor)
        ]
    )


def prediction(tables: LeafTables, features: Sequence[str]) -> Column:
    """Return a prediction column that matches MLlib's, except for the order in which tree values are summed."""

    @F.pandas_udf("double")
    def predict(*columns: pd.Series) -> pd.Series:
        return pd.Series(tables.predict([column.to_numpy() for column in columns]))

    return predict(*features)


def rmse_by_round(
    tables: LeafTables, features: Sequence[str], examples: DataFrame
) -> list[float]:
    """Compute the RMSE after each boosting round in a single pass over the examples."""

    def sum_squared_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, labels = (column.to_numpy() for column in batch.columns)
            sse = tables.squared_errors(columns, labels)
            rounds = np.arange(len(sse))
            yield pa.record_batch(
                {
                    "round": rounds,
                    "squares": sse,
                    "rows": np.full_like(rounds, len(batch)),
                }
            )

    sse_df = examples.select(*features, LABEL).mapInArrow(
        sum_squared_errors, "round long, squares double, rows long"
    )
    rmse_df = sse_df.groupBy("round").agg(F.sqrt(F.sum("squares") / F.sum("rows")))
    return [rmse for _, rmse in sorted(rmse_df.collect())]
