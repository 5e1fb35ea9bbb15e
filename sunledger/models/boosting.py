"""Histogram-based gradient boosting with squared-error loss over cells cached as blocks of one-byte bin indices.

Training follows MLlib's `GBTRegressor` and produces a `GBTRegressionModel`. MLlib keeps several objects per row
and traverses the tree for each row at every level. Here, each level is one Spark job that sums per-block
histograms. Only the smaller child's histogram is computed; its sibling's is derived by subtraction from the
parent. Multiple models are trained together so that they share these jobs.
"""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.models.kernels import histograms
from sunledger.session import checkpoint, make_unique_path, run_concurrently

BLOCK_CELLS = 200_000

# Target (min, max) cells per task. Below the minimum, task startup overhead exceeds the compute time.
CELLS_PER_TASK = (300_000, 8_000_000)

# Approximate maximum number of histograms merged by a single reducer in `treeReduce`.
_FAN_IN = 64

# Checkpoint interval in trees, which bounds the lineage to recompute when a block is lost.
_CHECKPOINT_TREES = 10

_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, "
    "rawCount: bigint, gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


@dataclass(frozen=True, eq=False)
class PackedCells:
    """Blocks totalling `size` cells, with each feature's sorted distinct `values`. `mass` is sum(|label * weight|)."""

    spark: SparkSession
    blocks: RDD
    size: int
    values: list[np.ndarray]
    mass: float


def _collect_training_stats(
    training_df: DataFrame, max_values: int
) -> tuple[list[np.ndarray], float, int]:
    """Collect each feature's sorted distinct values, the weighted absolute label sum and the max weight in one pass.

    Each task keeps at most `max_values + 1` values per feature, which is enough to detect that the limit is exceeded.
    """
    n_features = len(training_df.columns) - 2

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        values, abs_label_sum, max_weight = [np.empty(0)] * n_features, 0.0, 0
        for batch in batches:
            *columns, labels, weights = (column.to_numpy() for column in batch.columns)
            values = [
                np.union1d(feature_values, column)[: max_values + 1]
                for feature_values, column in zip(values, columns)
            ]
            abs_label_sum = abs_label_sum + float(np.abs(labels * weights).sum())
            max_weight = max(max_weight, int(weights.max()))
        if max_weight:
            yield pa.record_batch(
                {"seen": [values], "mass": [abs_label_sum], "heaviest": [max_weight]}
            )

    stats_df = training_df.mapInArrow(
        summarise_partition, "seen array<array<double>>, mass double, heaviest long"
    )
    distinct_exprs = (
        F.array_distinct(F.flatten(F.collect_set(F.col("seen")[i])))
        for i in range(n_features)
    )
    *values, abs_label_sum, max_weight = stats_df.agg(
        *distinct_exprs, F.sum("mass"), F.max("heaviest")
    ).first()
    return list(map(np.unique, values)), abs_label_sum, max_weight


def pack(cells_df: DataFrame, size: int, max_values: int) -> PackedCells | None:
    """Pack `size` materialised cells into blocks. Columns must be ordered as features, label, weight.

    Return None if any feature has more than `max_values` distinct values, meaning it has not been binned yet.
    """
    spark, (*feature_cols, label_col, weight_col) = (
        cells_df.sparkSession,
        cells_df.columns,
    )
    features = [F.col(name).cast("double") for name in feature_cols]
    # Coalesce small partitions, since each block adds a fixed overhead to every later pass.
    training_df = cells_df.select(*features, label_col, weight_col).coalesce(
        math.ceil(size / BLOCK_CELLS)
    )
    values, abs_label_sum, max_weight = _collect_training_stats(training_df, max_values)
    if max(map(len, values)) > max_values:
        return None
    dtypes = (np.min_scalar_type(max_values), np.min_scalar_type(max_weight), float)
    block_cells = BLOCK_CELLS

    def encode_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        *columns, labels, weights = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        bin_indices = np.array(
            [
                np.searchsorted(feature_values, column)
                for feature_values, column in zip(values, columns)
            ]
        )
        binary_columns = [
            [array.astype(dtype).tobytes()]
            for array, dtype in zip((bin_indices, weights, labels), dtypes)
        ]
        return pa.record_batch(binary_columns, ["codes", "weights", "labels"])

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= block_cells:
                yield encode_block(buffer)
                buffer = []
        if buffer:
            yield encode_block(buffer)

    def decode_block(row: Sequence[bytes]) -> histograms.Block:
        bin_indices, weights, labels = map(np.frombuffer, row, dtypes)
        return bin_indices.reshape(len(values), -1), weights, labels

    blocks_df = checkpoint(
        training_df.mapInArrow(
            encode_partition, "codes binary, weights binary, labels binary"
        )
    )
    return PackedCells(
        spark, blocks_df.rdd.map(decode_block), size, values, abs_label_sum
    )


@dataclass
class _Tree:
    """Regression tree storing each node's weight and mean residual, and each split's gain (variance reduction)."""

    nodes: dict[int, tuple[float, float]] = field(default_factory=dict)
    splits: dict[int, tuple[int, int]] = field(default_factory=dict)
    gains: dict[int, float] = field(default_factory=dict)

    def split(self, node: int, histogram: np.ndarray, unit: float) -> bool:
        """Apply the best split, or return False if none has any gain. Ties go to the first feature, then lowest bin."""
        left = histogram.cumsum(axis=2)
        right = left[:, :, -1:] - left
        weight, residual_sum = left[:, 0, -1].tolist()
        self.nodes[node] = weight, residual_sum * unit / weight
        mean_diff = left[1] / np.maximum(left[0], 1) - right[1] / np.maximum(
            right[0], 1
        )
        # Ignore mean differences of at most one unit, which may be due to rounding alone.
        gains = np.where(
            np.abs(mean_diff) > 1, left[0] * right[0] * (mean_diff / weight) ** 2, 0
        )
        feature, bin_idx = divmod(int(gains.argmax()), gains.shape[1])
        if not gains[feature, bin_idx]:
            return False
        self.splits[node], self.gains[node] = (feature, bin_idx), float(
            gains[feature, bin_idx]
        ) * unit * unit
        for child, child_stats in enumerate((left, right), start=2 * node):
            weight, residual_sum = child_stats[:, feature, bin_idx].tolist()
            self.nodes[child] = weight, residual_sum * unit / weight
        return True


class _FitState:
    """Training state for one model. `counted` lists the nodes of the current tree that need histograms next."""

    def __init__(self, cells: PackedCells, estimator: GBTRegressor):
        self.rounds = max(estimator.getMaxIter(), 1)
        self.depth = estimator.getMaxDepth()
        self.step_size = estimator.getStepSize()
        self.mass = cells.mass
        self.widths = list(map(len, cells.values))
        self.trees = []
        self.parents = {}
        self.counted = []

    @property
    def unit(self) -> float:
        """Quantisation step for residuals. Their sums are bounded by `mass`, so they are exact as doubles in this unit."""
        return 2 * math.ulp(self.mass)

    def start_tree(self) -> None:
        self.trees.append(_Tree())
        self.counted = [1]

    def tally(self) -> partial:
        splits = dict(self.trees[-1].splits)
        return partial(
            histograms.tally,
            splits=splits,
            nodes=self.counted,
            widths=self.widths,
            unit=self.unit,
        )

    def add_level(self, node_histograms: np.ndarray) -> None:
        tree, histogram_by_node = self.trees[-1], dict(
            zip(self.counted, node_histograms)
        )
        histogram_by_node |= {
            node ^ 1: self.parents[node // 2] - histogram_by_node[node]
            for node in self.counted
            if node > 1
        }
        self.parents = {
            node: histogram
            for node, histogram in histogram_by_node.items()
            if tree.split(node, histogram, self.unit)
        }
        expandable_nodes = (
            node for node in self.parents if node.bit_length() < self.depth
        )
        self.counted = [
            min(2 * node, 2 * node + 1, key=tree.nodes.get) for node in expandable_nodes
        ]
        if not self.depth:
            self.trees[-1] = _Tree({1: tree.nodes[1]})

    def finish_tree(self) -> partial:
        """Update `mass` and return a function that subtracts the latest tree's predictions from a block's residuals."""
        # The first tree fits the labels. Later trees fit the negative gradient, which is twice the residual.
        tree = self.trees[-1]
        rate = 1.0 if len(self.trees) == 1 else 2 * self.step_size
        leaf_updates = {
            node: rate * mean
            for node, (_, mean) in tree.nodes.items()
            if node not in tree.splits
        }
        self.mass += sum(
            abs(update) * tree.nodes[node][0] for node, update in leaf_updates.items()
        )
        return partial(
            histograms.advance,
            splits=tree.splits,
            steps=leaf_updates,
            widths=self.widths,
        )


def _distribute_blocks(datasets: Sequence[PackedCells]) -> RDD:
    """Return an RDD of (fit id, block) pairs, with each fit's blocks spread evenly across partitions."""
    sc = datasets[0].spark.sparkContext
    total_cells = sum(cells.size for cells in datasets)
    min_cells, max_cells = CELLS_PER_TASK
    n_cores = min(sc.defaultParallelism, math.ceil(total_cells / min_cells))
    n_partitions = n_cores * math.ceil(total_cells / n_cores / max_cells)
    keyed_blocks = sc.union(
        [
            cells.blocks.keyBy(lambda _, fit_id=fit_id: fit_id)
            for fit_id, cells in enumerate(datasets)
        ]
    )
    return (
        keyed_blocks.zipWithIndex()
        .map(lambda pair: pair[::-1])
        .partitionBy(n_partitions, int)
        .values()
    )


def _map_fit_blocks(blocks: RDD, func_by_fit: dict[int, partial]) -> RDD:
    """Apply each fit's function to its blocks, dropping the blocks of fits not in `func_by_fit`."""
    return blocks.mapPartitions(
        lambda pairs: (
            (fit_id, func_by_fit[fit_id](block))
            for fit_id, block in pairs
            if fit_id in func_by_fit
        )
    )


def _grow_trees(blocks: RDD, fits: dict[int, _FitState]) -> None:
    """Add one tree to each fit, using a single shared Spark job per tree level."""
    reduce_depth = max(1, math.ceil(math.log(blocks.getNumPartitions(), _FAN_IN)))
    for fit in fits.values():
        fit.start_tree()
    while func_by_fit := {
        fit_id: fit.tally() for fit_id, fit in fits.items() if fit.counted
    }:
        histograms_by_fit = (
            _map_fit_blocks(blocks, func_by_fit)
            .map(lambda pair: dict([pair]))
            .treeReduce(histograms.merge, reduce_depth)
        )
        for fit_id, node_histograms in histograms_by_fit.items():
            fits[fit_id].add_level(node_histograms)


def fit_each(
    trials: Sequence[tuple[PackedCells, GBTRegressor]],
) -> list[GBTRegressionModel]:
    """Fit one model per (cells, estimator) trial, using the estimator's `maxIter`, `maxDepth` and `stepSize`.

    Each model is independent of how its cells are partitioned or ordered, and of the other trials.
    """
    if not trials:
        return []
    fits = [_FitState(*trial) for trial in trials]
    blocks = _distribute_blocks([cells for cells, _ in trials]).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    previous_blocks = None
    active_fits = dict(enumerate(fits))
    try:
        for iteration in count(1):
            remaining_fits = {
                fit_id: fit
                for fit_id, fit in active_fits.items()
                if iteration < fit.rounds
            }
            if remaining_fits and iteration % _CHECKPOINT_TREES == 0:
                blocks.checkpoint()
            _grow_trees(blocks, active_fits)
            if not (active_fits := remaining_fits):
                break
            if previous_blocks is not None:
                previous_blocks.unpersist()
            updated_blocks = _map_fit_blocks(
                blocks,
                {fit_id: fit.finish_tree() for fit_id, fit in active_fits.items()},
            )
            blocks, previous_blocks = (
                updated_blocks.persist(StorageLevel.MEMORY_AND_DISK),
                blocks,
            )
    finally:
        for cached_rdd in filter(None, (blocks, previous_blocks)):
            cached_rdd.unpersist()
    model_args = [
        (cells, fit.trees, estimator) for (cells, estimator), fit in zip(trials, fits)
    ]
    return run_concurrently(
        trials[0][0].spark, lambda args: _to_mllib_model(*args), model_args
    )


def _to_mllib_node_rows(
    tree: _Tree, values: list[np.ndarray], scale: float
) -> Iterator[tuple]:
    """Yield a tree's nodes in MLlib's persistence format. Impurity is set to NaN because only the gain is used."""
    node_ids = {
        node: node_id for node_id, node in enumerate(sorted(tree.nodes, key=bin))
    }
    for node, node_id in node_ids.items():
        weight, mean = tree.nodes[node]
        split_fields = -1.0, -1, -1, (-1, [], -1)
        if node in tree.splits:
            feature, bin_idx = tree.splits[node]
            threshold = float(values[feature][bin_idx : bin_idx + 2].mean())
            split_fields = (
                scale**2 * tree.gains[node],
                node_ids[2 * node],
                node_ids[2 * node + 1],
                (feature, [threshold], -1),
            )
        yield node_id, scale * mean, math.nan, [
            weight,
            scale * mean * weight,
            math.nan,
        ], int(weight), *split_fields


def _to_mllib_model(
    cells: PackedCells, trees: list[_Tree], estimator: GBTRegressor
) -> GBTRegressionModel:
    """Write the trees in MLlib's format and load them as a standard model for scoring, explanation and persistence."""
    spark = cells.spark
    model_dir = make_unique_path(cells.spark, "trees")

    def build_metadata(
        class_name: str, uid: str, params: dict, **extra_metadata: int
    ) -> str:
        base_metadata = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            {
                **base_metadata,
                "uid": uid,
                "paramMap": params,
                "defaultParamMap": {},
                **extra_metadata,
            }
        )

    def create_df(rows: list[tuple], schema: str) -> DataFrame:
        return spark.createDataFrame(spark.sparkContext.parallelize(rows, 1), schema)

    node_rows, tree_rows = [], []
    for tree_id, tree in enumerate(trees):
        scale, weight = (2.0, estimator.getStepSize()) if tree_id else (1.0, 1.0)
        node_rows += (
            (tree_id, row) for row in _to_mllib_node_rows(tree, cells.values, scale)
        )
        tree_rows.append(
            (
                tree_id,
                build_metadata(
                    "DecisionTreeRegressionModel", f"{estimator.uid}_{tree_id}", {}
                ),
                weight,
            )
        )
    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    model_metadata = build_metadata(
        "GBTRegressionModel",
        estimator.uid,
        params,
        numFeatures=len(cells.values),
        numTrees=len(trees),
    )
    create_df([(model_metadata,)], "value string").write.text(f"{model_dir}/metadata")
    create_df(tree_rows, "treeID int, metadata string, weights double").write.parquet(
        f"{model_dir}/treesMetadata"
    )
    create_df(node_rows, _NODE_SCHEMA).write.parquet(f"{model_dir}/data")
    return GBTRegressionModel.load(model_dir)
