"""Connected components via distributed union-find, using only DataFrame operations.

Each iteration sets every node's parent to its smallest neighbour with a lower id, compresses paths by pointer
jumping, and relabels edge endpoints with their roots. Every two iterations at least halve the number of nodes
that still have an edge. No step collects a whole component into one task: the edges of high-degree nodes are
pre-aggregated or split by adaptive query execution (AQE).
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.llm.scratch import Scratch, required_partitions
from sunledger.session import enable_skew_join_optimization

_EDGES_PER_TASK = 500_000


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger `node` to the smaller `parent`, dropping self-loops and duplicates."""
    endpoint_cols = edges.columns
    directed_edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("parent"),
    )
    return directed_edges.filter(F.col("node") != F.col("parent")).distinct()


def _replace_with_parent(edges: DataFrame, column: str, forest: DataFrame) -> DataFrame:
    """Replace each node in `column` with its parent, if any, and flag the updated rows as `moved`."""
    parents = forest.select(F.col("node").alias(column), F.col("parent").alias("above"))
    updates = {column: F.coalesce("above", column), "moved": F.isnotnull("above")}
    return (
        edges.join(parents, column, "left")
        .withColumns(updates)
        .select("node", "parent", "moved")
    )


def _compress_paths(
    forest: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply pointer jumping until every node points directly to its root."""
    while True:
        forest = materialize(_replace_with_parent(forest, "parent", forest))
        if forest.filter("moved").isEmpty():
            return forest


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each non-isolated `node` with its `component`, identified by the component's smallest node.

    `edges` has two integer columns, in either order. Duplicate edges, self-loops and edges with a null
    endpoint are ignored. The result is backed by `scratch`.
    """
    enable_skew_join_optimization(edges.sparkSession)
    edges = scratch.store(_canonicalize_edges(edges))
    n_partitions = required_partitions(edges.count(), _EDGES_PER_TASK)

    def materialize(df: DataFrame) -> DataFrame:
        return scratch.store(df.coalesce(n_partitions))

    labels = None
    while labels is None or not edges.isEmpty():
        forest = _compress_paths(
            materialize(edges.groupBy("node").agg(F.min("parent").alias("parent"))),
            materialize,
        )
        labels = (
            forest
            if labels is None
            else materialize(
                _replace_with_parent(labels, "parent", forest).union(forest)
            )
        )
        relabelled = _replace_with_parent(edges, "node", forest).coalesce(n_partitions)
        edges = materialize(
            _canonicalize_edges(
                _replace_with_parent(relabelled, "parent", forest)
                .drop("moved")
                .coalesce(n_partitions)
            )
        )
    roots = labels.select(F.col("parent").alias("node"), "parent").distinct()
    return materialize(labels.select("node", "parent").union(roots)).withColumnRenamed(
        "parent", "component"
    )
