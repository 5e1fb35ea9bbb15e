"""Exact row indices, running totals and quantiles that never process a large group in a single task.

Rows are range-partitioned by the sort key. Each partition is counted independently, and only one total per
partition is collected to compute its offset. The partitions are checkpointed because the range boundaries
are sampled and both passes must see the same ones.
"""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions.metrics import row_count
from sunledger.functions.numbers import round_to_significant_bits
from sunledger.operators.lookups import LookupTable, find_skewed_keys
from sunledger.session import checkpoint

# Maximum number of rows in a group that is sorted by a single task.
GROUP_ROW_LIMIT = 100_000

# Maximum rank error of approximate quantiles, as a fraction of the row count.
RANK_ERROR = 0.001

# The first pass finds bin edges among values rounded to this many significant bits.
_ROUGH_BITS = 10

# `monotonically_increasing_id` stores the row number within a partition in this many low bits.
_ROW_ID_BITS = 33


def _slice_offset(totals: Mapping[int, int]) -> Column:
    """Return the sum of the totals of all partitions before the row's own (`_slice`)."""
    sizes = (
        totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))
    )
    offsets_sql = ", ".join(f"{offset}L" for offset in accumulate(sizes, initial=0))
    return F.expr(f"array({offsets_sql})[_slice]")


def with_row_index(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add a zero-based row index in ascending order, nulls first. Ties get consecutive indices.

    The range key is salted with the input partition ID, so even heavily duplicated keys spread over many
    partitions and the salt is stable across task retries. The partition count is fixed because duplicate rows
    compress so well that adaptive query execution would coalesce their partitions again.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = rows.withColumn("_origin", F.spark_partition_id())
    sorted_df = (
        salted_df.repartitionByRange(num_partitions, *order, "_origin")
        .sortWithinPartitions(*order)
        .drop("_origin")
    )
    offset = F.monotonically_increasing_id().bitwiseAND(2**_ROW_ID_BITS - 1)
    partitioned_df = checkpoint(
        sorted_df.withColumns({"_slice": F.spark_partition_id(), "_offset": offset})
    )
    partition_sizes = dict(partitioned_df.groupBy("_slice").count().collect())
    return partitioned_df.withColumn(
        name, _slice_offset(partition_sizes) + F.col("_offset")
    ).drop("_slice", "_offset")


def running_totals(
    counts: DataFrame, order: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """For each integer weight `w`, add its inclusive cumulative sum `w_so_far` and its grand total `w_total`.

    `counts` must have one row per value of `order`, as produced by a `groupBy`.
    """
    partitioned_df = checkpoint(
        counts.repartitionByRange(*order).withColumn("_slice", F.spark_partition_id())
    )
    subtotals = (
        partitioned_df.groupBy("_slice")
        .agg(*(F.sum(weight).alias(weight) for weight in weights))
        .collect()
    )
    window = (
        Window.partitionBy("_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total_cols = {}
    for weight in weights:
        totals = {row["_slice"]: row[weight] for row in subtotals}
        total_cols[f"{weight}_so_far"] = _slice_offset(totals) + F.sum(weight).over(
            window
        )
        total_cols[f"{weight}_total"] = F.lit(sum(totals.values())).cast("long")
    return partitioned_df.withColumns(total_cols).drop("_slice")


def cumulative_counts(
    rows: DataFrame, columns: Sequence[str], conditions: Mapping[str, Column]
) -> DataFrame:
    """Compute the exact cumulative distributions of several finite columns in one pass.

    Returns one row per column (`place` is its index in `columns`) and distinct `value`. Each named condition `c`
    yields counts of matching rows: `c` at that value, `c_so_far` at or below it, and `c_total` overall.
    """
    values = F.array(*(F.col(name).cast("double") for name in columns))
    counts = (
        rows.select("*", F.posexplode(values).alias("place", "value"))
        .groupBy("place", "value")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    # All columns share one running total. Each counts every row once, so the offset from earlier columns is known.
    per_column_totals = {}
    for name in conditions:
        total = F.expr(f"{name}_total div {len(columns)}")
        per_column_totals[f"{name}_so_far"] = (
            F.col(f"{name}_so_far") - F.col("place") * total
        )
        per_column_totals[f"{name}_total"] = total
    return running_totals(counts, ["place", "value"], list(conditions)).withColumns(
        per_column_totals
    )


def equal_frequency_edges(
    rows: DataFrame, columns: Sequence[str], num_bins: int, subsets: Sequence[Column]
) -> list[list[list[float]]]:
    """Return the ascending upper edges of at most `num_bins` bins of roughly equal frequency, per row subset and
    finite column. All subsets share two passes, and each subset's edges depend only on its own rows.

    The last bin is unbounded, so a column has fewer than `num_bins` edges. Edges are exact, yet most distinct values
    are never shuffled: rounding preserves order, so the first pass finds the rounded edges and the second
    distinguishes only the values that round to one of them.
    """
    rounded_cols = {
        f"_rough_{i}": round_to_significant_bits(name, _ROUGH_BITS)
        for i, name in enumerate(columns)
    }
    rows = rows.withColumns(rounded_cols)
    rounded_edges = _edges_from_value_counts(
        rows, list(rounded_cols), num_bins, subsets
    )

    def refine_near_edges(index: int, name: str) -> Column:
        edges_sql = ", ".join(
            sorted(
                {
                    f"{edge!r}D"
                    for subset_edges in rounded_edges
                    for edge in subset_edges[index]
                }
            )
        )
        return F.when(
            F.expr(f"{name} IN ({edges_sql or 'NULL'})"), F.col(columns[index])
        ).otherwise(F.col(name))

    refined_cols = {
        name: refine_near_edges(i, name) for i, name in enumerate(rounded_cols)
    }
    return _edges_from_value_counts(
        rows.withColumns(refined_cols), list(refined_cols), num_bins, subsets
    )


def _edges_from_value_counts(
    rows: DataFrame, columns: Sequence[str], num_bins: int, subsets: Sequence[Column]
) -> list[list[list[float]]]:
    """Compute `equal_frequency_edges` in one pass by counting and sorting every distinct value."""
    conditions = {f"subset_{i}": subset for i, subset in enumerate(subsets)}
    counts = cumulative_counts(
        rows.filter(reduce(operator.or_, subsets)), columns, conditions
    )

    def count_full_bins(cumulative_sql: str) -> Column:
        return F.least(
            F.expr(f"({cumulative_sql}) * {num_bins} div greatest(total, 1)"),
            F.lit(num_bins - 1),
        )

    # Unpivot the subsets: testing them all in one row would generate a method too long for the JVM to compile.
    stack_args = ", ".join(
        f"{i}, {name}, {name}_so_far, {name}_total" for i, name in enumerate(conditions)
    )
    stacked_df = counts.selectExpr(
        "place",
        "value",
        f"stack({len(conditions)}, {stack_args}) AS (subset, own, so_far, total)",
    )
    edges_df = stacked_df.filter(
        count_full_bins("so_far") > count_full_bins("so_far - own")
    )
    edges = [[[] for _ in columns] for _ in subsets]
    for subset, col_index, value in sorted(
        edges_df.select("subset", "place", "value").collect()
    ):
        edges[subset][col_index].append(value)
    return edges


def _ranks_by_window(rows: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add the group's `row_count` and each value's half-open rank range [`first_rank`, `end_rank`)."""
    window = Window.partitionBy(*keys)
    row_num = F.row_number().over(window.orderBy(value_col)).cast("long")
    return rows.withColumns(
        {
            "first_rank": row_num - 1,
            "end_rank": row_num,
            "row_count": F.count("*").over(window),
        }
    )


def _ranks_near_quantiles(
    rows: DataFrame, keys: Sequence[str], value_col: str, probabilities: Iterable[float]
) -> DataFrame:
    """Rank like `_ranks_by_window` for groups of any size, with exact results only near the given quantiles.

    A sketch brackets each quantile. Values outside all brackets are clamped to a neighbouring bound, which
    preserves the ranks inside them. Aggregating equal values then leaves 0.4% of a group per quantile to sort.
    """
    margin = 2 * RANK_ERROR
    bound_probs = [
        bound
        for p in sorted(probabilities)
        for bound in (max(p - margin, 0.0), min(p + margin, 1.0))
    ]
    bounds_lookup = LookupTable(
        rows.groupBy(*keys).agg(
            approximate_quantiles(value_col, bound_probs).alias("_ends"), row_count()
        ),
        keys,
    )
    value, bounds = F.col(value_col), F.col("_ends")
    # Don't clamp small groups: the margin may be too narrow to contain the two ranks around a quantile.
    clamped = F.when(F.col("row_count") * RANK_ERROR < 2, value)
    for lower_index in range(0, len(bound_probs), 2):
        clamped = clamped.when(
            value <= bounds[lower_index + 1], F.greatest(value, bounds[lower_index])
        )
    counts = (
        bounds_lookup.join_to(rows)
        .withColumn(value_col, clamped.otherwise(bounds[len(bound_probs) - 1]))
        .groupBy(*keys, value_col, "row_count")
        .agg(row_count("rows"))
    )
    totals_df = running_totals(counts, [*keys, value_col], ["rows"])
    preceding_count = F.col("rows_so_far") - F.col("rows")
    offsets_lookup = LookupTable(
        totals_df.groupBy(*keys).agg(F.min(preceding_count).alias("_start")), keys
    )
    ranks = {
        "first_rank": preceding_count - F.col("_start"),
        "end_rank": F.col("rows_so_far") - F.col("_start"),
    }
    return (
        offsets_lookup.join_to(totals_df)
        .withColumns(ranks)
        .select(*keys, value_col, *ranks, "row_count")
    )


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    group_limit: int = GROUP_ROW_LIMIT,
) -> DataFrame:
    """Compute `row_count` and the named quantiles of a finite column per group, using linear interpolation.

    Only groups of up to `group_limit` rows are fully sorted. Scans `rows` several times.
    """
    rows = rows.select(*keys, value_col)
    skewed_keys = find_skewed_keys(rows, keys, group_limit)
    if skewed_keys.is_empty:
        ranked_df = _ranks_by_window(rows, keys, value_col)
    else:
        skewed_df = _ranks_near_quantiles(
            skewed_keys.join_to(rows, "left_semi"), keys, value_col, quantiles.values()
        )
        ranked_df = _ranks_by_window(
            skewed_keys.join_to(rows, "left_anti"), keys, value_col
        ).unionByName(skewed_df)

    def get_value_at(rank: Column) -> Column:
        return F.max(
            F.when(
                (F.col("first_rank") <= rank) & (rank < F.col("end_rank")),
                F.col(value_col),
            )
        )

    def interpolate_quantile(probability: float) -> Column:
        position = probability * (F.col("row_count") - 1)
        lower = get_value_at(F.floor(position))
        upper = get_value_at(F.ceil(position))
        return lower + (position - F.floor(position)) * (upper - lower)

    return ranked_df.groupBy(*keys, "row_count").agg(
        *(
            interpolate_quantile(probability).alias(name)
            for name, probability in quantiles.items()
        )
    )


def approximate_quantiles(
    value_col: str, probabilities: Sequence[float], rank_error: float = RANK_ERROR
) -> Column:
    """Build an aggregate that returns an array of observed values near the quantiles, using one mergeable sketch.

    The sketch uses half the allowed error, leaving room for rank rounding when sketches are merged.
    """
    return F.percentile_approx(value_col, list(probabilities), round(2 / rank_error))
