"""Distributed part of the metric-space join: recursively partition regions until each fits in one task.

The partitioning scheme is defined in `point_sets` (Jacox and Samet, 2008; Wang, Metwally and Parthasarathy, 2013).
An oversized region is partitioned around pivots, in chunks, and its cells become the next level's regions. When
pivots stop being effective, as in a dense cluster of near-duplicates, the cells are hashed into strips and each
pair of strips that still needs comparing becomes a region. No task holds much more than `region_bytes`.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.llm.arrays import combine_hashes, from_binary_array
from sunledger.llm.documents import Columns, map_groups
from sunledger.llm.point_sets import NUM_PIVOTS, Linkage, Points
from sunledger.llm.scratch import Scratch
from sunledger.operators.lookups import LookupTable

REGION_BYTES = 16 * 2**20

# Per-point overhead added to the size of its set, which limits the number of tiny sets in a region.
_POINT_BYTES = 1024

# The two lowest bits of `marks`: the point matches its region's pivot, or is a guest (replicated from another cell).
_NEAR_PIVOT, _GUEST = 1, 2

_MEMBER_COLUMNS = ("region", "point", "shingles", "marks")


def _estimate_region_bytes() -> Column:
    return F.sum(F.octet_length("shingles") + _POINT_BYTES).alias("weight")


def _rows_to_points(rows: pa.Table) -> Points:
    hashes, offsets = from_binary_array(rows["shingles"], np.uint64)
    return Points(
        rows["point"].to_numpy(), hashes, np.diff(offsets), rows["marks"].to_numpy()
    )


def _assign_chunk(chunk: pa.Table, linkage: Linkage) -> Columns:
    """Assign a chunk's points to cells. Rows with a non-null `pivot` are the region's pivots."""
    pivot_rows = chunk.filter(pc.is_valid(chunk["pivot"])).sort_by("pivot")
    rows = chunk.filter(pc.is_null(chunk["pivot"]))
    points = _rows_to_points(rows)
    pivots = _rows_to_points(pivot_rows)
    cells = linkage.cells(
        points, [pivots.set_of(index) for index in range(len(pivots))]
    )
    member_indices = np.concatenate([cell.members for cell in cells])
    is_replica = np.concatenate([cell.guests for cell in cells])
    near_pivot = np.concatenate([cell.near_pivot for cell in cells]) & linkage.spanning
    pivot_ids = np.repeat(pivots.ids, [len(cell.members) for cell in cells])
    parent_ids = rows["region"].to_numpy()[member_indices]
    return {
        "region": combine_hashes(
            parent_ids.view(np.uint64), pivot_ids.view(np.uint64)
        ).view(np.int64),
        "point": points.ids[member_indices],
        "shingles": rows["shingles"].take(member_indices),
        "marks": (points.marks[member_indices] & ~_NEAR_PIVOT) << 1
        | _GUEST * is_replica
        | _NEAR_PIVOT * near_pivot,
        "parent": parent_ids,
        "linked_pivot": pa.array(pivot_ids, mask=~near_pivot),
    }


def _split_regions(
    members: DataFrame, linkage: Linkage, region_bytes: int
) -> DataFrame:
    """Partition regions into cells around pivots. Each member row must have its region's estimated size as `weight`."""
    sample_hash = F.xxhash64("region", "point")
    sized = members.withColumn(
        "chunks", F.ceil(F.col("weight") * NUM_PIVOTS / region_bytes)
    )
    pivots = (
        sized.groupBy(
            "region", "chunks", F.pmod(sample_hash, NUM_PIVOTS).alias("pivot")
        )
        .agg(F.min_by(F.struct(*_MEMBER_COLUMNS), sample_hash).alias("member"))
        .select(
            "member.*",
            "pivot",
            F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"),
        )
    )
    chunked = sized.select(
        *_MEMBER_COLUMNS,
        F.lit(None).alias("pivot"),
        F.pmod(F.xxhash64("point"), "chunks").alias("chunk"),
    )
    return map_groups(
        pivots.union(chunked),
        ["region", "chunk"],
        lambda chunk: _assign_chunk(chunk, linkage),
        "region long, point long, shingles binary, marks long, parent long, linked_pivot long",
    )


def _tile_regions(members: DataFrame, region_bytes: int) -> DataFrame:
    """Build one region per pair of strips. Each strip holds one `kind` of point; pairs sharing a flag are skipped."""
    with_kind = members.withColumn(
        "kind", F.col("marks").bitwiseAND(_NEAR_PIVOT | _GUEST)
    )
    kind_sizes = with_kind.groupBy("region", "kind").agg(_estimate_region_bytes())
    strip_counts = LookupTable(
        kind_sizes.select(
            "region", "kind", F.ceil(2 * F.col("weight") / region_bytes).alias("strips")
        ),
        ["region", "kind"],
    )
    strips = strip_counts.rows.select(
        "region",
        "kind",
        F.explode(F.sequence(F.lit(0), F.col("strips") - 1)).alias("strip"),
    )
    strip_key = F.struct("kind", F.pmod(F.xxhash64("point"), "strips").alias("strip"))
    own_strip = F.col("own")
    other_strip = F.col("other")
    paired = (
        strip_counts.join_to(with_kind)
        .select(*_MEMBER_COLUMNS, strip_key.alias("own"))
        .join(
            strips.select("region", F.struct("kind", "strip").alias("other")), "region"
        )
        .filter(own_strip["kind"].bitwiseAND(other_strip["kind"]) == 0)
    )
    # When the strips differ, give each side its own flag, because pairs within a strip belong to another tile.
    side_flag = (
        F.when(own_strip < other_strip, 1).when(own_strip > other_strip, 2).otherwise(0)
    )
    tile_id = F.xxhash64(
        "region", F.least(own_strip, other_strip), F.greatest(own_strip, other_strip)
    )
    return paired.withColumns(
        {"region": tile_id, "marks": F.shiftleft("marks", 2) + side_flag}
    )


def _join_region(rows: pa.Table, linkage: Linkage) -> Columns:
    points, neighbours = zip(*linkage.links(_rows_to_points(rows)))
    return {"point": np.array(points), "partners": list(neighbours)}


def find_similar_pairs(
    points: DataFrame,
    linkage: Linkage,
    scratch: Scratch,
    region_bytes: int = REGION_BYTES,
) -> DataFrame:
    """Return the matching pairs (`point`, `other`) within each `region`.

    `point` is an id, and `shingles` holds its 64-bit hashes in ascending order. The result reads from `scratch`.
    """
    members = scratch.store(
        points.withColumn("marks", F.lit(0).cast("long")).select(*_MEMBER_COLUMNS)
    )
    region_sizes = (
        members.groupBy("region")
        .agg(_estimate_region_bytes())
        .withColumn("splittable", F.lit(True))
    )
    leaf_regions, pivot_pairs = [], []
    while not (
        large_regions := LookupTable(
            region_sizes.filter(F.col("weight") > region_bytes), ["region"]
        )
    ).is_empty:
        oversized = large_regions.join_to(members)
        leaf_regions += [
            large_regions.join_to(members, "left_anti"),
            _tile_regions(oversized.filter("NOT splittable"), region_bytes),
        ]
        members = scratch.store(
            _split_regions(oversized.filter("splittable"), linkage, region_bytes)
        )
        pivot_pairs.append(
            members.filter(F.col("linked_pivot") != F.col("point")).select(
                "point", "linked_pivot"
            )
        )

        # Keep splitting only if this split at least halved the pair count. Each parent point has exactly one home cell.
        home_bytes = F.when(
            F.col("marks").bitwiseAND(_GUEST) == 0,
            F.octet_length("shingles") + _POINT_BYTES,
        )
        cell_sizes = members.groupBy("parent", "region").agg(
            _estimate_region_bytes(), F.sum(home_bytes).alias("home_weight")
        )
        parent_window = Window.partitionBy("parent")
        pairs_halved = 2 * F.sum(F.pow("weight", 2)).over(parent_window) <= F.pow(
            F.sum("home_weight").over(parent_window), 2
        )
        region_sizes = cell_sizes.select(
            "region", "weight", pairs_halved.alias("splittable")
        )

    regions = reduce(
        DataFrame.union,
        (df.select(*_MEMBER_COLUMNS) for df in [*leaf_regions, members]),
    )
    schema = "point long, partners array<long>"
    joined = map_groups(
        regions, ["region"], lambda rows: _join_region(rows, linkage), schema
    )
    return reduce(
        DataFrame.union,
        pivot_pairs,
        joined.select("point", F.explode("partners").alias("other")),
    )
