"""Exact Jaccard similarity self-join within regions of any size.

Regions too large for one task are recursively partitioned into Voronoi cells, with a Spark job per
level. Regions that fit continue the same recursion inside a task. A large cell that pivots cannot
split is a dense cluster of near-duplicates: sets close to its pivot are linked using the triangle
inequality, and the remaining pairs are compared in tiles of bounded size. Tasks never emit pairs.
"""

from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchgrain.llm.arrays import flatten_list_array
from watchgrain.llm.tables import store
from watchgrain.llm.voronoi import (
    MAX_LEVEL,
    PIVOT_SAMPLE_SIZE,
    MAX_CELL_FRACTION,
    Sets,
    choose_pivots,
    join_region,
    assign_cells,
)
from watchgrain.operators.common.ranking import top_per_group

# Each level uses one bit of the marks bitmask. Spark levels get this many; tasks get the rest.
_MAX_SPARK_LEVELS = 24
# Fixed load per set, added to its shingle count. This also bounds the number of sets per task.
_LOAD_PER_SET = 256
_MEMBER_SCHEMA = (
    "region bigint, node bigint, copies bigint, shingles array<bigint>, "
    "marks bigint, central boolean, outer_load bigint"
)


def link_regions(sets: DataFrame, threshold: Fraction, task_load: int) -> DataFrame:
    """Link similar rows of ``sets`` (region, node, copies, shingles) within each region.

    Returns zero or more (node, leader, links) rows per node. In each row, node and leader are in
    the same connected component. A node's ``links`` sum to the total copies of its neighbours. Each
    task holds about ``task_load`` shingles, or twice that for a tile.
    """
    members = sets.withColumns(
        {
            "marks": F.lit(0).cast("bigint"),
            "central": F.lit(False),
            "outer_load": F.lit(2**62),
        }
    )
    link_dfs = []
    for level in range(_MAX_SPARK_LEVELS + 1):
        should_split = (F.col("load") > task_load) & (
            F.col("load") <= MAX_CELL_FRACTION * F.col("outer_load")
        )
        regions = _compute_region_stats(members).withColumn(
            "cut", should_split & F.lit(level < _MAX_SPARK_LEVELS)
        )
        regions = store(regions.drop("outer_load"), "regions")
        leaf_regions = regions.filter("NOT cut")
        large_regions = regions.filter("cut")
        link_dfs += [
            _central_links(members, leaf_regions),
            _tiled_links(members, leaf_regions, threshold, task_load),
        ]
        if large_regions.isEmpty():
            break
        members = store(
            _partition_regions(
                members, large_regions, level, float(1 - threshold), task_load
            ),
            "cells",
        )
    return reduce(DataFrame.unionByName, link_dfs)


def _compute_region_stats(members: DataFrame) -> DataFrame:
    load = F.size("shingles") + _LOAD_PER_SET
    is_central = F.col("central")
    return members.groupBy("region").agg(
        F.sum(load).alias("load"),
        F.min("outer_load").alias("outer_load"),
        F.sum(F.when(is_central, load).otherwise(0)).alias("central_load"),
        F.sum(F.when(is_central, F.col("copies"))).alias("central_copies"),
        F.min(F.when(is_central, F.col("node"))).alias("central_leader"),
    )


def _partition_regions(
    members: DataFrame, regions: DataFrame, level: int, radius: float, task_load: int
) -> DataFrame:
    """Assign region members to Voronoi cells. All blocks of a region derive the same pivots."""

    def partition_block(block: pa.Table, sample: pa.Table) -> pa.Table:
        pivots = choose_pivots(_to_shingle_sets(sample.sort_by("draw")), radius)
        assignments = assign_cells(_to_shingle_sets(block), pivots, radius)
        rows = block.take(assignments.row)
        marks = rows["marks"].to_numpy() | assignments.visiting << level
        passthrough_cols = {
            name: rows[name] for name in ("region", "node", "copies", "shingles")
        }
        updated_cols = {
            "marks": marks,
            "central": assignments.central & (marks == 0),
            "outer_load": rows["load"],
        }
        return pa.table(passthrough_cols | updated_cols | {"cell": assignments.cell})

    with_stats = members.join(regions, "region").withColumn(
        "blocks", F.ceil(F.col("load") / task_load)
    )
    node_hash = F.xxhash64("node", F.lit(level))
    pivot_sample = top_per_group(
        with_stats, ["region"], [node_hash, "node"], PIVOT_SAMPLE_SIZE, "draw"
    )
    pivot_sample = store(
        pivot_sample.select("region", "blocks", "draw", "shingles"), "pivots"
    )
    samples = pivot_sample.withColumn("block", _explode_range(F.col("blocks"))).groupBy(
        "region", "block"
    )
    blocks = with_stats.withColumn("block", F.pmod(node_hash, "blocks")).groupBy(
        "region", "block"
    )
    cells = blocks.cogroup(samples).applyInArrow(
        partition_block, f"{_MEMBER_SCHEMA}, cell bigint"
    )
    return cells.withColumn("region", F.xxhash64("region", "cell")).drop("cell")


def _central_links(members: DataFrame, regions: DataFrame) -> DataFrame:
    """Count links among central sets without comparing them.

    Sets within half the radius of the same pivot all match by the triangle inequality.
    """
    central_df = members.filter("central").join(regions, "region")
    return central_df.selectExpr(
        "node", "central_leader AS leader", "central_copies - copies AS links"
    )


def _tiled_links(
    members: DataFrame, regions: DataFrame, threshold: Fraction, task_load: int
) -> DataFrame:
    """Find links with one task per pair of blocks in a region, skipping pairs of central blocks.

    Most regions have a single block.
    """

    def join_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("lot")
        nodes, copies, marks = (
            tile[name].to_numpy() for name in ("node", "copies", "marks")
        )
        leaders, link_counts = join_region(
            _to_shingle_sets(tile), copies, marks, _MAX_SPARK_LEVELS, threshold
        )
        linked_idx = np.flatnonzero(link_counts)
        return pa.table(
            {"node": nodes, "leader": nodes[leaders], "links": link_counts}
        ).take(linked_idx)

    node_hash = F.xxhash64("node")
    is_central = F.col("central")
    n_outer_blocks = F.ceil((F.col("load") - F.col("central_load")) / task_load)
    n_central_blocks = F.ceil(F.col("central_load") / task_load)
    central_block = F.when(
        is_central, n_outer_blocks + F.pmod(node_hash, n_central_blocks)
    )
    replicated = members.join(regions, "region").select(
        "*",
        central_block.otherwise(F.pmod(node_hash, n_outer_blocks)).alias("block"),
        _explode_range(
            n_outer_blocks + F.when(is_central, 0).otherwise(n_central_blocks)
        ).alias("other"),
    )
    # Give each side of a two-block tile its own bit so that only cross-block pairs are compared.
    side = F.expr(
        "CASE WHEN block < other THEN 1L WHEN block > other THEN 2L ELSE 0L END"
    )
    tiles = replicated.select(
        *("region", "node", "copies", "shingles", node_hash.alias("lot")),
        F.col("marks").bitwiseOR(F.shiftleft(side, MAX_LEVEL)).alias("marks"),
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
    ).groupBy("region", "low", "high")
    return tiles.applyInArrow(join_tile, "node bigint, leader bigint, links bigint")


def _explode_range(stop: Column) -> Column:
    return F.explode(F.when(stop > 0, F.sequence(F.lit(0), stop - 1)))


def _to_shingle_sets(table: pa.Table) -> Sets:
    return Sets(*flatten_list_array(table["shingles"]))
