"""Approximate nearest neighbour search on viewing share vectors, using shifted Z-order curves.

Sorting points along a space-filling curve keeps most near neighbours adjacent, and shifted copies
of the curve recover the pairs that a single curve misses (Zhang, Li and Jestes, "Efficient
parallel kNN joins for large data in MapReduce", 2012). Every contract is compared with a fixed
number of candidates, even when millions of contracts have identical vectors.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchgrain.operators.common.ranking import with_row_index

_BLOCK_ROWS = 4096
_CURVE_BITS = 60


def find_nearest_neighbours(
    vectors: DataFrame,
    dimensions: int,
    k: int = 5,
    num_curves: int = 4,
    radius: int = 32,
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each ``(contract, mix)``, with exact distances.

    ``mix`` is a vector of ``dimensions`` shares that sum to 1. The search is approximate: it scans
    ``radius`` positions to either side on each of ``num_curves`` curves. Increasing either improves
    recall at the cost of run time.
    """
    if not 1 <= k <= radius <= _BLOCK_ROWS:
        raise ValueError(
            f"neighbours <= reach <= {_BLOCK_ROWS} must hold, from 1 upwards"
        )
    replicated = vectors.withColumn(
        "curve", F.explode(F.sequence(F.lit(0), F.lit(num_curves - 1)))
    )
    # The last share is determined by the others, so leave it out of the Z-order key.
    encoded = _with_z_order(
        replicated, max(dimensions - 1, 1), shift=F.col("curve") / (num_curves | 1)
    )
    indexed = with_row_index(encoded, ["z", "contract"], "position", ["curve"])

    # Replicate rows near a block boundary to the adjacent block, as candidates only.
    block_ids = [
        F.floor((F.col("position") + offset) / _BLOCK_ROWS)
        for offset in (0, -radius, radius)
    ]
    blocked = indexed.withColumn(
        "block", F.explode(F.array_distinct(F.array(*block_ids)))
    ).select(
        "curve",
        "block",
        "position",
        "contract",
        "mix",
        (F.col("block") == block_ids[0]).alias("own"),
    )
    block_results = blocked.groupBy("curve", "block").applyInArrow(
        _make_block_searcher(k, radius),
        "contract string, nearest array<struct<distance: double, lookalike: string>>",
    )

    # Merge the per-curve top-k lists and deduplicate, as several may contain the same neighbour.
    candidates = F.sort_array(F.array_distinct(F.flatten(F.collect_list("nearest"))))
    top_k = block_results.groupBy("contract").agg(
        F.slice(candidates, 1, k).alias("nearest")
    )
    return top_k.select("contract", F.posexplode("nearest")).select(
        "contract",
        (F.col("pos") + 1).alias("lookalike_rank"),
        "col.lookalike",
        "col.distance",
    )


def _with_z_order(vectors: DataFrame, num_axes: int, shift: Column) -> DataFrame:
    """Add ``z``: the interleaved bits of the first ``num_axes`` shares, shifted into [0, 2)."""
    bits_per_axis = min(_CURVE_BITS // num_axes, 30)
    cells = {
        f"cell_{axis}": ((F.col("mix")[axis] + shift) * 2 ** (bits_per_axis - 1)).cast(
            "long"
        )
        for axis in range(num_axes)
    }
    bit_exprs = (
        f"shiftleft({cell} & {1 << bit}, {bit * (num_axes - 1) + axis})"
        for bit in range(bits_per_axis)
        for axis, cell in enumerate(cells)
    )
    return (
        vectors.withColumns(cells)
        .withColumn("z", F.expr(" | ".join(bit_exprs)))
        .drop(*cells)
    )


def _make_block_searcher(k: int, radius: int):
    offsets = np.r_[-radius:0, 1 : radius + 1]

    def search_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        size = block.num_rows
        points = block["mix"].combine_chunks().flatten().to_numpy().reshape(size, -1)
        query_idx = np.flatnonzero(block["own"].to_numpy())

        candidate_idx = query_idx[:, None] + offsets
        distances = np.linalg.norm(
            points[candidate_idx.clip(0, size - 1)] - points[query_idx, None], axis=2
        )
        distances[(candidate_idx < 0) | (candidate_idx >= size)] = np.inf

        top_k_idx = np.argsort(distances, axis=1, kind="stable")[:, :k]
        top_k_distances = np.take_along_axis(distances, top_k_idx, axis=1)
        is_valid = np.isfinite(top_k_distances)
        contracts = block["contract"].combine_chunks()
        lookalikes = contracts.take(
            np.take_along_axis(candidate_idx, top_k_idx, axis=1)[is_valid]
        )
        neighbours = pa.StructArray.from_arrays(
            [top_k_distances[is_valid], lookalikes], ["distance", "lookalike"]
        )
        list_offsets = np.r_[0, is_valid.sum(axis=1).cumsum()].astype(np.int32)
        nearest = pa.ListArray.from_arrays(list_offsets, neighbours)
        return pa.table({"contract": contracts.take(query_idx), "nearest": nearest})

    return search_block
