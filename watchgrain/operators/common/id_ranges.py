"""Range filters that prune scans of a large table to the ids near those of an incoming batch."""

from itertools import batched, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CELL_BITS = 12
_MAX_RANGES = 64


def near_ids(batch: DataFrame, column: str) -> Column:
    """Build a predicate on ``column`` that matches every id in ``batch`` and few others.

    It uses a bounded number of ranges, split at the widest gaps between those ids. Parquet skips the
    row groups and pages outside them, so if ids increase over time, one old id costs one page read.
    """
    min_id, max_id = batch.agg(F.min(column), F.max(column)).first()
    if min_id is None:
        return F.lit(False)
    shift = max((max_id - min_id).bit_length() - _CELL_BITS, 0)
    buckets = batch.groupBy(F.shiftright(column, shift)).agg(
        F.min(column), F.max(column)
    )
    gaps = [
        (a[2], b[1]) for a, b in pairwise(sorted(buckets.collect())) if b[0] > a[0] + 1
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    bounds = sorted([min_id, max_id, *(bound for gap in widest_gaps for bound in gap)])
    ranges = (
        f"`{column}` >= {lower} AND `{column}` <= {upper}"
        for lower, upper in batched(bounds, 2)
    )
    return F.expr(" OR ".join(ranges))
