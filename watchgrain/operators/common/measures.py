"""Window measures for small reports, whose groups are bounded by the number of genres or categories."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def total(value: str, *partition_cols: str) -> Column:
    """Return the sum of ``value`` over a window partitioned by ``partition_cols``."""
    return F.sum(value).over(Window.partitionBy(*partition_cols))


def share(value: str, *partition_cols: str) -> Column:
    """Return ``value`` divided by its :func:`total`, or null if the total is zero."""
    return F.try_divide(F.col(value), total(value, *partition_cols))


def rank_by(value: str, *partition_cols: str) -> Column:
    """Rank rows by descending ``value``, starting at 1. Ties share a rank."""
    return F.rank().over(Window.partitionBy(*partition_cols).orderBy(F.desc(value)))
