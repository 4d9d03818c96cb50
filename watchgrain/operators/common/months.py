"""Lag and lead by calendar month.

Rows must be unique by ``keys`` and ``year_month``, so that a window holds one row per month.
"""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from watchgrain.functions.dates import add_months


def lag_month(value: str, *keys: str) -> Column:
    """Return ``value`` from the previous calendar month, or null if that month has no row."""
    return _shift_month(value, keys, -1)


def lead_month(value: str, *keys: str) -> Column:
    """Return ``value`` from the next calendar month, or null if that month has no row."""
    return _shift_month(value, keys, 1)


def _shift_month(value: str, keys: tuple[str, ...], offset: int) -> Column:
    window = Window.partitionBy(*keys).orderBy("year_month")
    is_adjacent = F.lead("year_month", offset).over(window) == add_months(
        "year_month", offset
    )
    return F.when(is_adjacent, F.lead(value, offset).over(window))
