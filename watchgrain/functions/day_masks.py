"""Sets of days encoded as integer bitmasks.

``bit_or`` over these masks gives exact distinct days with ordinary map-side aggregation. Unlike
``count_distinct``, it needs no extra shuffle and its partial results are mergeable, so the
incremental and streaming profiles can reuse the batch profile code.

A *day mask* covers one calendar month. For windows that span months, dates are bucketed into
32-day *blocks* instead. A *history* mask stores a block in its upper 32 bits and the previous block
in its lower 32 bits, so it covers every trailing window that ends in the block.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_DAYS = 32


def bit_mask(position: Column) -> Column:
    """Return a ``bigint`` with only the bit at ``position`` set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)


def day_mask(date_col: Column | str = "log_date") -> Column:
    """Aggregate a group's days of the month into a ``day_mask`` bitmask. Bit 0 is the 1st."""
    return F.bit_or(bit_mask(F.dayofmonth(date_col) - 1)).alias("day_mask")


def days_in_mask(mask: Column | str = "day_mask") -> Column:
    """Decode a day mask into an ascending array of offsets from the first of the month."""
    offsets = F.sequence(F.lit(0), F.lit(30))
    return F.filter(offsets, lambda offset: F.getbit(mask, offset) == 1)


def offset_in_block(date_col: Column | str) -> Column:
    return F.pmod(F.unix_date(date_col), F.lit(BLOCK_DAYS))


def block_start(date_col: Column | str) -> Column:
    """Return the first day of a date's block, aliased ``block``."""
    return F.date_sub(date_col, offset_in_block(date_col)).alias("block")


def count_trailing_days(
    end_offset: Column, window_days: int, history_col: str = "history"
) -> Column:
    """Count the history mask's days in the window ending at ``end_offset`` within its block."""
    if not 1 <= window_days <= BLOCK_DAYS:
        raise ValueError(
            f"a trailing window has 1 to {BLOCK_DAYS} days, not {window_days}"
        )
    first_bit = end_offset + (BLOCK_DAYS - window_days + 1)
    shifted_mask = F.call_function("shiftrightunsigned", F.col(history_col), first_bit)
    return F.bit_count(shifted_mask.bitwiseAND(F.lit(2**window_days - 1).cast("long")))
