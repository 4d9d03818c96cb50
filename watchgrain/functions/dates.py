"""Date helpers for job arguments (``yyyyMMdd``, ``yyyyMM``) and column expressions."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DAY_FORMAT = "yyyyMMdd"
MICROS_PER_SECOND = 1_000_000


def parse_day(text: str) -> date:
    """Parse a ``yyyyMMdd`` string, raising ``ValueError`` if it is not a valid calendar date."""
    if re.fullmatch(r"[0-9]{8}", text):
        try:
            return date(int(text[:4]), int(text[4:6]), int(text[6:]))
        except ValueError:
            pass
    raise ValueError(f"{text!r} is not a valid yyyyMMdd day")


def parse_month(text: str) -> date:
    """Parse a ``yyyyMM`` string into the first day of that month."""
    if not re.fullmatch(r"[0-9]{4}(0[1-9]|1[0-2])", text):
        raise ValueError(f"{text!r} is not a valid yyyyMM month")
    return date(int(text[:4]), int(text[4:]), 1)


def shift_month(month: str, num_months: int) -> str:
    """Shift a ``yyyyMM`` month by ``num_months``, which may be negative."""
    first_day = parse_month(month)
    year, month_index = divmod(
        first_day.year * 12 + first_day.month - 1 + num_months, 12
    )
    return f"{year:04d}{month_index + 1:02d}"


@dataclass(frozen=True)
class DayRange:
    """An inclusive range of calendar days."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the end day {self.end} lies before the start day {self.start}"
            )

    @classmethod
    def parse(cls, start: str, end: str) -> DayRange:
        return cls(parse_day(start), parse_day(end))

    @classmethod
    def of_month(cls, month: str) -> DayRange:
        return cls(
            parse_month(month), parse_month(shift_month(month, 1)) - timedelta(days=1)
        )

    def __len__(self) -> int:
        return (self.end - self.start).days + 1

    def days(self) -> list[date]:
        return [self.start + timedelta(days=offset) for offset in range(len(self))]

    def contains(self, date_col: str) -> Column:
        """Return a range predicate on ``date_col`` that Spark can push down to the scan."""
        return F.col(date_col).between(self.start, self.end)

    def calendar(self, spark: SparkSession) -> DataFrame:
        """Return a date spine with one ``log_date`` row per day."""
        offsets = spark.range(len(self), numPartitions=1)
        day = F.date_add(F.lit(self.start), F.col("id").cast("int"))
        return offsets.select(day.alias("log_date"))


def in_months(date_col: str, months: Iterable[str]) -> Column:
    """Check if a date is in any of the ``yyyyMM`` months, using ranges for predicate pushdown."""
    return reduce(
        or_,
        (DayRange.of_month(month).contains(date_col) for month in months),
        F.lit(False),
    )


def year_month(date_col: Column | str = "log_date") -> Column:
    """Format a date as a ``yyyyMM`` string, aliased ``year_month``.

    Plain arithmetic is several times cheaper per row than a date formatter.
    """
    yyyymm = F.year(date_col) * 100 + F.month(date_col)
    return F.lpad(yyyymm.cast("string"), 6, "0").alias("year_month")


def month_of(date_col: Column | str = "log_date") -> Column:
    """Truncate a date to its month, aliased ``month``. A cheaper key than :func:`year_month`."""
    return F.trunc(date_col, "month").alias("month")


def month_start(month_col: Column | str = "year_month") -> Column:
    """Return the first day of a ``yyyyMM`` month."""
    year = F.substring(month_col, 1, 4)
    month = F.substring(month_col, 5, 2)
    return F.make_date(year.cast("int"), month.cast("int"), F.lit(1))


def add_months(month_col: Column | str, num_months: int) -> Column:
    """Shift a ``yyyyMM`` column by ``num_months``; the column version of :func:`shift_month`."""
    return year_month(F.add_months(month_start(month_col), num_months))


def week_start(date_col: Column | str = "log_date") -> Column:
    """Return the Monday of a date's week."""
    return F.trunc(date_col, "week")


def timestamp_ntz_to_micros(timestamp_col: str) -> Column:
    """Convert a ``timestamp_ntz`` column to wall-clock microseconds since 1970-01-01.

    Device timestamps have no time zone. Casting to ``timestamp`` would apply the session time zone
    and daylight saving offsets; subtracting two ``timestamp_ntz`` values avoids that.
    """
    seconds = (F.col(timestamp_col) - _epoch_ntz()).cast("decimal(18, 6)")
    return (seconds * MICROS_PER_SECOND).cast("long")


def micros_to_timestamp_ntz(micros: Column) -> Column:
    """Convert microseconds to ``timestamp_ntz``; the inverse of :func:`timestamp_ntz_to_micros`."""
    seconds = (micros.cast("decimal(18, 0)") / MICROS_PER_SECOND).cast("decimal(18, 6)")
    return _epoch_ntz() + F.make_dt_interval(secs=seconds)


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")
