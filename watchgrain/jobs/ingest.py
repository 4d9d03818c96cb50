"""Ingest raw viewing logs into a typed table partitioned by day, and quarantine invalid lines.

Both tables are partitions of one folder, ``table=viewing`` and ``table=quarantine``, so a single
pass parses each line once and routes it to the right table without a shuffle.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchgrain.operators.viewing.raw_lines import (
    OK,
    VIEWING_COLUMNS,
    parse_file_date,
    parse_lines,
)
from watchgrain.sources import filesystem
from watchgrain.sources.daily_files import viewing_file_name
from watchgrain.sources.parquet_tables import read_or_empty
from watchgrain.sources.partitions import get_partition_values, replace_partitions

VIEWING, QUARANTINE = "viewing", "quarantine"
_SCHEMA = (
    "table string, log_date date, file_name string, line_id bigint, status string, "
    "contract string, app_name string, total_duration bigint, line_text string"
)


def run(lines: DataFrame, folder: str, days: Iterable[date] | None = None) -> None:
    """Load complete files from ``lines`` (file_name, line_text and an optional line_id).

    Reloading a file overwrites its partitions in both tables, so a corrected file also clears its
    quarantined rows. Other files are unaffected. ``days`` lists the dates covered by the load,
    including those with no lines; by default they are inferred from ``lines``.
    """
    if days is None and filesystem.exists(lines.sparkSession, folder):
        file_names = lines.select("file_name").distinct()
        days = get_partition_values(
            file_names.select(parse_file_date().alias("day")), "day"
        )
    target_partitions = [
        (table, day, viewing_file_name(day))
        for day in days or ()
        for table in (VIEWING, QUARANTINE)
    ]
    is_ok = F.col("status") == OK
    routed = parse_lines(lines).withColumns(
        {
            "table": F.when(is_ok, VIEWING).otherwise(QUARANTINE),
            "line_text": F.when(~is_ok, F.col("line_text")),
        }
    )
    replace_partitions(
        routed, folder, ["table", "log_date", "file_name"], target_partitions
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all ingested lines and their status from both tables."""
    return read_or_empty(spark, folder, _SCHEMA)


def read_viewing(spark: SparkSession, folder: str) -> DataFrame:
    return (
        read_lines(spark, folder)
        .filter(F.col("table") == VIEWING)
        .select(*VIEWING_COLUMNS)
    )


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    quarantined = read_lines(spark, folder).filter(F.col("table") == QUARANTINE)
    return quarantined.select("file_name", "line_id", "line_text", "status")
