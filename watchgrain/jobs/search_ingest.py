"""Ingest search exports with mixed naming and user ID types into a typed, month-partitioned table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchgrain.sources.daily_files import (
    read_search_entries,
    list_search_entries_by_month,
    list_visible_names,
)
from watchgrain.sources.parquet_tables import read_or_empty
from watchgrain.sources.partitions import replace_partitions
from watchgrain.sources.schemas import SEARCH_ENTRY


def run(spark: SparkSession, input_folder: str, table_folder: str) -> DataFrame:
    """Load every entry with a valid ``yyyyMM`` name prefix and overwrite those months' partitions.

    Returns a load summary: the stored search and distinct keyword counts per loaded entry and
    user, plus one row with the status ``skipped`` for each entry that was not loaded.
    """
    entries_by_month = list_search_entries_by_month(
        spark, input_folder, any_ending=True
    )
    entry_names = [name for names in entries_by_month.values() for name in names]
    searches = read_search_entries(spark, input_folder, entry_names)
    by_month = searches.withColumn("year_month", F.substring("entry_name", 1, 6))
    replace_partitions(
        by_month, table_folder, ["year_month"], covered=zip(entries_by_month)
    )

    stored = read(spark, table_folder).filter(
        F.col("year_month").isin(*entries_by_month)
    )
    summary = stored.groupBy(
        "entry_name", F.lit("loaded").alias("status"), "year_month", "user_id"
    )
    summary = summary.agg(
        F.count("*").alias("searches"), F.count_distinct("keyword").alias("keywords")
    )
    skipped_names = F.lit(
        sorted(list_visible_names(spark, input_folder) - set(entry_names))
    )
    skipped = spark.tvf.explode(skipped_names.cast("array<string>")).toDF("entry_name")
    return summary.unionByName(
        skipped.withColumn("status", F.lit("skipped")), allowMissingColumns=True
    )


def read(spark: SparkSession, table_folder: str) -> DataFrame:
    """Read all ingested searches with their source entry names."""
    schema = f"year_month string, entry_name string, {SEARCH_ENTRY}"
    return read_or_empty(spark, table_folder, schema)
