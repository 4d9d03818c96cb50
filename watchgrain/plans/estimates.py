"""Approximate queries with documented error bounds, for when exact results are too expensive."""

from pyspark.sql import DataFrame, SparkSession

from watchgrain.functions.categories import DEFAULT_RULES
from watchgrain.operators.search.keywords import frequent_keywords
from watchgrain.operators.viewing import sketches
from watchgrain.operators.viewing.lookalikes import find_nearest_neighbours
from watchgrain.operators.viewing.profile import viewing_mixes
from watchgrain.sources.parquet_tables import overwrite_table
from watchgrain.sources.scratch import generate_scratch_path
from watchgrain.sources.tables import Tables


def approx_audience_rollup(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write daily sketches to ``output`` and estimate distinct contracts by category and period."""
    daily_sketches = sketches.daily_audience_sketches(Tables(spark, folder).viewing)
    stored = overwrite_table(
        daily_sketches, output or generate_scratch_path(spark, "audience-sketches")
    )
    return sketches.audience_rollup(stored)


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly watch time percentiles per category to segment light and heavy viewers."""
    return sketches.duration_quantiles(Tables(spark, folder).viewing)


def approx_frequent_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each month's most frequent keywords without counting the entire long tail."""
    return frequent_keywords(Tables(spark, folder).searches)


def approx_lookalike_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Find each contract's five approximate nearest neighbours by viewing mix."""
    return find_nearest_neighbours(
        viewing_mixes(Tables(spark, folder).viewing), len(DEFAULT_RULES.mapped)
    )
