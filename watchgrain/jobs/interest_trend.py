"""Detect user interest changes in monthly keyword genre CSVs and publish to CSV and a database."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from watchgrain.jobs import keyword_genre
from watchgrain.jobs.publishing import publish
from watchgrain.operators.search.trends import compare_months, month_suffixes
from watchgrain.sources.csv_files import list_monthly_csv_paths, read_monthly_csv
from watchgrain.sources.database import Database
from watchgrain.sources.scratch import materialize

# The database table that the dashboard reads.
TABLE = "user_behavior_trending"


def run(
    spark: SparkSession,
    input_folder: str,
    months: Sequence[str] | None,
    output_folder: str,
    database: Database | None = None,
    *,
    table: str = TABLE,
    mode: str = "overwrite",
    single_file: bool = False,
) -> DataFrame:
    """Compare two ``yyyyMM`` months for the users who searched in both, and return the trend.

    With more months (or ``None`` for all available), only users present in every month are kept.
    The output includes all months and compares the last two.
    """
    months = list(months or list_monthly_csv_paths(spark, input_folder))
    interests = read_monthly_csv(spark, input_folder, keyword_genre.HEADER, months)
    trend = materialize(compare_months(interests, months), "trend")
    folder = period_folder(output_folder, months)
    return publish(
        trend, build_header(months), folder, database, table, mode, single_file
    )


def period_folder(output_folder: str, months: Sequence[str]) -> str:
    return f"{output_folder}/{months[0]}_{months[-1]}"


def build_header(months: Sequence[str]) -> dict[str, str]:
    """Map each trend column to its published name."""
    names = {"user_id": "user_id"}
    for suffix in month_suffixes(months):
        names[f"most_searched_{suffix}"] = f"Most_Searched_{suffix}"
        names[f"category_{suffix}"] = f"Category_{suffix}"
    return {**names, "trending_type": "Trending_type", "previous": "Previous"}
