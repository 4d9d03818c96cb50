"""Write each user's top keyword from daily Parquet search logs to one CSV folder per month."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from watchgrain.operators.search.keywords import top_keywords
from watchgrain.sources.csv_files import read_monthly_csv, write_monthly_csv
from watchgrain.sources.daily_files import read_searches, list_search_entries_by_month

log = logging.getLogger(__name__)

# Maps the columns of the monthly files to their published names.
HEADER = {"user_id": "user_id", "most_search": "Most_Search"}


def run(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    *,
    months: Collection[str] | None = None,
    single_file: bool = False,
    user_id_type: str | None = None,
) -> DataFrame:
    """Overwrite the given months (default: all available) and return the full output."""
    months = list(months or list_search_entries_by_month(spark, input_folder))
    top_df = top_keywords(read_searches(spark, input_folder, months, user_id_type))
    write_monthly_csv(top_df, output_folder, HEADER, single_file, months)
    log.info("wrote the top keywords of %s to %s", ", ".join(months), output_folder)
    return read_monthly_csv(spark, output_folder, HEADER)
