"""Build contract profiles from daily JSON viewing files and publish to CSV and a database."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchgrain.functions.categories import DEFAULT_RULES, ProfileRules
from watchgrain.functions.dates import DayRange
from watchgrain.jobs.publishing import publish
from watchgrain.operators.viewing.profile import range_profiles
from watchgrain.operators.viewing.raw_lines import OK, parse_lines
from watchgrain.sources.daily_files import read_viewing_lines
from watchgrain.sources.database import Database
from watchgrain.sources.scratch import materialize

log = logging.getLogger(__name__)

# The database table that the dashboard reads.
TABLE = "customer_content_consumption_profile"


def run(
    spark: SparkSession,
    input_folder: str,
    start_day: str,
    end_day: str,
    output_folder: str,
    database: Database | None = None,
    *,
    table: str = TABLE,
    mode: str = "overwrite",
    single_file: bool = False,
    rules: ProfileRules = DEFAULT_RULES,
) -> DataFrame:
    """Build, publish and return one profile per contract for an inclusive ``yyyyMMdd`` date range.

    Raises an error if the range is reversed or a daily file is missing. Invalid lines are counted
    by reason in the same pass and logged; use ``jobs.ingest`` to list them individually.
    """
    days = DayRange.parse(start_day, end_day)
    lines = read_viewing_lines(spark, input_folder, days)
    log.info("profiling %d days, %s to %s", len(days), days.start, days.end)
    aggregated = materialize(
        range_profiles(parse_lines(lines), days, "status", rules=rules), "result"
    )
    is_valid = F.col("status") == OK
    # Invalid lines have no contract, so they aggregate to one row per rejection reason.
    for status, row_count in sorted(
        aggregated.filter(~is_valid).select("status", "rows").collect()
    ):
        log.warning("passed over %d lines: %s", row_count, status)
    profiles = aggregated.filter(is_valid).drop("status", "rows", "active_days")
    return publish(
        profiles, build_header(rules), output_folder, database, table, mode, single_file
    )


def build_header(rules: ProfileRules = DEFAULT_RULES) -> dict[str, str]:
    """Map each column to its published name. Category columns are named and sorted by label."""
    sorted_categories = sorted(rules.categories, key=lambda category: category.label)
    return {
        "contract": "Contract",
        **{category.column: category.label for category in sorted_categories},
        "active": "Active",
        "most_watch": "MostWatch",
        "taste": "Taste",
    }
