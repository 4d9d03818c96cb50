"""Queries for the viewing profile and its intermediate steps."""

from pyspark.sql import DataFrame, SparkSession

from watchgrain.functions.categories import DEFAULT_RULES
from watchgrain.operators.viewing import profile
from watchgrain.plans.sql_parts import (
    MONTHLY_PROFILES,
    PROFILES,
    VIEWING,
    next_month_sql,
)
from watchgrain.sources.tables import Tables


def content_category(spark: SparkSession, folder: str) -> DataFrame:
    """Add a content category to each viewing record based on its app name."""
    return profile.with_category(Tables(spark, folder).viewing).drop("device")


CONTENT_CATEGORY_SQL = (
    f"WITH {VIEWING} SELECT * EXCLUDE (device, year_month) FROM viewing"
)


def content_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum watch time per contract and category."""
    return profile.category_totals(Tables(spark, folder).viewing)


CONTENT_TOTALS_SQL = f"""WITH {VIEWING}
SELECT contract, category, sum(total_duration)::BIGINT AS total_duration FROM viewing GROUP BY ALL
"""


def content_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Build each contract's profile from the full viewing log.

    The queries below select subsets of its columns; Spark prunes the unused aggregates.
    """
    return profile.contract_profiles(Tables(spark, folder).viewing)


CONTENT_PROFILE_SQL = f"WITH {PROFILES} SELECT * FROM profiles"


def content_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Return watch time per contract, pivoted to one column per category."""
    return content_profile(spark, folder).select("contract", *DEFAULT_RULES.columns)


CONTENT_PIVOT_SQL = (
    f"WITH {PROFILES} SELECT * EXCLUDE (active_days) FROM category_times"
)


def content_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each contract's active day count and activity label (High or Low)."""
    return content_profile(spark, folder).select("contract", "active_days", "active")


CONTENT_ACTIVITY_SQL = (
    f"WITH {PROFILES} SELECT contract, active_days, active FROM profiles"
)


def content_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Return each contract's watch time per category and its activity label."""
    return content_profile(spark, folder).select(
        "contract", *DEFAULT_RULES.columns, "active"
    )


CONTENT_STATISTICS_SQL = f"""WITH {PROFILES}
SELECT * EXCLUDE (active_days, most_watch, taste) FROM profiles
"""


def content_most_watch(spark: SparkSession, folder: str) -> DataFrame:
    """Return each contract's most watched category."""
    return content_profile(spark, folder).select("contract", "most_watch")


CONTENT_MOST_WATCH_SQL = f"WITH {PROFILES} SELECT contract, most_watch FROM profiles"


def content_taste(spark: SparkSession, folder: str) -> DataFrame:
    """Return each contract's watched categories as a hyphen-delimited string."""
    return content_profile(spark, folder).select("contract", "taste")


CONTENT_TASTE_SQL = f"WITH {PROFILES} SELECT contract, taste FROM profiles"


def content_profile_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Build a profile for each contract and calendar month in a single run."""
    return profile.monthly_profiles(Tables(spark, folder).viewing)


CONTENT_PROFILE_MONTHLY_SQL = f"WITH {MONTHLY_PROFILES} SELECT * FROM profiles"


def content_most_watch_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Flag month-over-month changes in each contract's most watched category."""
    return profile.most_watch_shifts(content_profile_monthly(spark, folder))


CONTENT_MOST_WATCH_SHIFT_SQL = f"""WITH {MONTHLY_PROFILES}
SELECT b.contract, b.year_month, a.most_watch AS most_watch_before, b.most_watch,
    CASE WHEN a.most_watch = b.most_watch THEN 'Unchanged' ELSE 'Changed' END AS trending_type,
    CASE WHEN a.most_watch = b.most_watch THEN 'Unchanged'
        ELSE concat_ws(' - ', a.most_watch, b.most_watch) END AS previous,
    b.active_days - a.active_days AS active_days_change
FROM profiles a JOIN profiles b
    ON a.contract = b.contract AND b.year_month = {next_month_sql("a.year_month")}
"""
