"""Search metrics for the dashboard. A ``trend`` is a comparison of two months."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchgrain.functions.changes import CHANGED
from watchgrain.operators.common import measures


def genre_ranking(interests: DataFrame) -> DataFrame:
    """Rank each month's genres by the number of users whose top keyword is in that genre."""
    counts = interests.groupBy("year_month", "genre").agg(F.count("*").alias("users"))
    return counts.withColumns(
        {
            "share": measures.share("users", "year_month"),
            "genre_rank": measures.rank_by("users", "year_month"),
        }
    )


def genre_change_rate(trend: DataFrame) -> DataFrame:
    """Return one row with the count and share of returning users whose top genre changed."""
    is_changed = F.col("trending_type") == CHANGED
    counts = trend.agg(
        F.count("*").alias("users"),
        F.count_if(is_changed).alias("changed"),
        F.count_if(~is_changed).alias("unchanged"),
    )
    return counts.withColumn("changed_share", F.try_divide("changed", "users"))


def top_transitions(trend: DataFrame, limit: int = 3) -> DataFrame:
    """Return the most common genre transitions, with their share of all users who changed genre.

    The unpartitioned ranking window runs after aggregation, on only one row per genre pair.
    """
    changed_users = trend.filter(F.col("trending_type") == CHANGED)
    counts = changed_users.groupBy("previous").agg(F.count("*").alias("users"))
    rank = F.row_number().over(Window.orderBy(F.desc("users"), "previous"))
    ranked = counts.select(
        rank.alias("transition_rank"),
        "previous",
        "users",
        measures.share("users").alias("share"),
    )
    return ranked.filter(F.col("transition_rank") <= limit)
