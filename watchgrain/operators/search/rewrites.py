"""Query reformulations: keywords that users retype shortly afterwards to correct their spelling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchgrain.operators.common.skew import with_group_totals
from watchgrain.operators.common.timeline import with_previous
from watchgrain.sources.scratch import materialize

REWRITE_WINDOW_SECONDS = 120


def count_rewrites(
    searches: DataFrame, within_seconds: int = REWRITE_WINDOW_SECONDS
) -> DataFrame:
    """Count the rewrites and distinct users for each pair of consecutive, different keywords.

    Searches are ordered by ``searched_at``, then ``event_id`` and keyword. Duplicate events count
    once, because they sort next to each other and share a keyword. Searches with a null user,
    timestamp, event ID or keyword are ignored.
    """
    events = searches.select("user_id", "searched_at", "event_id", "keyword").dropna()
    transitions = with_previous(
        events,
        key="user_id",
        time="searched_at",
        tie_breakers=["event_id", "keyword"],
        value="keyword",
        within_seconds=within_seconds,
        name="from_keyword",
    )
    rewrites = transitions.filter(F.col("from_keyword") != F.col("keyword"))
    return rewrites.groupBy("from_keyword", F.col("keyword").alias("to_keyword")).agg(
        F.count("*").alias("rewrites"), F.count_distinct("user_id").alias("users")
    )


def reformulations(
    searches: DataFrame, within_seconds: int = REWRITE_WINDOW_SECONDS
) -> DataFrame:
    """Return :func:`count_rewrites` with each pair's ``share`` of its ``from_keyword`` total."""
    counts = materialize(count_rewrites(searches, within_seconds), "rewrites")
    totals = with_group_totals(
        counts, ["from_keyword"], "to_keyword", total=(F.sum, "rewrites")
    )
    return totals.select(
        *counts.columns, (F.col("rewrites") / F.col("total")).alias("share")
    )
