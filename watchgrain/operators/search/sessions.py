"""Sessionisation of searches that handles late-arriving data and skewed users.

A *partial session* aggregates one keyword's searches within a *span*: an interval of a user's
activity known to belong to a single session. A span is either a time bucket as wide as the session
gap or a previously computed session, identified by its first bucket. Session boundaries are
computed on spans only, so even a shared account contributes at most one row per bucket.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchgrain.functions.dates import MICROS_PER_SECOND, timestamp_ntz_to_micros
from watchgrain.operators.common.skew import join_skewed_lookup
from watchgrain.operators.common.timeline import time_bucket
from watchgrain.operators.search.keywords import drop_anonymous_users

SESSION_GAP_SECONDS = 30 * 60
PARTIAL_SESSION_SCHEMA = (
    "user_id string, span bigint, keyword string, end_day date, searches bigint, "
    "first struct<searched_at: timestamp_ntz, event_id: bigint>, "
    "last struct<searched_at: timestamp_ntz, event_id: bigint>"
)
SESSION_SCHEMA = (
    "user_id string, session_start timestamp_ntz, session_end timestamp_ntz, searches bigint, "
    "keywords bigint, first_keyword string, last_keyword string"
)


def to_partial_sessions(
    searches: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Convert each search that has a user and a timestamp to a partial session."""
    bucket = time_bucket(
        timestamp_ntz_to_micros("searched_at"), gap_seconds * MICROS_PER_SECOND
    )
    event_key = F.struct("searched_at", "event_id")
    valid_searches = drop_anonymous_users(searches).filter(
        F.col("searched_at").isNotNull()
    )
    return valid_searches.select(
        "user_id",
        bucket.alias("span"),
        "keyword",
        F.lit(1).alias("searches"),
        event_key.alias("first"),
        event_key.alias("last"),
    )


def merge_partial_sessions(
    partials: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge partial sessions to one row per session and keyword, with the session's ``end_day``."""
    spans = partials.groupBy("user_id", "span").agg(
        F.min("first.searched_at").alias("start"),
        F.max("last.searched_at").alias("end"),
    )
    user_window = Window.partitionBy("user_id").orderBy("span")
    preceding = user_window.rowsBetween(Window.unboundedPreceding, -1)
    gap = timestamp_ntz_to_micros("start") - F.max(timestamp_ntz_to_micros("end")).over(
        preceding
    )
    is_new_session = F.coalesce(gap > gap_seconds * MICROS_PER_SECOND, F.lit(True))
    sessions = (
        spans.withColumn("opening", F.when(is_new_session, F.col("span")))
        .withColumn("session", F.max("opening").over(user_window))
        .withColumn("end", F.max("end").over(Window.partitionBy("user_id", "session")))
        .select("user_id", "span", "session", F.to_date("end").alias("end_day"))
    )
    joined = join_skewed_lookup(partials, sessions, ["user_id", "span"], "inner")
    return joined.groupBy(
        "user_id", F.col("session").alias("span"), "keyword", "end_day"
    ).agg(
        F.sum("searches").alias("searches"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )


def summarise_sessions(merged_partials: DataFrame) -> DataFrame:
    """Return one row per session with its start, end, counts, and first and last keyword."""
    earliest = F.min(F.struct("first", "keyword"))
    latest = F.max(F.struct("last", "keyword"))
    sessions = merged_partials.groupBy("user_id", "span").agg(
        earliest["first"]["searched_at"].alias("session_start"),
        latest["last"]["searched_at"].alias("session_end"),
        F.sum("searches").alias("searches"),
        F.count("keyword").alias("keywords"),
        earliest["keyword"].alias("first_keyword"),
        latest["keyword"].alias("last_keyword"),
    )
    return sessions.drop("span")


def build_sessions(
    searches: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionise a full search log. A gap longer than ``gap_seconds`` starts a new session."""
    return summarise_sessions(
        merge_partial_sessions(to_partial_sessions(searches, gap_seconds), gap_seconds)
    )
