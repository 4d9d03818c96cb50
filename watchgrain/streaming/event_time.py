"""Event-time streaming jobs over the search log. Daily files must arrive in ``log_date`` order.

Event time comes from the device clock, so it can be missing, reset or months ahead. A search is
*on time* if its event date is its file's date or up to ``ALLOWED_LATENESS_DAYS`` earlier. All other
searches are filtered out before the watermark is applied, because a single future timestamp would
otherwise make every subsequent search look late.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from watchgrain.functions.dates import (
    micros_to_timestamp_ntz,
    timestamp_ntz_to_micros,
    month_of,
)
from watchgrain.operators.common.ranking import top_per_group
from watchgrain.operators.search import sessions
from watchgrain.operators.search.audience import days_late
from watchgrain.operators.search.genres import with_genre
from watchgrain.operators.search.keywords import drop_null_keywords
from watchgrain.sources import schemas
from watchgrain.sources.parquet_tables import read_or_empty
from watchgrain.sources.partitions import get_partition_values
from watchgrain.streaming.job import StreamingJob

ALLOWED_LATENESS_DAYS = 3


def is_within_allowed_lateness() -> Column:
    return F.coalesce(days_late().between(0, ALLOWED_LATENESS_DAYS), F.lit(False))


class HourlyGenres(StreamingJob):
    """Count searches and exact distinct users per genre and hour.

    Rows outside the allowed lateness go to a side output.
    """

    def __init__(self, spark: SparkSession, folder: str, dictionary: DataFrame):
        super().__init__(spark, folder)
        self._dictionary = dictionary
        schema = "hour_start timestamp_ntz, genre string, searches bigint, users bigint"
        self._hours = self._table("hours", f"{schema}, month date", "month")

    def read(self) -> DataFrame:
        return self._hours.read().drop("month")

    def read_untimely(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.folder}/untimely", schemas.SEARCH_LOG)

    def _writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        side_output = source.filter(~is_within_allowed_lateness()).writeStream.format(
            "parquet"
        )
        return {
            **super()._writers(source),
            "untimely": side_output.option("path", f"{self.folder}/untimely"),
        }

    def _transform(self, source: DataFrame) -> DataFrame:
        # Count each search under a null key (the total across all users) and under its user ID.
        user_key = F.explode(F.array_distinct(F.array(F.lit(None), "user_id")))
        searches = with_genre(_with_watermark(source), self._dictionary).withColumn(
            "whose", user_key
        )
        # Streaming does not support count_distinct, so count each user in their first batch only.
        # current_timestamp() is fixed per micro-batch, even when the batch is replayed.
        timestamped = searches.withColumn("batch_time", F.current_timestamp())
        is_new_user = F.col("whose").isNotNull() & (
            F.min("batch_time") == F.max("batch_time")
        )
        return timestamped.groupBy(
            F.window("moment", "1 hour").alias("hour"), "genre", "whose"
        ).agg(F.count("*").alias("searches"), is_new_user.cast("long").alias("users"))

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Search counts are cumulative, so the max is the latest all-user total.
        # New-user counts are increments, so they are summed.
        agg_exprs = F.max("searches").alias("searches"), F.sum("users").alias("users")
        hourly_counts = batch_df.groupBy("hour", "genre").agg(*agg_exprs)
        updates = self._hold(_with_window_start(hourly_counts, "hour", "hour_start"))
        combined = updates.unionByName(
            self._hours.read(get_partition_values(updates, "month"))
        )
        self._hours.commit(
            batch_id, combined.groupBy("month", "hour_start", "genre").agg(*agg_exprs)
        )


class TrendingKeywords(StreamingJob):
    """Rank the most searched keywords in 24-hour windows that slide every six hours."""

    def __init__(self, spark: SparkSession, folder: str, limit: int = 5):
        super().__init__(spark, folder)
        self._limit = limit
        schema = "period_start timestamp_ntz, keyword_rank int, keyword string, searches bigint"
        self._leaders = self._table("leaders", f"{schema}, month date", "month")

    def read(self) -> DataFrame:
        return self._leaders.read().drop("month")

    def _transform(self, source: DataFrame) -> DataFrame:
        sliding_window = F.window("moment", "24 hours", "6 hours").alias("period")
        grouped = _with_watermark(drop_null_keywords(source)).groupBy(
            sliding_window, "keyword"
        )
        counts = grouped.agg(F.count("*").alias("searches"))
        return _with_window_start(counts, "period", "period_start")

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Counts never decrease, so the new top N comes from the stored top N and updated keywords.
        updates = self._hold(batch_df)
        existing = self._leaders.read(get_partition_values(updates, "month")).drop(
            "keyword_rank"
        )
        candidates = self._leading(updates).drop("keyword_rank").unionByName(existing)
        per_keyword = candidates.groupBy("month", "period_start", "keyword")
        latest_counts = per_keyword.agg(F.max("searches").alias("searches"))
        self._leaders.commit(batch_id, self._leading(latest_counts))

    def _leading(self, counts: DataFrame) -> DataFrame:
        order_by = [F.desc("searches"), "keyword"]
        return top_per_group(
            counts, ["period_start"], order_by, self._limit, "keyword_rank"
        )


class SearchSessions(StreamingJob):
    """Sessionize each user's searches, including open sessions. A late search can merge sessions.

    Spark's ``session_window`` emits a session only after it closes and processes each user in a
    single task, but a shared account's session never closes. This job instead stores partial
    sessions (see ``operators.search.sessions``) partitioned by end date, and each batch reprocesses
    only the partitions that its earliest search can affect.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._pieces = self._table("pieces", sessions.PARTIAL_SESSION_SCHEMA, "end_day")
        self._sessions = self._table(
            "sessions", f"{sessions.SESSION_SCHEMA}, day date", "day"
        )

    def read(self) -> DataFrame:
        return self._sessions.read().drop("day")

    def _transform(self, source: DataFrame) -> DataFrame:
        return source.filter(is_within_allowed_lateness()).select(
            "user_id", "searched_at", "event_id", "keyword"
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        session_gap = F.make_dt_interval(secs=F.lit(sessions.SESSION_GAP_SECONDS))
        (cutoff_date,) = batch_df.agg(
            F.to_date(F.min("searched_at") - session_gap)
        ).first()
        if cutoff_date is None:
            return
        affected_days = [
            day for day in self._pieces.partitions() if day >= cutoff_date.isoformat()
        ]
        existing = self._pieces.read(affected_days).drop("end_day")
        merged = sessions.merge_partial_sessions(
            sessions.to_partial_sessions(batch_df).unionByName(existing)
        )
        updated_days = self._pieces.commit(
            batch_id, merged.hint("rebalance", "end_day"), cleared=affected_days
        )

        summaries = sessions.summarise_sessions(self._pieces.read(updated_days))
        by_day = summaries.withColumn("day", F.to_date("session_end")).hint(
            "rebalance", "day"
        )
        self._sessions.commit(batch_id, by_day, cleared=updated_days)


def _with_watermark(source: DataFrame) -> DataFrame:
    """Filter to on-time searches and apply a watermark on their event time.

    Watermarks require a ``TIMESTAMP``, so ``searched_at`` is converted to one as ``moment``. Event
    times in a file range from the start of the earliest allowed day to the last microsecond of the
    file's date, so the watermark delay must be one day longer than the allowed lateness.
    """
    event_time = F.timestamp_micros(timestamp_ntz_to_micros("searched_at"))
    on_time_df = source.filter(is_within_allowed_lateness()).withColumn(
        "moment", event_time
    )
    return on_time_df.withWatermark("moment", f"{ALLOWED_LATENESS_DAYS + 1} days")


def _with_window_start(df: DataFrame, window_col: str, output_col: str) -> DataFrame:
    """Replace a window column with its start as ``TIMESTAMP_NTZ`` and add the start's ``month``."""
    start = micros_to_timestamp_ntz(F.unix_micros(F.col(window_col)["start"]))
    return df.withColumns({output_col: start, "month": month_of(start)}).drop(
        window_col
    )
