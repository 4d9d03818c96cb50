"""Streaming jobs over the search log that use the file date, so no search is dropped as late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchgrain.functions.dates import shift_month, year_month
from watchgrain.operators.common.id_ranges import near_ids
from watchgrain.operators.search.audience import deduplicate_searches
from watchgrain.operators.search.genres import with_genre
from watchgrain.operators.search.keywords import most_searched, drop_anonymous_users
from watchgrain.operators.search.trends import month_over_month
from watchgrain.sources import schemas
from watchgrain.sources.parquet_tables import read_or_empty
from watchgrain.sources.partitions import get_partition_values, replace_partitions
from watchgrain.streaming.job import StreamingJob

# Compact a month's counts once it has accumulated this many per-batch deltas.
_MOST_DELTAS = 32


class DistinctSearches(StreamingJob):
    """Deduplicate searches into a Parquet table partitioned by ``log_date``.

    Daily files must arrive in order. Duplicates can arrive at any time, so each batch is
    anti-joined against the table itself. Only event IDs are read, and only from the Parquet pages
    near the batch's ID ranges.
    """

    def read(self) -> DataFrame:
        return self._stored().drop("batch_id")

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # For idempotency, a replayed batch ignores and then overwrites its previous output.
        existing = self._stored().filter(
            (F.col("batch_id") < batch_id) & near_ids(batch_df, "event_id")
        )
        new_searches = deduplicate_searches(batch_df).join(
            existing, "event_id", "left_anti"
        )
        by_day = new_searches.hint("rebalance", "log_date").withColumn(
            "batch_id", F.lit(batch_id)
        )
        sorted_df = by_day.sortWithinPartitions("log_date", "batch_id", "event_id")
        replace_partitions(
            sorted_df, f"{self.folder}/searches", ["log_date", "batch_id"]
        )

    def _stored(self) -> DataFrame:
        schema = f"{schemas.SEARCH_LOG}, batch_id bigint"
        return read_or_empty(self.spark, f"{self.folder}/searches", schema)


class InterestTrend(StreamingJob):
    """Track each user's monthly top keyword, its genre and the month-over-month change.

    Rows may arrive in any order. Each batch appends its counts as a delta. Counts never decrease,
    so a user's new top keyword is either the stored one or one from the batch, and only those
    candidates are aggregated and ranked.
    """

    def __init__(self, spark: SparkSession, folder: str, dictionary: DataFrame):
        super().__init__(spark, folder)
        self._dictionary = dictionary
        key_schema = "year_month string, user_id string"
        self._counts = self._table(
            "counts", f"{key_schema}, keyword string, total_search bigint", "year_month"
        )
        self._trend = self._table(
            "trend",
            f"{key_schema}, most_search string, total_search bigint, "
            "category string, previous_category string, trending_type string",
            "year_month",
        )

    def read(self) -> DataFrame:
        return self._trend.read()

    def _transform(self, source: DataFrame) -> DataFrame:
        return drop_anonymous_users(source).select(year_month(), "user_id", "keyword")

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        keys = batch_df.columns
        total_expr = F.sum("total_search").alias("total_search")
        updates = self._hold(
            batch_df.groupBy(keys).agg(F.count("*").alias("total_search"))
        )
        batch_months = set(get_partition_values(updates, "year_month"))
        deltas = self._counts.partitions()
        if any(len(deltas.get(month, ())) >= _MOST_DELTAS for month in batch_months):
            compacted = (
                updates.union(self._counts.read(batch_months))
                .groupBy(keys)
                .agg(total_expr)
            )
            self._counts.commit(batch_id, compacted)
        else:
            self._counts.append(batch_id, updates)
        counts = self._counts.read(batch_months)
        changed_counts = counts.join(
            updates, [counts[k].eqNullSafe(updates[k]) for k in keys], "left_semi"
        )

        # Each month is compared with the previous one, so the following month is rewritten too.
        affected_months = batch_months | {
            shift_month(month, 1) for month in batch_months
        }
        existing = self._trend.read(
            affected_months | {shift_month(month, -1) for month in batch_months}
        )
        existing_top = existing.select(
            "year_month", "user_id", "most_search", "total_search"
        )
        candidates = changed_counts.groupBy(keys).agg(total_expr).union(existing_top)
        top_keywords = most_searched(candidates, ["user_id", "year_month"])
        trend = month_over_month(
            with_genre(top_keywords, self._dictionary, "most_search")
        )
        self._trend.commit(
            batch_id, trend.filter(F.col("year_month").isin(*affected_months))
        )
