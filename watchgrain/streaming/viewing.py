"""Streaming jobs over the viewing log. Files may arrive in any order, with unbounded lateness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchgrain.functions.categories import (
    DEFAULT_RULES,
    HIGH_ACTIVITY_DAYS,
    ProfileRules,
)
from watchgrain.operators.viewing import habits, profile
from watchgrain.operators.viewing.raw_lines import get_valid_viewing
from watchgrain.sources.partitions import get_partition_values
from watchgrain.streaming.job import StreamingJob


class MonthlyProfiles(StreamingJob):
    """Build monthly contract profiles from a stream of raw lines, skipping invalid lines."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: ProfileRules = DEFAULT_RULES
    ):
        super().__init__(spark, folder)
        self._rules = rules
        schema = f"year_month string, {profile.profile_schema(rules)}, day_mask bigint"
        self._profiles = self._table("profiles", schema, "year_month")

    def read(self) -> DataFrame:
        return self._profiles.read().drop("day_mask")

    def _transform(self, source: DataFrame) -> DataFrame:
        return get_valid_viewing(source)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Stored profiles retain their day bitmask, so they can be merged as partial aggregates.
        updates = self._hold(profile.summarise(batch_df, rules=self._rules))
        existing = self._profiles.read(get_partition_values(updates, "year_month"))
        summaries = updates.union(existing.select(*updates.columns))
        merged = profile.merge_summaries(summaries, self._rules)
        self._profiles.commit(batch_id, profile.with_month_labels(merged, self._rules))


class HighActivityAlerts(StreamingJob):
    """Emit one alert per month and contract, in the batch where the contract reaches High activity.

    Late-arriving data can move an alert's ``reached_on`` earlier, but never creates a duplicate.
    """

    def __init__(
        self, spark: SparkSession, folder: str, high_days: int = HIGH_ACTIVITY_DAYS
    ):
        super().__init__(spark, folder)
        self._high_days = high_days
        key_schema = "year_month string, contract string"
        self._masks = self._table(
            "days", f"{key_schema}, day_mask bigint", "year_month"
        )
        self._alerts = self._table(
            "alerts", f"{key_schema}, reached_on date", "year_month"
        )

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _transform(self, source: DataFrame) -> DataFrame:
        return source.select("log_date", "contract")

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        updates = self._hold(habits.monthly_day_masks(batch_df))
        months = get_partition_values(updates, "year_month")
        grouped = updates.unionByName(self._masks.read(months)).groupBy(
            "year_month", "contract"
        )
        self._masks.commit(
            batch_id, grouped.agg(F.bit_or("day_mask").alias("day_mask"))
        )
        alerts = habits.high_activity_dates(self._masks.read(months), self._high_days)
        self._alerts.commit(batch_id, alerts)
