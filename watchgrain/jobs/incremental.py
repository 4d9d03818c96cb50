"""Tables updated by incremental loads, without rereading earlier raw logs.

Loads are idempotent and identified by a caller-supplied ID. Rerunning an interrupted load with the
same ID completes it, and rerunning a completed load is a no-op.
"""

from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchgrain.functions.categories import DEFAULT_RULES, ProfileRules
from watchgrain.functions.dates import DayRange, in_months
from watchgrain.operators.common.id_ranges import near_ids
from watchgrain.operators.search import replies
from watchgrain.operators.search.keywords import top_keywords
from watchgrain.operators.viewing import history, profile, quality
from watchgrain.sources.merged_table import MergedTable
from watchgrain.sources.parquet_tables import read_or_empty
from watchgrain.sources.partitions import get_partition_values, replace_partitions


class ProfileTable:
    """Contract profiles over all days loaded so far.

    Summaries are stored at daily grain so individual days can be replaced, and at monthly grain so
    a load only reads the daily partitions of the months it affects.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: ProfileRules = DEFAULT_RULES
    ):
        schema = profile.summary_schema(rules)
        self._rules = rules
        self._days = MergedTable(
            spark, f"{folder}/days", f"{schema}, log_date date", "log_date"
        )
        self._months = MergedTable(spark, f"{folder}/months", schema, "year_month")
        self._profiles = MergedTable(
            spark, f"{folder}/profiles", profile.profile_schema(rules)
        )

    def load(self, load_id: str, viewing: DataFrame, days: Iterable[date] = ()) -> None:
        """Overwrite the days present in ``viewing``, plus ``days`` even if they have no rows."""
        daily = profile.summarise(viewing, "log_date", rules=self._rules)
        replaced_days = self._days.commit(
            load_id, daily.hint("rebalance", "log_date"), cleared=days
        )

        months = {f"{date.fromisoformat(day):%Y%m}" for day in replaced_days}
        stored_daily = self._days.read(
            day for m in months for day in DayRange.of_month(m).days()
        )
        monthly = profile.merge_summaries(stored_daily, self._rules)
        self._months.commit(load_id, monthly, cleared=months)
        self._profiles.commit(
            load_id,
            profile.merge_into_contract_profiles(self._months.read(), self._rules),
        )

    def read(self) -> DataFrame:
        return self._profiles.read()


class RecordTable:
    """A merge-on-read table with the latest version of each viewing record.

    A load appends its rows to ``deliveries``, partitioned by day, and any duplicate IDs to the
    small ``repeats`` table. It scans only stored IDs near the incoming ones and rewrites nothing.
    The few duplicate records are merged at read time until :meth:`settle` compacts them.
    """

    _SCHEMA = (
        "record_id bigint, log_date date, contract string, app_name string, total_duration bigint, "
        "device string, first_day date, deliveries bigint"
    )

    def __init__(self, spark: SparkSession, folder: str):
        self._deliveries = MergedTable(
            spark, f"{folder}/deliveries", self._SCHEMA, "log_date"
        )
        self._repeats = MergedTable(spark, f"{folder}/repeats", "record_id bigint")

    def load(self, load_id: str, viewing: DataFrame) -> None:
        """Upsert the records in ``viewing``.

        ``viewing`` is read once. Duplicate detection uses the IDs in the newly written files.
        """
        if load_id in self._deliveries.loads():
            return
        deliveries = quality.with_delivery_metadata(viewing).hint(
            "rebalance", "log_date"
        )
        with self._deliveries.appending(load_id, deliveries) as incoming:
            existing = self._deliveries.read()
            if self._deliveries.partitions():
                existing = existing.filter(near_ids(incoming, "record_id"))
            # Commit the duplicate IDs before the rows, since flagging an ID early is harmless.
            self._repeats.append(
                load_id, quality.find_duplicate_ids(existing, incoming)
            )

    def settle(self) -> None:
        """Deduplicate partitions containing records with multiple versions and clear ``repeats``."""
        duplicate_ids = self._repeats.read()
        versions = self._deliveries.read().join(duplicate_ids, "record_id", "left_semi")
        if days := get_partition_values(versions, "log_date"):
            merged = quality.merge_duplicates(
                self._deliveries.read(days), duplicate_ids
            )
            self._deliveries.commit(
                None, merged.hint("rebalance", "log_date"), cleared=days
            )
            self._repeats.commit(None, duplicate_ids.limit(0))

    def read(self) -> DataFrame:
        return quality.merge_duplicates(self._deliveries.read(), self._repeats.read())


class ProfileHistory:
    """SCD Type 2 history of each contract's activity level and most watched category.

    A merge reads and rewrites only the current versions. The versions it closes are written to a
    separate partition and never modified again.
    """

    _CURRENT = "current"

    def __init__(
        self, spark: SparkSession, folder: str, rules: ProfileRules = DEFAULT_RULES
    ):
        self._rules = rules
        self._table = MergedTable(
            spark, folder, f"{history.RUN_SCHEMA}, state string", "state"
        )

    def merge_month(self, month: str, viewing: DataFrame) -> None:
        """Merge one ``yyyyMM`` month of ``viewing``. Months must be complete and in date order."""
        loaded_months = self._table.loads()
        if loaded_months and month < loaded_months[-1] and month not in loaded_months:
            raise ValueError(f"{month} cannot be merged after {loaded_months[-1]}")
        month_viewing = viewing.filter(in_months("log_date", [month]))
        profiles = profile.monthly_profiles(month_viewing, self._rules)
        versions = history.merge_profile_history(
            self._table.read([self._CURRENT]), profiles, month
        )
        state = F.when(F.col("is_current"), self._CURRENT).otherwise(f"closed-{month}")
        self._table.commit(
            month, versions.withColumn("state", state), cleared=[self._CURRENT]
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("state")


class GenreCache:
    """Cache of the latest answer per keyword. Failed or incomplete calls never remove entries."""

    def __init__(self, spark: SparkSession, folder: str):
        self._tallies = MergedTable(
            spark, f"{folder}/tallies", replies.ANSWER_COUNT_SCHEMA
        )
        self._answers = MergedTable(spark, f"{folder}/answers", replies.ANSWER_SCHEMA)

    def load(self, load_id: str, calls: DataFrame) -> None:
        """Upsert the answers in ``calls`` by keyword."""
        answer_counts = self._tallies.read().unionByName(replies.count_answers(calls))
        self._tallies.commit(load_id, replies.merge_answer_counts(answer_counts))
        self._answers.commit(load_id, replies.get_latest_answers(self._tallies.read()))

    def read(self) -> DataFrame:
        return self._answers.read()


class TopKeywordTable:
    """A plain Parquet table of top keywords, partitioned and refreshed by ``year_month``."""

    _SCHEMA = "year_month string, user_id string, most_search string, total_search bigint, run_no int"

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def refresh(
        self, run_no: int, searches: DataFrame, months: Collection[str] | None = None
    ) -> None:
        """Overwrite only the partitions for ``months`` (default: the months in ``searches``)."""
        filtered = (
            searches
            if months is None
            else searches.filter(in_months("log_date", months))
        )
        keywords = top_keywords(filtered).withColumn("run_no", F.lit(run_no))
        replace_partitions(
            keywords, self._folder, ["year_month"], covered=zip(months or ())
        )

    def read(self) -> DataFrame:
        return read_or_empty(self._spark, self._folder, self._SCHEMA)
