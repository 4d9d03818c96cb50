"""Backfills that load a full table through an incremental job in several batches.

Each writes its target table under ``output`` (default: a new scratch directory) and returns it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchgrain.functions.dates import DayRange, parse_day, year_month
from watchgrain.jobs import incremental
from watchgrain.plans.sql_parts import (
    LATEST_ANSWERS,
    MONTHLY_PROFILES,
    PROFILES,
    TOP_KEYWORDS,
    VIEWING,
)
from watchgrain.sources.partitions import get_partition_values
from watchgrain.sources.scratch import generate_scratch_path
from watchgrain.sources.tables import Tables

# Inclusive start and end dates (yyyyMMdd) of each load. None means unbounded.
Loads = Sequence[tuple[str | None, str | None]]


def content_profile_incremental(
    spark: SparkSession,
    folder: str,
    loads: Loads = ((None, "20220515"), ("20220510", "20220615"), ("20220616", None)),
    output: str | None = None,
) -> DataFrame:
    """Build contract profiles incrementally. Days in overlapping loads are counted once."""
    table = incremental.ProfileTable(
        spark, output or generate_scratch_path(spark, "profiles")
    )
    for first, last in loads:
        table.load(
            f"{first}-{last}",
            _filter_date_range(Tables(spark, folder).viewing, first, last),
        )
    return table.read()


CONTENT_PROFILE_INCREMENTAL_SQL = f"WITH {PROFILES} SELECT * FROM profiles"


def content_record_upsert(
    spark: SparkSession,
    folder: str,
    loads: Loads = ((None, "20220430"), ("20220501", "20220531"), ("20220601", None)),
    output: str | None = None,
) -> DataFrame:
    """Upsert viewing records in batches, keeping the latest version of each record."""
    table = incremental.RecordTable(
        spark, output or generate_scratch_path(spark, "records")
    )
    for first, last in loads:
        table.load(
            f"{first}-{last}",
            _filter_date_range(Tables(spark, folder).viewing, first, last),
        )
    return table.read()


CONTENT_RECORD_UPSERT_SQL = f"""WITH {VIEWING}
SELECT record_id, log_date, contract, app_name, total_duration, device,
    min(log_date) OVER versions AS first_day, count(*) OVER versions AS deliveries
FROM viewing WINDOW versions AS (PARTITION BY record_id)
QUALIFY row_number() OVER (
    versions ORDER BY log_date DESC, total_duration DESC NULLS LAST, contract DESC NULLS LAST,
        app_name DESC NULLS LAST, device DESC NULLS LAST) = 1
"""


def profile_history_merge(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build a monthly SCD Type 2 history of each contract's activity and most watched category."""
    viewing = Tables(spark, folder).viewing
    history = incremental.ProfileHistory(
        spark, output or generate_scratch_path(spark, "history")
    )
    for month in get_partition_values(viewing.select(year_month()), "year_month"):
        history.merge_month(month, viewing)
    return history.read()


PROFILE_HISTORY_MERGE_SQL = f"""WITH {MONTHLY_PROFILES}, numbered AS (
    SELECT *, year_month[:4]::INTEGER * 12 + year_month[5:]::INTEGER
        - row_number() OVER (PARTITION BY contract, active, most_watch ORDER BY year_month) AS run
    FROM profiles WHERE contract IS NOT NULL
)
SELECT contract, min(year_month) AS from_month, max(year_month) AS to_month,
    count(*)::INTEGER AS months, active, most_watch,
    max(year_month) = (SELECT max(year_month) FROM viewing) AS is_current
FROM numbered GROUP BY contract, active, most_watch, run
"""


def genre_cache_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the classifier's latest answer per keyword from monthly batches of recorded calls."""
    calls = Tables(spark, folder).classifier_calls.select(
        "*", year_month("requested_at")
    )
    cache = incremental.GenreCache(
        spark, output or generate_scratch_path(spark, "genre-cache")
    )
    for month in get_partition_values(calls, "year_month"):
        cache.load(month, calls.filter(F.col("year_month") == month))
    return cache.read()


GENRE_CACHE_UPSERT_SQL = f"WITH {LATEST_ANSWERS} SELECT * FROM latest_answers"


def top_keyword_month_refresh(
    spark: SparkSession,
    folder: str,
    start_day: str = "20220716",
    end_day: str = "20220731",
    output: str | None = None,
) -> DataFrame:
    """Load top keywords without the given late-arriving days, then refresh the affected months."""
    searches = Tables(spark, folder).searches
    late_range = DayRange.parse(start_day, end_day)
    table = incremental.TopKeywordTable(
        spark, output or generate_scratch_path(spark, "top-keywords")
    )
    table.refresh(1, searches.filter(~late_range.contains("log_date")))
    table.refresh(2, searches, months={f"{day:%Y%m}" for day in late_range.days()})
    return table.read()


TOP_KEYWORD_MONTH_REFRESH_SQL = f"""WITH {TOP_KEYWORDS}
SELECT *, CASE WHEN year_month = '202207' THEN 2 ELSE 1 END AS run_no FROM top_keywords
"""


def _filter_date_range(df: DataFrame, first: str | None, last: str | None) -> DataFrame:
    if first is not None:
        df = df.filter(F.col("log_date") >= parse_day(first))
    if last is not None:
        df = df.filter(F.col("log_date") <= parse_day(last))
    return df
