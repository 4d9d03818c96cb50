"""Counting and ranking searched keywords.

Searches are counted per keyword before ranking, and top keywords are selected with map-side
aggregation, so hot keys such as shared accounts or the anonymous user do not skew a single task.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchgrain.functions.dates import month_of, year_month
from watchgrain.functions.text import match_key
from watchgrain.operators.common.months import lag_month
from watchgrain.operators.common.projection import with_column_no_pushdown
from watchgrain.operators.common.ranking import (
    frequency_sort_key,
    most_frequent,
    top_per_group,
)

_MERGE_BUCKETS = 256


def keyword_counts(searches: DataFrame, period: Column | None = None) -> DataFrame:
    """Compute ``total_search`` per period (default: month), user and keyword, keeping null keys."""
    grouped = searches.groupBy(
        year_month() if period is None else period, "user_id", "keyword"
    )
    return grouped.agg(F.count("*").alias("total_search"))


def most_searched(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's top keyword as ``most_search``, with its ``total_search``.

    Spark uses a sort-based aggregation here, which is fastest with the highest-cardinality key first.
    """
    return counts.groupBy(*keys).agg(
        most_frequent("keyword", "total_search").alias("most_search"),
        F.max("total_search").alias("total_search"),
    )


def top_keywords(searches: DataFrame) -> DataFrame:
    """Return each user's most searched keyword per month.

    Anonymous searches count as one user, and the null keyword is ranked like any other.
    """
    return _format_year_month(top_keywords_per(searches, month_of()))


def top_keywords_per(searches: DataFrame, period: Column) -> DataFrame:
    """Compute :func:`top_keywords` for any period, such as the week or year of a search."""
    counts = keyword_counts(searches, period)
    period_name = counts.columns[0]
    top_per_user = most_searched(counts, ["user_id", period_name])
    return top_per_user.select(period_name, "user_id", "most_search", "total_search")


def ranked_keywords(searches: DataFrame, limit: int = 3) -> DataFrame:
    """Return each user's top keywords per month, with their share of that user's searches."""
    keys = ["user_id", "month"]
    counts = keyword_counts(searches, month_of())
    sort_order = [F.desc("total_search"), F.asc_nulls_first("keyword")]
    ranked = top_per_group(counts, keys, sort_order, limit, "keyword_rank")
    totals = counts.groupBy(*(F.col(key).alias(f"its_{key}") for key in keys)).agg(
        F.sum("total_search").alias("all")
    )
    join_condition = [F.col(key).eqNullSafe(F.col(f"its_{key}")) for key in keys]
    return ranked.join(totals, join_condition).select(
        year_month("month"),
        "user_id",
        "keyword_rank",
        "keyword",
        "total_search",
        (F.col("total_search") / F.col("all")).alias("share"),
    )


def top_normalised_keywords(searches: DataFrame) -> DataFrame:
    """Like :func:`top_keywords`, but spellings with the same match key count together."""
    counts = keyword_counts(drop_null_keywords(searches), month_of())
    keyed_counts = with_column_no_pushdown(counts, "match_key", match_key("keyword"))
    normalised_counts = (
        keyed_counts.filter(F.col("match_key") != "")
        .groupBy("user_id", "month", "match_key")
        .agg(
            most_frequent("keyword", "total_search").alias("most_search"),
            F.count("*").alias("spellings"),
            F.sum("total_search").alias("total_search"),
        )
    )
    record = F.struct("match_key", "total_search", "spellings", "most_search")
    top_per_user = normalised_counts.groupBy("user_id", "month").agg(
        F.min(frequency_sort_key(record, "total_search")).alias("leader")
    )
    return top_per_user.select(year_month("month"), "user_id", "leader.value.*")


def drop_null_keywords(searches: DataFrame) -> DataFrame:
    """Drop searches with a null ``keyword``."""
    return searches.filter(F.col("keyword").isNotNull())


def drop_anonymous_users(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``user_id``."""
    return df.filter(F.col("user_id").isNotNull())


def vocabulary(searches: DataFrame) -> DataFrame:
    """Return each distinct non-null keyword with its number of ``searches``."""
    return (
        drop_null_keywords(searches)
        .groupBy("keyword")
        .agg(F.count("*").alias("searches"))
    )


def rising_keywords(searches: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top keywords by month-over-month user gain, where the previous month has data."""
    user_searches = drop_anonymous_users(drop_null_keywords(searches))
    per_keyword = user_searches.groupBy(month_of(), "keyword")
    user_counts = _format_year_month(
        per_keyword.agg(F.count_distinct("user_id").alias("users"))
    )
    previous = F.coalesce(lag_month("users", "keyword"), F.lit(0))
    gains = user_counts.withColumns(
        {"users_before": previous, "gain": F.col("users") - previous}
    )
    months = user_searches.select(month_of()).distinct()
    comparable_months = months.select(year_month(F.add_months("month", 1)))
    rising = gains.filter(F.col("gain") > 0)
    ranked = top_per_group(
        rising, ["year_month"], [F.desc("gain"), "keyword"], limit, "gain_rank"
    )
    return ranked.join(comparable_months, "year_month", "left_semi").select(
        "year_month", "gain_rank", "keyword", "users", "users_before", "gain"
    )


def frequent_keywords(
    searches: DataFrame, min_share: float = 0.002, error: float = 0.001
) -> DataFrame:
    """Find keywords with at least ``min_share`` of a month's searches, using a bounded sketch.

    Counts are accurate to within ``error`` times the month's searches. No keyword at ``min_share``
    is missed, and none below ``min_share - error`` is reported. One sketch per task and month is
    shuffled, and they are merged in two stages so that no task receives all of a month's sketches.
    """
    if not 0 < error < min_share <= 1:
        raise ValueError("0 < error < min_share <= 1 must hold")
    # A frequent-items sketch with m counters is off by at most 3.5 / m of the rows. It uses half
    # of the error budget; the other half lowers the reporting threshold below min_share.
    num_counters = math.ceil(3.5 / (error / 2))
    max_items = min(math.ceil(1 / (min_share - error)), num_counters)
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("keyword"), F.lit(num_counters)
    )
    bucket_sketches = (
        drop_null_keywords(searches)
        .withColumn("lane", F.spark_partition_id() % _MERGE_BUCKETS)
        .groupBy(month_of(), "lane")
        .agg(sketch.alias("sketch"), F.count("*").alias("searches"))
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(num_counters)
    )
    monthly_top_k = bucket_sketches.groupBy(year_month("month")).agg(
        F.call_function("approx_top_k_estimate", merged_sketch, F.lit(max_items)).alias(
            "leaders"
        ),
        F.sum("searches").alias("month_searches"),
    )
    counts = monthly_top_k.select("*", F.inline("leaders").alias("keyword", "searches"))
    is_frequent = F.col("searches") >= F.col("month_searches") * (min_share - error / 2)
    return counts.filter(is_frequent).select(
        "year_month", "keyword", "searches", "month_searches"
    )


def _format_year_month(df: DataFrame) -> DataFrame:
    return df.select(year_month("month"), "*").drop("month")
