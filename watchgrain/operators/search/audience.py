"""Monthly search log metrics: volume, data quality and user churn."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchgrain.functions.dates import month_of, month_start, year_month
from watchgrain.functions.day_masks import day_mask
from watchgrain.operators.common import measures


def days_late() -> Column:
    """Return the days from event time to log date, negative if the event clock is ahead."""
    return F.datediff("log_date", F.to_date("searched_at")).alias("days_late")


def summarise_months(searches: DataFrame) -> DataFrame:
    """Summarise date coverage, volume, distinct counts and data quality issues per month.

    Each distinct count is a separate single-column scan. In one aggregation, Spark would expand
    every row once per distinct count and shuffle all the other counters along with each value.
    """
    days_present = F.bit_count(day_mask())
    monthly_stats = searches.groupBy(year_month()).agg(
        days_present.alias("days_present"),
        F.count("*").alias("searches"),
        F.count_if(F.col("user_id").isNull()).alias("null_users"),
        F.count_if(F.col("keyword").isNull()).alias("null_keywords"),
        F.count_if(days_late() > 0).alias("late_rows"),
        F.count_if(days_late().isNull() | (days_late() < 0)).alias("bad_clock_rows"),
    )
    distinct_counts = {
        "distinct_events": "event_id",
        "users": "user_id",
        "keywords": "keyword",
    }
    for name, column in distinct_counts.items():
        counts = searches.groupBy(year_month()).agg(
            F.count_distinct(column).alias(name)
        )
        monthly_stats = monthly_stats.join(counts, "year_month")
    return monthly_stats.select(
        "year_month",
        "days_present",
        (F.dayofmonth(F.last_day(month_start())) - F.col("days_present")).alias(
            "days_missing"
        ),
        "searches",
        *distinct_counts,
        "null_users",
        "null_keywords",
        "late_rows",
        "bad_clock_rows",
    )


def count_arrival_delays(searches: DataFrame) -> DataFrame:
    """Count searches by month and ``days_late``, which is null for missing or future event times.

    ``share_in_time`` is the fraction of the month's searches that a stream retains if it allows
    that many days of lateness.
    """
    delay = F.when(days_late() >= 0, days_late()).alias("days_late")
    counts = searches.groupBy(year_month(), delay).agg(F.count("*").alias("searches"))
    delay_window = Window.partitionBy("year_month").orderBy(
        F.asc_nulls_last("days_late")
    )
    share = F.sum("searches").over(delay_window) / measures.total(
        "searches", "year_month"
    )
    return counts.withColumn(
        "share_in_time", F.when(F.col("days_late").isNotNull(), share)
    )


def compute_user_churn(searches: DataFrame) -> DataFrame:
    """Count new, retained, returning and churned users month over month."""
    # Copy each user-month into the next month to flag users who were active the month before.
    user_months = searches.select("user_id", month_of()).distinct()
    current_month = F.struct("month", F.lit(True).alias("is_own"))
    next_month = F.struct(
        F.add_months("month", 1).alias("month"), F.lit(False).alias("is_own")
    )
    first_month = F.min("month").over(Window.partitionBy("user_id"))
    activity = (
        user_months.withColumn("first_month", first_month)
        .select("user_id", "first_month", F.inline(F.array(current_month, next_month)))
        .groupBy("user_id", "first_month", "month")
        .agg(
            F.bool_or("is_own").alias("now"),
            F.bool_or(~F.col("is_own")).alias("before"),
        )
    )
    is_active = F.col("now")
    was_active = F.col("before")
    is_new = F.col("month") == F.col("first_month")
    segments = {
        "users": is_active,
        "new_users": is_new,
        "retained": is_active & was_active,
        "returned": is_active & ~was_active & ~is_new,
        "lost": ~is_active,
    }
    has_user_id = F.col("user_id").isNotNull()
    monthly_counts = activity.groupBy(year_month("month")).agg(
        F.bool_or(is_active).alias("in_log"),
        *(
            F.count_if(has_user_id & condition).alias(name)
            for name, condition in segments.items()
        ),
    )
    return monthly_counts.filter("in_log").drop("in_log")


def deduplicate_searches(searches: DataFrame) -> DataFrame:
    """Keep the earliest row per ``event_id`` by log date, breaking ties on the other columns."""
    record = F.struct("log_date", "searched_at", "user_id", "keyword", "platform")
    earliest = searches.groupBy("event_id").agg(F.min(record).alias("first"))
    return earliest.select("event_id", "first.*")
