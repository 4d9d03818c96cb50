"""Daily viewing activity metrics: streaks, rolling activity, reach and retention.

Each operator first packs a contract's active days into bit masks in a map-side aggregate, so
shuffle and window sizes are bounded by the date range rather than by the size of the log.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchgrain.functions.categories import (
    DEFAULT_RULES,
    HIGH_ACTIVITY_DAYS,
    ProfileRules,
)
from watchgrain.functions.dates import month_start, week_start, year_month
from watchgrain.functions.day_masks import (
    BLOCK_DAYS,
    bit_mask,
    block_start,
    day_mask,
    days_in_mask,
    offset_in_block,
    count_trailing_days,
)
from watchgrain.operators.viewing.profile import drop_null_contracts, with_category


def monthly_day_masks(viewing: DataFrame) -> DataFrame:
    """Return the ``day_mask`` for each month and non-null contract."""
    return (
        drop_null_contracts(viewing).groupBy(year_month(), "contract").agg(day_mask())
    )


def viewing_histories(viewing: DataFrame, *keys: str) -> DataFrame:
    """Return the non-empty ``history`` bit masks per non-null contract, ``keys`` and ``block``."""
    blocks = (
        drop_null_contracts(viewing)
        .groupBy("contract", *keys, block_start("log_date"))
        .agg(F.bit_or(bit_mask(offset_in_block("log_date"))).alias("days"))
    )
    as_current = F.struct("block", F.shiftleft("days", BLOCK_DAYS).alias("days"))
    as_previous = F.struct(F.date_add("block", BLOCK_DAYS).alias("block"), "days")
    partial_masks = blocks.select(
        "contract", *keys, F.inline(F.array(as_current, as_previous))
    )
    return partial_masks.groupBy("contract", *keys, "block").agg(
        F.bit_or("days").alias("history")
    )


def high_activity_dates(
    masks: DataFrame, high_days: int = HIGH_ACTIVITY_DAYS
) -> DataFrame:
    """Return the date on which each monthly mask reached ``high_days`` active days, if it did."""
    reached_on = F.date_add(month_start(), F.element_at(days_in_mask(), high_days))
    high_activity = masks.filter(F.bit_count("day_mask") >= high_days)
    return high_activity.select(
        "year_month", "contract", reached_on.alias("reached_on")
    )


def activity_streaks(viewing: DataFrame) -> DataFrame:
    """Compute each contract's longest viewing streak, longest gap and days since it last watched.

    Ties go to the earliest streak, and idle days are counted up to the last day of the log. Each
    contract's masks are concatenated into a ``calendar`` bit string with one character per day,
    where streaks are runs of ones and gaps are runs of zeros.
    """
    month = F.struct(
        month_start().alias("start"), F.reverse(F.bin("day_mask")).alias("days")
    )
    masks = monthly_day_masks(viewing).groupBy("contract")
    contracts = masks.agg(F.sort_array(F.collect_list(month)).alias("months"))

    first_day = F.col("months")[0]["start"]
    calendar = F.aggregate(
        "months",
        F.lit(""),
        lambda acc, month: F.concat(
            F.rpad(acc, F.datediff(month["start"], first_day), "0"), month["days"]
        ),
    )
    # For runs of the same character, the lexicographic maximum is the longest run.
    longest_streak = F.array_max(F.split("calendar", "0+"))
    longest_gap = F.array_max(F.split(F.btrim("calendar", F.lit("0")), "1+"))
    last_active_day = F.date_add(first_day, F.length("calendar") - 1)
    max_log_date = viewing.agg(F.max("log_date")).scalar()
    return contracts.withColumn("calendar", calendar).select(
        "contract",
        F.length(F.replace("calendar", F.lit("0"))).alias("active_days"),
        F.length(longest_streak).alias("longest_streak"),
        F.date_add(first_day, F.instr("calendar", longest_streak) - 1).alias(
            "streak_start"
        ),
        F.length(longest_gap).alias("longest_gap"),
        F.datediff(max_log_date, last_active_day).alias("days_idle"),
    )


def rolling_activity(
    viewing: DataFrame, window_days: int = 30, high_days: int = HIGH_ACTIVITY_DAYS
) -> DataFrame:
    """Apply the activity rule to a trailing window on every calendar day of the log."""
    current_days = F.col("days_now")
    previous_days = F.col("days_before")
    conditions = {
        "high_contracts": current_days >= high_days,
        "low_contracts": current_days.between(1, high_days - 1),
        "entered_high": (current_days >= high_days) & (previous_days < high_days),
        "left_high": (current_days < high_days) & (previous_days >= high_days),
    }
    counts = (
        _count_trailing_active_days(viewing, [], window_days)
        .groupBy("as_of")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    date_range = viewing.agg(
        F.sequence(F.min("log_date"), F.max("log_date")).alias("days")
    )
    date_spine = date_range.select(F.explode("days").alias("as_of"))
    return date_spine.join(counts, "as_of", "left").fillna(0, list(conditions))


def daily_audience(
    viewing: DataFrame, reach_days: int = 7, rules: ProfileRules = DEFAULT_RULES
) -> DataFrame:
    """Compute active contracts, watch time and exact trailing reach per day and category."""
    categorised = with_category(viewing, rules)
    reach_col = f"contracts_{reach_days}d"
    audiences = (
        _count_trailing_active_days(categorised, ["category"], reach_days)
        .filter(F.col("days_now") > 0)
        .groupBy(F.col("as_of").alias("log_date"), "category")
        .agg(F.count_if("watched").alias("contracts"), F.count("*").alias(reach_col))
    )
    durations = categorised.groupBy("log_date", "category").agg(
        F.sum("total_duration").alias("total_duration")
    )
    daily = durations.join(audiences, ["log_date", "category"], "left").fillna(
        0, ["contracts", reach_col]
    )
    return daily.select(
        "log_date", "category", "contracts", "total_duration", reach_col
    )


def cohort_retention(viewing: DataFrame) -> DataFrame:
    """Compute weekly retention for each cohort of contracts first seen in the same week."""
    weeks = (
        drop_null_contracts(viewing)
        .select("contract", week_start().alias("week"))
        .distinct()
    )
    cohorts = weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("contract"))
    )
    offset = (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    counts = cohorts.groupBy("cohort_week", offset).agg(F.count("*").alias("contracts"))
    # The whole cohort is active in its first week, so the maximum count is the cohort size.
    size = F.max("contracts").over(Window.partitionBy("cohort_week"))
    return counts.withColumns(
        {"cohort_size": size, "retention": F.col("contracts") / size}
    )


def _count_trailing_active_days(
    viewing: DataFrame, keys: list[str], window_days: int
) -> DataFrame:
    """Count active days in the trailing window per non-null contract, ``keys`` and ``as_of`` date.

    ``days_now`` covers the window ending on ``as_of``, ``days_before`` covers the window ending a
    day earlier, and ``watched`` flags whether ``as_of`` itself is an active day. No sort is needed,
    and dates far from any activity produce no row.
    """
    offset = F.col("place")
    offsets = F.explode(F.sequence(F.lit(0), F.lit(BLOCK_DAYS - 1)))
    return (
        viewing_histories(viewing, *keys)
        .withColumn("place", offsets)
        .select(
            *keys,
            F.date_add("block", offset).alias("as_of"),
            count_trailing_days(offset, window_days).alias("days_now"),
            count_trailing_days(offset - 1, window_days).alias("days_before"),
            (count_trailing_days(offset, 1) == 1).alias("watched"),
        )
    )
