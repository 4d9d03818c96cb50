"""Viewing metrics for the dashboard. ``profiles`` arguments are monthly profiles."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchgrain.functions.categories import DEFAULT_RULES, ProfileRules
from watchgrain.functions.dates import year_month
from watchgrain.operators.common import measures
from watchgrain.operators.common.ranking import with_running_totals
from watchgrain.operators.common.skew import SALT_COLUMN, with_salt
from watchgrain.operators.viewing.profile import drop_null_contracts, with_category
from watchgrain.sources.scratch import materialize

ALL = "ALL"


def count_contracts(viewing: DataFrame) -> DataFrame:
    """Return a single row with the number of distinct contracts."""
    return viewing.agg(F.count_distinct("contract").alias("contracts"))


def activity_shares(profiles: DataFrame) -> DataFrame:
    """Compute the monthly count and share of contracts by activity level (High or Low)."""
    groups = drop_null_contracts(profiles).groupBy("year_month", "active")
    return groups.agg(F.count("*").alias("contracts")).withColumns(
        {
            "total_contracts": measures.total("contracts", "year_month"),
            "share": measures.share("contracts", "year_month"),
        }
    )


def category_consumption(
    viewing: DataFrame, rules: ProfileRules = DEFAULT_RULES
) -> DataFrame:
    """Rank the mapped categories by watch time within each month."""
    totals = (
        _mapped_category_durations(viewing, rules)
        .groupBy(year_month(), "category")
        .agg(
            F.sum("total_duration").alias("total_duration"),
            F.count_distinct("contract").alias("contracts"),
        )
    )
    return totals.withColumns(
        {
            "share": measures.share("total_duration", "year_month"),
            "category_rank": measures.rank_by("total_duration", "year_month"),
        }
    )


def top_category(viewing: DataFrame, rules: ProfileRules = DEFAULT_RULES) -> DataFrame:
    """Return the mapped category with the most watch time across the whole log."""
    groups = _mapped_category_durations(viewing, rules).groupBy("category")
    totals = groups.agg(F.sum("total_duration").alias("total_duration"))
    return totals.orderBy(F.desc("total_duration"), "category").limit(1)


def profile_cube(profiles: DataFrame, rules: ProfileRules = DEFAULT_RULES) -> DataFrame:
    """Build a cube of monthly metrics over activity level, most watched category and taste.

    A rolled-up dimension is labelled ``ALL`` so that a null most_watch remains a distinct value.
    Subtotals are computed from pre-aggregated rows to avoid expanding the profiles eightfold.
    """
    dimensions = ["active", "most_watch", "taste"]
    pre_aggregated = (
        drop_null_contracts(profiles)
        .groupBy("year_month", *dimensions)
        .agg(
            F.count("*").alias("contracts"),
            F.sum("active_days").alias("days"),
            F.array_compact(
                F.array(*(F.sum(column) for column in rules.columns))
            ).alias("times"),
        )
    )
    duration_sum = F.aggregate("times", F.lit(0).cast("long"), lambda acc, x: acc + x)
    duration = F.when(F.size("times") > 0, duration_sum)
    subsets = (
        subset
        for n in range(len(dimensions) + 1)
        for subset in combinations(dimensions, n)
    )
    cube = pre_aggregated.groupingSets(
        [["year_month", *subset] for subset in subsets], "year_month", *dimensions
    ).agg(
        *(F.grouping(dimension).alias(f"all_{dimension}") for dimension in dimensions),
        F.sum("contracts").alias("contracts"),
        F.sum(duration).alias("total_duration"),
        (F.sum("days") / F.sum("contracts")).alias("mean_active_days"),
    )
    dimension_columns = (
        F.when(F.col(f"all_{dimension}") == 1, ALL)
        .otherwise(F.col(dimension))
        .alias(dimension)
        for dimension in dimensions
    )
    return cube.select(
        "year_month",
        *dimension_columns,
        "contracts",
        "total_duration",
        "mean_active_days",
    )


def rank_viewers(viewing: DataFrame) -> DataFrame:
    """Rank each month's contracts by positive watch time, with decile and cumulative share.

    Ranks are computed on a range-partitioned histogram of the totals. Tied contracts are salted
    so that a very common total does not skew the final join.
    """
    watched = drop_null_contracts(viewing).filter(F.col("total_duration") > 0)
    totals = watched.groupBy(year_month(), "contract").agg(
        F.sum("total_duration").alias("total_duration")
    )
    totals = with_salt(materialize(totals, "viewer-totals"), "contract")

    join_keys = ["year_month", "total_duration", SALT_COLUMN]
    histogram = totals.groupBy(*join_keys).agg(
        F.count("*").alias("viewers"), F.sum("total_duration").alias("time")
    )
    tie_count = measures.total("viewers", "year_month", "total_duration")
    running_totals = with_running_totals(
        histogram.withColumn("tied", tie_count),
        ["year_month"],
        [F.desc("total_duration")],
        viewers_so_far=(F.sum, "viewers"),
        time_so_far=(F.sum, "time"),
    )
    monthly_totals = totals.groupBy("year_month").agg(
        F.count("*").alias("month_viewers"), F.sum("total_duration").alias("month_time")
    )
    # Safe to broadcast at any data volume: there is only one row per calendar month.
    joined = totals.join(running_totals, join_keys).join(
        F.broadcast(monthly_totals), "year_month"
    )

    preceding_count = F.col("viewers_so_far") - F.col("tied")
    return joined.select(
        "year_month",
        "contract",
        "total_duration",
        (preceding_count + 1).alias("viewer_rank"),
        (F.floor(preceding_count * 10 / F.col("month_viewers")) + 1)
        .cast("int")
        .alias("decile"),
        (F.col("time_so_far") / F.col("month_time")).alias("cumulative_share"),
    )


def _mapped_category_durations(viewing: DataFrame, rules: ProfileRules) -> DataFrame:
    with_duration = with_category(viewing, rules).filter(
        F.col("total_duration").isNotNull()
    )
    return with_duration.filter(F.col("category") != rules.unmapped.label)
