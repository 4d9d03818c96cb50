"""Contract viewing profiles: watch time per category, activity, most watched category and taste.

Profiles are built in two steps. First the log is aggregated to *summaries*: mergeable partial
aggregates that hold a group's watch time per category and a bit mask of its active days. Labels
are then derived from each summary row. The log is scanned once and only summaries are shuffled,
so even a skewed contract with a third of all rows shuffles one row per task and month.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchgrain.functions.categories import DEFAULT_RULES, ProfileRules
from watchgrain.functions.changes import transition_label, trending_type
from watchgrain.functions.dates import DayRange, year_month
from watchgrain.functions.day_masks import bit_mask, day_mask
from watchgrain.operators.common.months import lag_month


def with_category(viewing: DataFrame, rules: ProfileRules = DEFAULT_RULES) -> DataFrame:
    return viewing.withColumn("category", rules.category())


def category_totals(
    viewing: DataFrame, rules: ProfileRules = DEFAULT_RULES
) -> DataFrame:
    """Sum the watch time per contract and category."""
    grouped = viewing.groupBy("contract", rules.category())
    return grouped.agg(F.sum("total_duration").alias("total_duration"))


def summarise(
    viewing: DataFrame, *keys: str, rules: ProfileRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate the log to one summary per month, contract and additional ``keys``.

    A category's duration is null, not zero, if it was not watched.
    """
    grouped = with_category(viewing, rules).groupBy(year_month(), "contract", *keys)
    return grouped.agg(day_mask(), *_pivot_durations(rules))


def summary_schema(rules: ProfileRules = DEFAULT_RULES) -> str:
    return f"year_month string, contract string, day_mask bigint, {_duration_fields_ddl(rules)}"


def profile_schema(rules: ProfileRules = DEFAULT_RULES) -> str:
    label_fields = "active string, most_watch string, taste string"
    return f"contract string, active_days int, {_duration_fields_ddl(rules)}, {label_fields}"


def merge_summaries(
    summaries: DataFrame, rules: ProfileRules = DEFAULT_RULES
) -> DataFrame:
    """Merge summaries of disjoint parts of the log into one per month and contract."""
    grouped = summaries.groupBy("year_month", "contract")
    return grouped.agg(F.bit_or("day_mask").alias("day_mask"), *_sum_durations(rules))


def with_month_labels(
    summaries: DataFrame, rules: ProfileRules = DEFAULT_RULES
) -> DataFrame:
    """Add profile labels to each monthly summary, keeping ``day_mask`` so it stays mergeable."""
    with_active_days = summaries.withColumn("active_days", F.bit_count("day_mask"))
    return _with_profile_labels(
        with_active_days, ["year_month", "contract", "day_mask"], rules
    )


def merge_into_contract_profiles(
    summaries: DataFrame, rules: ProfileRules = DEFAULT_RULES
) -> DataFrame:
    """Merge monthly summaries into one profile per contract."""
    active_days = F.sum(F.bit_count("day_mask")).cast("int").alias("active_days")
    totals = summaries.groupBy("contract").agg(active_days, *_sum_durations(rules))
    return _with_profile_labels(totals, ["contract"], rules)


def monthly_profiles(
    viewing: DataFrame, rules: ProfileRules = DEFAULT_RULES
) -> DataFrame:
    """Build one profile per month and contract. Rows with a null contract form one group."""
    return with_month_labels(summarise(viewing, rules=rules), rules).drop("day_mask")


def contract_profiles(
    viewing: DataFrame, rules: ProfileRules = DEFAULT_RULES
) -> DataFrame:
    """Build one profile per contract over all dates in ``viewing``."""
    return merge_into_contract_profiles(summarise(viewing, rules=rules), rules)


def range_profiles(
    viewing: DataFrame,
    day_range: DayRange,
    *keys: str,
    rules: ProfileRules = DEFAULT_RULES,
) -> DataFrame:
    """Build one profile per contract and additional ``keys``, with its row count in ``rows``.

    ``viewing`` must lie within ``day_range``. A known range fits in a fixed number of 64-bit
    masks, so only one shuffle is needed.
    """
    offset = F.datediff("log_date", F.lit(day_range.start))
    masks = (
        F.bit_or(
            F.when(
                offset.between(start, start + 63), bit_mask(offset - start)
            ).otherwise(0)
        )
        for start in range(0, len(day_range), 64)
    )
    active_days = sum(map(F.bit_count, masks)).alias("active_days")
    grouped = with_category(viewing, rules).groupBy("contract", *keys)
    totals = grouped.agg(
        F.count("*").alias("rows"), active_days, *_pivot_durations(rules)
    )
    return _with_profile_labels(totals, ["contract", *keys, "rows"], rules)


def drop_null_contracts(df: DataFrame) -> DataFrame:
    return df.filter(F.col("contract").isNotNull())


def most_watch_shifts(profiles: DataFrame) -> DataFrame:
    """Compare each monthly profile with the same contract's profile for the previous month."""
    previous_active_days = lag_month("active_days", "contract")
    compared = drop_null_contracts(profiles).select(
        "contract",
        "year_month",
        lag_month("most_watch", "contract").alias("most_watch_before"),
        "most_watch",
        (F.col("active_days") - previous_active_days).alias("active_days_change"),
    )
    return compared.filter(F.col("active_days_change").isNotNull()).select(
        "contract",
        "year_month",
        "most_watch_before",
        "most_watch",
        trending_type("most_watch_before", "most_watch").alias("trending_type"),
        transition_label("most_watch_before", "most_watch").alias("previous"),
        "active_days_change",
    )


def viewing_mixes(viewing: DataFrame, rules: ProfileRules = DEFAULT_RULES) -> DataFrame:
    """Compute each contract's ``mix``: a vector of watch time shares across the mapped categories.

    Only positive durations are counted.
    """
    watched = drop_null_contracts(with_category(viewing, rules)).filter(
        (F.col("total_duration") > 0) & (F.col("category") != rules.unmapped.label)
    )
    durations = (
        F.sum(
            F.when(F.col("category") == c.label, F.col("total_duration")).otherwise(0)
        )
        for c in rules.mapped
    )
    shares = F.array(*(duration / F.sum("total_duration") for duration in durations))
    return watched.groupBy("contract").agg(shares.alias("mix"))


def _duration_fields_ddl(rules: ProfileRules) -> str:
    return ", ".join(f"`{column}` bigint" for column in rules.columns)


def _pivot_durations(rules: ProfileRules) -> list[Column]:
    return [
        F.sum(F.when(F.col("category") == c.label, F.col("total_duration"))).alias(
            c.column
        )
        for c in rules.categories
    ]


def _sum_durations(rules: ProfileRules) -> list[Column]:
    return [F.sum(column).alias(column) for column in rules.columns]


def _with_profile_labels(
    totals: DataFrame, keys: list[str], rules: ProfileRules
) -> DataFrame:
    # Rows with a null contract come from many households, so an activity level is not meaningful.
    active = F.when(F.col("contract").isNotNull(), rules.activity(F.col("active_days")))
    return totals.select(
        *keys,
        "active_days",
        *rules.columns,
        active.alias("active"),
        rules.most_watch().alias("most_watch"),
        rules.taste().alias("taste"),
    )
