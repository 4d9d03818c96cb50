"""Customer analytics that join viewing (by contract) and searches (by user) through account links."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchgrain.functions.changes import known_trending_type
from watchgrain.functions.dates import timestamp_ntz_to_micros, in_months, year_month
from watchgrain.functions.day_masks import (
    block_start,
    offset_in_block,
    count_trailing_days,
)
from watchgrain.operators.common import measures
from watchgrain.operators.common.components import with_component
from watchgrain.operators.common.skew import with_group_totals
from watchgrain.operators.common.timeline import as_of_join
from watchgrain.operators.search.genres import with_genre
from watchgrain.operators.search.keywords import (
    keyword_counts,
    most_searched,
    drop_anonymous_users,
)
from watchgrain.operators.search.trends import month_suffixes
from watchgrain.operators.viewing.habits import viewing_histories
from watchgrain.operators.viewing.profile import drop_null_contracts
from watchgrain.sources.scratch import materialize


def get_current_contracts(links: DataFrame) -> DataFrame:
    """Return each user's latest contract. Undated links count as oldest; ties go to the lowest contract id."""
    newest_first = F.struct(
        F.col("linked_at").isNull(),
        -timestamp_ntz_to_micros("linked_at"),
        F.col("contract").alias("contract"),
    )
    valid_links = drop_null_contracts(drop_anonymous_users(links))
    return valid_links.groupBy("user_id").agg(
        F.min(newest_first)["contract"].alias("contract")
    )


def build_unified_profiles(
    profiles: DataFrame,
    searches: DataFrame,
    links: DataFrame,
    dictionary: DataFrame,
    months: Sequence[str],
) -> DataFrame:
    """Build one row per contract that has a viewing profile or a current user.

    Each row has the viewing labels, the top keyword and genre across the contract's users in each
    of two ``months``, and whether that genre changed. ``profiles`` must have one row per contract.
    """
    user_contracts = materialize(get_current_contracts(links), "members")
    user_searches = keyword_counts(
        drop_anonymous_users(searches).filter(in_months("log_date", months))
    )
    contract_searches = user_searches.join(user_contracts, "user_id").groupBy(
        "contract", "year_month", "keyword"
    )
    contract_searches = contract_searches.agg(
        F.sum("total_search").alias("total_search")
    )
    top_keywords = most_searched(contract_searches, ["contract", "year_month"])

    before, after = suffixes = month_suffixes(months)
    interests = (
        with_genre(top_keywords, dictionary, "most_search")
        .groupBy("contract")
        .agg(
            *(
                F.max(F.when(F.col("year_month") == month, F.col(column))).alias(
                    f"{name}_{suffix}"
                )
                for month, suffix in zip(months, suffixes)
                for column, name in (
                    ("most_search", "most_searched"),
                    ("genre", "category"),
                )
            )
        )
    )
    user_counts = user_contracts.groupBy("contract").agg(F.count("*").alias("users"))
    return (
        drop_null_contracts(profiles)
        .select("contract", "active", "most_watch", "taste")
        .join(user_counts.join(interests, "contract", "left"), "contract", "full")
        .fillna(0, ["users"])
        .withColumn(
            "trending_type",
            known_trending_type(f"category_{before}", f"category_{after}"),
        )
    )


def taste_by_search_genre(
    profiles: DataFrame, interests: DataFrame, links: DataFrame
) -> DataFrame:
    """Count users per month by their contract's most watched category and their own search genre.

    A ``lift`` above 1 means that the genre is more common in such households than overall.
    """
    # Aggregate before joining to the profiles, reducing a contract with many users to a few rows.
    user_counts = (
        interests.join(get_current_contracts(links), "user_id")
        .groupBy("year_month", "contract", "genre")
        .agg(F.count("*").alias("users"))
    )
    top_categories = profiles.select("year_month", "contract", "most_watch").dropna()
    crosstab = (
        user_counts.join(top_categories, ["year_month", "contract"])
        .groupBy("year_month", "most_watch", "genre")
        .agg(F.sum("users").alias("users"))
    )
    share = measures.share("users", "year_month", "most_watch")
    overall_share = measures.total("users", "year_month", "genre") / measures.total(
        "users", "year_month"
    )
    return crosstab.withColumns({"share": share, "lift": share / overall_share})


def search_to_view_conversion(
    searches: DataFrame, links: DataFrame, viewing: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Count searches followed by viewing on the same or next day, per month and genre.

    Each search is attributed to the contract the user was linked to at the time of the search.
    """
    events = searches.select(year_month(), "keyword", "user_id", "searched_at")
    events = with_genre(events, dictionary).drop("keyword")
    contract_changes = (
        links.dropna()
        .groupBy("user_id", "linked_at")
        .agg(F.min("contract").alias("contract"))
    )
    attributed_searches = as_of_join(
        events, contract_changes, "user_id", "searched_at", "linked_at", "contract"
    )

    # Aggregate before the join, reducing a contract with many searches to a few rows per day.
    next_day = F.date_add(F.to_date("searched_at"), 1).alias("next_day")
    daily_groups = attributed_searches.groupBy(
        "contract", next_day, "year_month", "genre"
    )
    daily_counts = daily_groups.agg(F.count("*").alias("rows")).select(
        "*", block_start("next_day")
    )
    histories = viewing_histories(viewing.filter(F.col("total_duration") > 0))
    outcomes = daily_counts.join(histories, ["contract", "block"], "left")

    def count_searches_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    report = outcomes.groupBy("year_month", "genre").agg(
        F.sum("rows").alias("searches"),
        count_searches_if(F.col("contract").isNotNull()).alias("linked"),
        count_searches_if(
            count_trailing_days(offset_in_block("next_day"), 2) > 0
        ).alias("followed"),
    )
    return report.withColumn("followed_share", F.try_divide("followed", "linked"))


def resolve_households(viewing: DataFrame, links: DataFrame) -> DataFrame:
    """Group contracts that ever shared a device or user, directly or transitively, into households.

    A household is identified by its lowest contract id. Empty and null identifiers create no edges.
    Contracts that share a device or user are linked to the lowest of them rather than pairwise.
    """

    def extract_identifiers(df: DataFrame, id_col: str) -> DataFrame:
        identifier = F.nullif(id_col, F.lit("")).alias("identifier")
        return df.select("contract", F.lit(id_col).alias("kind"), identifier)

    identifiers = extract_identifiers(viewing, "device").union(
        extract_identifiers(links, "user_id")
    )
    identifiers = materialize(
        identifiers.filter(F.col("contract") != "").distinct(), "sightings"
    )
    shared_ids = with_group_totals(
        identifiers.dropna(),
        ["kind", "identifier"],
        "contract",
        first=(F.min, "contract"),
    )
    shared_ids = materialize(
        shared_ids.select("contract", "kind", "first"), "shared-identifiers"
    )

    # Attribute each device and user to its lowest contract id, so household sums do not double count.
    attributed_ids = shared_ids.filter(F.col("contract") == F.col("first")).select(
        "contract", "kind"
    )
    contracts = attributed_ids.unionByName(
        identifiers.select("contract"), allowMissingColumns=True
    )
    contracts = contracts.groupBy("contract").agg(
        F.count_if(F.col("kind") == "device").alias("own_devices"),
        F.count_if(F.col("kind") == "user_id").alias("own_users"),
    )
    edges = shared_ids.select("contract", "first").toDF("a", "b")
    components = with_component(contracts, "contract", edges)
    totals = with_group_totals(
        materialize(components, "connected-contracts"),
        ["component"],
        spread_by="contract",
        household=(F.min, "contract"),
        contracts=(F.sum, F.lit(1)),
        devices=(F.sum, "own_devices"),
        users=(F.sum, "own_users"),
    )
    return totals.select("contract", "household", "contracts", "devices", "users")
