"""Month-over-month changes in users' search interests.

``interests`` has one row per year_month and user_id, with ``most_search`` and its ``genre``.
Anonymous searches cannot be tracked across months, so they are excluded from comparisons.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchgrain.functions.changes import (
    CHANGED,
    known_trending_type,
    transition_label,
    trending_type,
)
from watchgrain.functions.dates import add_months, in_months, parse_month
from watchgrain.operators.common import measures
from watchgrain.operators.common.months import lag_month
from watchgrain.operators.common.ranking import frequency_sort_key, most_frequent
from watchgrain.operators.search.genres import with_genre
from watchgrain.operators.search.keywords import drop_anonymous_users
from watchgrain.sources.scratch import materialize


def month_suffixes(months: Sequence[str]) -> list[str]:
    """Return each month's column suffix: ``t6`` for June, ``t202206`` if month numbers repeat."""
    if len(set(months)) < len(months):
        raise ValueError(f"months must differ: {', '.join(months)}")
    numbers = [parse_month(month).month for month in months]
    return [
        f"t{name}"
        for name in (numbers if len(set(numbers)) == len(numbers) else months)
    ]


def pivot_by_month(interests: DataFrame, months: Sequence[str]) -> DataFrame:
    """Pivot to one row per user who searched in all months, with a keyword and category per month.

    A single aggregation handles any number of months, avoiding one join per month.
    """
    columns = []
    for month, suffix in zip(months, month_suffixes(months)):
        in_month = F.col("year_month") == month
        interest = F.max(F.when(in_month, F.struct("most_search", "genre")))
        columns.append(interest.alias(suffix))
    filtered = drop_anonymous_users(interests).filter(F.col("year_month").isin(*months))
    wide = filtered.groupBy("user_id").agg(F.lit(True), *columns).dropna()
    return wide.select(
        "user_id",
        *(
            F.col(suffix)[field].alias(f"{name}_{suffix}")
            for suffix in month_suffixes(months)
            for field, name in (("most_search", "most_searched"), ("genre", "category"))
        ),
    )


def compare_months(interests: DataFrame, months: Sequence[str]) -> DataFrame:
    """Return :func:`pivot_by_month` with the category change between the last two months."""
    return with_category_change(pivot_by_month(interests, months), months)


def compare_searches(
    searches: DataFrame, dictionary: DataFrame, months: Sequence[str]
) -> DataFrame:
    """Compute :func:`compare_months` directly from searches, in two shuffles instead of three.

    Counts are pivoted by month, so one aggregation finds every month's top keyword. Genres are
    looked up only for users present in all months. An entry with a null genre gives a null
    category.
    """
    suffixes = month_suffixes(months)
    filtered = drop_anonymous_users(searches.filter(in_months("log_date", months)))
    counts = filtered.groupBy("user_id", "keyword").agg(
        *(
            F.count_if(in_months("log_date", [m])).alias(s)
            for m, s in zip(months, suffixes)
        )
    )
    top_keywords = (
        F.min(F.when(F.col(s) > 0, frequency_sort_key("keyword", s))).alias(s)
        for s in suffixes
    )
    wide = counts.groupBy("user_id").agg(*top_keywords).dropna()
    for suffix in suffixes:
        keyword_col = f"most_searched_{suffix}"
        flattened = wide.withColumn(keyword_col, F.col(suffix)["value"]).drop(suffix)
        enriched = with_genre(flattened, dictionary, keyword_col, keep_null_genre=True)
        wide = enriched.withColumnRenamed("genre", f"category_{suffix}")
    return with_category_change(wide, months)


def with_category_change(wide: DataFrame, months: Sequence[str]) -> DataFrame:
    """Set ``trending_type`` and ``previous`` from the categories of the last two months."""
    if len(months) < 2 or list(months) != sorted(months):
        raise ValueError("a comparison needs at least two months, in calendar order")
    before, after = (f"category_{suffix}" for suffix in month_suffixes(months)[-2:])
    return wide.withColumns(
        {
            "trending_type": trending_type(before, after),
            "previous": transition_label(before, after),
        }
    )


def month_over_month(interests: DataFrame) -> DataFrame:
    """Compare each interest with the user's category in the previous calendar month, if any."""
    return (
        drop_anonymous_users(interests)
        .withColumnRenamed("genre", "category")
        .withColumn("previous_category", lag_month("category", "user_id"))
        .withColumn(
            "trending_type", known_trending_type("previous_category", "category")
        )
    )


def returning_users(interests: DataFrame, months: Sequence[str]) -> DataFrame:
    """Return the interests and category changes of users who searched in all of ``months``."""
    user_window = Window.partitionBy("user_id")
    changes = F.count_if(F.col("trending_type") == CHANGED).over(user_window)
    filtered = drop_anonymous_users(interests).filter(F.col("year_month").isin(*months))
    return (
        filtered.select(
            "user_id", "year_month", "most_search", F.col("genre").alias("category")
        )
        .withColumn(
            "previous_category",
            F.lag("category").over(user_window.orderBy("year_month")),
        )
        .withColumn(
            "trending_type", known_trending_type("previous_category", "category")
        )
        .withColumns(
            {"changes": changes.cast("int"), "months": F.count("*").over(user_window)}
        )
        .filter(F.col("months") == len(months))
        .drop("months")
    )


def transition_matrix(interests: DataFrame) -> DataFrame:
    """Count the users for each genre-to-genre transition, per pair of consecutive months."""
    transitions = month_over_month(interests).filter(
        F.col("previous_category").isNotNull()
    )
    counts = transitions.groupBy(
        add_months("year_month", -1).alias("from_month"),
        F.col("previous_category").alias("from_genre"),
        F.col("category").alias("to_genre"),
    ).agg(F.count("*").alias("users"))
    return counts.withColumn(
        "share", measures.share("users", "from_month", "from_genre")
    )


def project_shares(interests: DataFrame, months_ahead: int = 12) -> DataFrame:
    """Forecast genre shares from the latest month with a Markov chain of all observed transitions.

    The log is aggregated once to counts by month and genre pair. The resulting transition matrix
    has one cell per genre pair regardless of log size, and each forecast month is one
    matrix-vector product.
    """
    grouped = month_over_month(interests).groupBy(
        "year_month", "previous_category", "category"
    )
    counts = materialize(grouped.agg(F.count("*").alias("users")), "genre-moves")

    latest_month = counts.agg(F.max("year_month")).scalar()
    latest_users = F.when(
        F.col("year_month") == latest_month, F.col("users")
    ).otherwise(0)
    initial_state = counts.select(
        F.col("category").alias("to_genre"), latest_users.alias("users")
    )
    inflow = F.when(F.col("chance") > 0, F.struct("genre", "chance"))
    markov_chain = (
        initial_state.unionByName(
            _transition_probabilities(counts), allowMissingColumns=True
        )
        .groupBy("to_genre")
        .agg(
            F.sum("users").alias("users"),
            F.sort_array(F.collect_list(inflow)).alias("inflows"),
        )
        .agg(
            _collect_genre_map("users"),
            _collect_genre_map("inflows"),
            F.sum("users").alias("everyone"),
        )
    )

    def advance_one_month(shares: Column) -> Column:
        def add_inflow(acc: Column, inflow: Column) -> Column:
            return acc + shares[inflow["genre"]] * inflow["chance"]

        return F.transform_values(
            "inflows", lambda _, inflows: F.aggregate(inflows, F.lit(0.0), add_inflow)
        )

    forecast = F.aggregate(
        F.array_repeat(F.lit(None), months_ahead),
        F.array(
            F.transform_values("users", lambda _, users: users / F.col("everyone"))
        ),
        lambda acc, _: F.array_append(acc, advance_one_month(F.element_at(acc, -1))),
    )
    monthly_shares = markov_chain.select(
        F.posexplode(forecast).alias("months_ahead", "shares")
    )
    return monthly_shares.select(
        "months_ahead", F.explode("shares").alias("genre", "share")
    )


def compute_genre_drift(
    searches: DataFrame, dictionary: DataFrame, before: str, after: str
) -> DataFrame:
    """Measure the change in each user's distribution of searched genres between two months.

    ``drift`` is the total variation distance, from 0 (identical) to 1 (disjoint), and
    ``rising_genre`` is the genre whose share grew most. Shares are compared as exact fractions.
    """
    old_total, new_total = (
        f"searches_{suffix}" for suffix in month_suffixes([before, after])
    )
    filtered = drop_anonymous_users(searches).filter(
        in_months("log_date", [before, after])
    )
    counts = (
        with_genre(filtered, dictionary)
        .groupBy("user_id", "genre")
        .agg(
            F.count_if(in_months("log_date", [before])).alias("old"),
            F.count_if(in_months("log_date", [after])).alias("new"),
        )
    )
    distributions = counts.withColumns(
        {
            old_total: measures.total("old", "user_id"),
            new_total: measures.total("new", "user_id"),
        }
    ).filter((F.col(old_total) > 0) & (F.col(new_total) > 0))

    def multiply(left: str, right: str) -> Column:
        return F.col(left).cast("decimal(18, 0)") * F.col(right).cast("decimal(18, 0)")

    gains = distributions.withColumn(
        "gain", multiply("new", old_total) - multiply("old", new_total)
    )
    total_abs_change = F.sum(F.abs("gain")).cast("double")
    return gains.groupBy("user_id", old_total, new_total).agg(
        (total_abs_change / multiply(old_total, new_total).cast("double") / 2).alias(
            "drift"
        ),
        F.when(F.max("gain") > 0, most_frequent("genre", "gain")).alias("rising_genre"),
    )


def _collect_genre_map(value_col: str) -> Column:
    """Return an aggregate expression that builds a map from ``to_genre`` to ``value_col``."""
    return F.map_from_entries(F.collect_list(F.struct("to_genre", value_col))).alias(
        value_col
    )


def _transition_probabilities(counts: DataFrame) -> DataFrame:
    """Compute the probability (``chance``) of each transition from ``genre`` to ``to_genre``.

    Every genre has a self-transition row.
    """
    transitions = counts.filter(F.col("previous_category").isNotNull())
    transitions = transitions.select("previous_category", "category", "users")
    self_loops = counts.select("category", "category", F.lit(0))
    grouped = (
        transitions.union(self_loops)
        .toDF("genre", "to_genre", "users")
        .groupBy("genre", "to_genre")
    )
    # A genre with no outgoing transitions is an absorbing state: its self-loop has probability 1.
    probability = F.coalesce(measures.share("users", "genre"), F.lit(1.0))
    return (
        grouped.agg(F.sum("users").alias("users"))
        .withColumn("chance", probability)
        .drop("users")
    )
