"""Predict next month's drops in contract activity and changes in user interest.

Both models train on the transition from the previous month to the given month, then predict the
transition to the next. Log data after the given month is used only to report the actual outcome.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchgrain.functions.categories import HIGH_ACTIVITY_DAYS
from watchgrain.functions.dates import in_months, month_start, shift_month
from watchgrain.functions.genres import GENRES
from watchgrain.operators.common.months import lead_month
from watchgrain.operators.common.ranking import frequency_sort_key
from watchgrain.operators.search.genres import with_genre
from watchgrain.operators.search.keywords import keyword_counts, drop_anonymous_users
from watchgrain.operators.search.trends import month_suffixes
from watchgrain.operators.viewing.habits import monthly_day_masks
from watchgrain.sources.scratch import materialize


def predict_activity_drop(
    viewing: DataFrame, month: str, high_days: int = HIGH_ACTIVITY_DAYS
) -> DataFrame:
    """Predict the probability that each High contract in ``month`` drops below High next month.

    Features are the month's share of active days and the active days in its last 3, 7 and 14 days.
    """
    masks = monthly_day_masks(_filter_month_window(viewing, month))
    activity = masks.withColumn("active_days", F.bit_count("day_mask"))
    next_active_days = F.coalesce(lead_month("active_days", "contract"), F.lit(0))
    labelled = activity.withColumn("dropped", next_active_days < high_days)
    high_activity = labelled.filter(F.col("active_days") >= high_days)

    month_length = F.dayofmonth(F.last_day(month_start()))
    features = [F.col("active_days") / month_length] + [
        F.bit_count(
            F.call_function(
                "shiftright", F.col("day_mask"), month_length - lookback_days
            )
        )
        for lookback_days in (3, 7, 14)
    ]
    predicted = _with_probability(
        high_activity, month, features, "dropped", "drop_probability"
    )
    return predicted.select("contract", "active_days", "drop_probability", "dropped")


def predict_interest_change(
    searches: DataFrame, dictionary: DataFrame, month: str
) -> DataFrame:
    """Predict, for each user in ``month``, the probability that their top keyword's genre changes.

    Features are search volume, the search shares of the top keyword and its genre, and the genre
    itself. ``changed`` is null for users with no searches in the following month.
    """
    counts = with_genre(
        keyword_counts(drop_anonymous_users(_filter_month_window(searches, month))),
        dictionary,
    )
    genre_stats = counts.groupBy("user_id", "year_month", "genre").agg(
        F.min(frequency_sort_key("keyword", "total_search")).alias("leader"),
        F.sum("total_search").alias("genre_searches"),
    )
    user_stats = genre_stats.groupBy("user_id", "year_month").agg(
        F.min(F.struct("leader", "genre", "genre_searches")).alias("top"),
        F.sum("genre_searches").alias("searches"),
    )
    user_stats = user_stats.select("year_month", "user_id", "searches", "top.*")
    user_stats = user_stats.withColumn(
        "changed", lead_month("genre", "user_id") != F.col("genre")
    )

    top_searches = -F.col("leader.lead")
    features = [
        F.log("searches"),
        F.log(top_searches),
        top_searches / F.col("searches"),
        F.col("genre_searches") / (F.col("searches") + 1),
        *(F.col("genre") == genre for genre in GENRES),
    ]
    predicted = _with_probability(
        user_stats, month, features, "changed", "change_probability"
    )
    category = F.col("genre").alias(f"category_{month_suffixes([month])[0]}")
    return predicted.select("user_id", category, "change_probability", "changed")


def _filter_month_window(df: DataFrame, month: str) -> DataFrame:
    return df.filter(
        in_months("log_date", [shift_month(month, offset) for offset in (-1, 0, 1)])
    )


def _with_probability(
    df: DataFrame,
    month: str,
    features: Sequence[Column],
    label_col: str,
    output_col: str,
) -> DataFrame:
    """Score the rows of ``month`` with a logistic regression trained on the previous month."""
    previous_month = shift_month(month, -1)
    values = F.array(*(feature.cast("double") for feature in features))
    df = df.filter(F.col("year_month").isin(previous_month, month)).withColumn(
        "values", values
    )
    df = materialize(df, "examples").withColumn("features", array_to_vector("values"))
    current_df = df.filter(F.col("year_month") == month)
    train_df = df.filter(
        (F.col("year_month") == previous_month) & F.col(label_col).isNotNull()
    )

    n_examples, n_positives = train_df.agg(F.count("*"), F.count_if(label_col)).first()
    if n_positives in (0, n_examples):
        # Fitting needs both classes, so fall back to the smoothed base rate.
        return current_df.withColumn(
            output_col, F.lit((n_positives + 1) / (n_examples + 2))
        )
    # Regularization weakens as the training set grows, like a fixed prior.
    estimator = LogisticRegression(regParam=10 / n_examples, tol=1e-4)
    model = estimator.fit(
        train_df.select("features", F.col(label_col).cast("double").alias("label"))
    )
    return model.transform(current_df).withColumn(
        output_col, vector_to_array("probability")[1]
    )
