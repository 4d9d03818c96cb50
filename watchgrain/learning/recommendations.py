"""Recommend the titles that each user is likely to search for next.

This is a mixture model: a user picks a genre by preference, then a title by its popularity within
that genre. Preferences are the user's genre counts, smoothed towards the global distribution. All
users share one title ranking within a genre, so a user's exact top-k comes from the top of a few
rankings, identified by ``shelf``: one for each of their genres and a global one. No user is scored
against the whole catalogue.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchgrain.operators.common.ranking import top_per_group, with_row_index
from watchgrain.operators.common.skew import with_group_totals
from watchgrain.operators.search.genres import with_genre
from watchgrain.sources.scratch import materialize, materialize_with_count

_ALL_TITLES = "all"


def recommend_titles(
    history: DataFrame, dictionary: DataFrame, limit: int = 10, smoothing: float = 4.0
) -> DataFrame:
    """Return, per user, the top ``limit`` titles in ``history`` that they have not searched for.

    ``history`` holds distinct (user_id, title) pairs. ``smoothing`` is the weight of the global
    genre prior, as a pseudocount of titles. ``score`` is the model's probability of the title.
    """
    history, n_interactions = materialize_with_count(history, "history")
    rankings = materialize(_rank_titles_by_popularity(history, dictionary), "shelves")

    n_seen = F.col("own_titles")
    unseen_ranks = F.array_except(F.sequence(F.lit(0), n_seen + limit - 1), "places")
    raw_candidates = (
        _user_preferences(history, rankings)
        .withColumn("place", F.explode(F.slice(unseen_ranks, 1, limit)))
        .join(rankings, ["shelf", "place"])
    )
    # Take titles in the user's genres only from the genre ranking, where they get their full weight.
    is_genre_ranking = F.col("shelf") != _ALL_TITLES
    candidates = raw_candidates.filter(
        is_genre_ranking | ~F.array_contains("own_shelves", F.col("home"))
    )

    genre_affinity = F.when(is_genre_ranking, n_seen).otherwise(0) / F.col(
        "shelf_users"
    )
    weight = F.col("users") * (genre_affinity + smoothing / max(n_interactions, 1))
    scored = candidates.withColumn(
        "score", weight / (F.col("history_size") + smoothing)
    )
    ranked = top_per_group(
        scored, ["user_id"], [F.desc("score"), "title"], limit, "title_rank"
    )
    return ranked.select("user_id", "title_rank", "title", "score")


def _user_preferences(history: DataFrame, rankings: DataFrame) -> DataFrame:
    """Collect the ranks of searched titles into ``places``, per user and ranking.

    The array length is bounded by the size of the dictionary.
    """
    grouped = history.join(rankings, "title").groupBy("user_id", "shelf")
    user_window = Window.partitionBy("user_id")
    return grouped.agg(
        F.collect_list("place").alias("places"), F.count("*").alias("own_titles")
    ).withColumns(
        {
            "history_size": F.max("own_titles").over(user_window),
            "own_shelves": F.collect_list("shelf").over(user_window),
        }
    )


def _rank_titles_by_popularity(history: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Rank each title by user count (``place``), once in its genre (``home``) and once globally."""
    titles = history.groupBy("title").agg(F.count("*").alias("users"))
    genre_key = F.concat(F.lit("genre "), "genre").alias("home")
    classified = with_genre(titles, dictionary, "title").select(
        "title", "users", genre_key
    )
    exploded = classified.withColumn(
        "shelf", F.explode(F.array("home", F.lit(_ALL_TITLES)))
    )
    ranked = with_row_index(exploded, [F.desc("users"), "title"], "place", ["shelf"])
    return with_group_totals(ranked, ["shelf"], "title", shelf_users=(F.sum, "users"))
