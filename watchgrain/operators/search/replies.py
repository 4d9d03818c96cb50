"""Decoding and auditing a classifier's raw replies.

``calls`` has one row per request: request_id, requested_at, the ``keywords`` sent and the raw
``reply``, which is null if the call failed. A reply is valid only if the substring from its first
``{`` to its last ``}`` is exactly one strict JSON object.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchgrain.functions import strict_json
from watchgrain.functions.genres import (
    GENRES,
    OTHER,
    is_valid_genre,
    valid_genre_or_other,
    coalesce_to_other,
)
from watchgrain.operators.common.projection import with_column_no_pushdown
from watchgrain.operators.common.ranking import most_frequent

ANSWERED = "answered"
ANSWER_COUNT_SCHEMA = (
    "keyword string, genre string, "
    "latest struct<requested_at: timestamp_ntz, request_id: bigint>, answers bigint"
)
ANSWER_SCHEMA = "keyword string, genre string, request_id bigint, answers bigint, distinct_genres bigint"


def decode_replies(calls: DataFrame) -> DataFrame:
    """Return one row per request and distinct keyword, with its ``genre`` and ``status``.

    ``status`` is ``failed`` (no reply), ``invalid`` (no strict JSON object), ``unanswered`` (no
    string value for that exact key) or ``answered``. All but the last default to Other.
    ``checked_genre`` also maps invalid genres to Other.
    """
    status = (
        F.when(F.col("failed"), "failed")
        .when(F.col("answers").isNull(), "invalid")
        .when(F.col("answer").isNull(), "unanswered")
        .otherwise(ANSWERED)
    )
    decoded = (
        _with_answers(calls)
        .select("*", F.posexplode("keywords").alias("place", "keyword"))
        .withColumn("answer", F.get("answers", "place"))
        .withColumns({"status": status, "genre": coalesce_to_other("answer")})
    )
    checked_genre = valid_genre_or_other().alias("checked_genre")
    return decoded.select(
        "request_id", "requested_at", "keyword", "status", "genre", checked_genre
    )


def count_daily_failures(calls: DataFrame) -> DataFrame:
    """Count failed and invalid calls per day, and unanswered keywords that defaulted to Other."""

    def count_answers_if(condition: Callable[[Column], Column]) -> Column:
        return F.sum(F.coalesce(F.array_size(F.filter("answers", condition)), F.lit(0)))

    num_keywords = F.sum(F.array_size("keywords"))
    by_day = _with_answers(calls).groupBy(
        F.to_date("requested_at").alias("request_day")
    )
    return by_day.agg(
        F.count("*").alias("requests"),
        F.count_if("failed").alias("failed_requests"),
        F.count_if(~F.col("failed") & F.col("answers").isNull()).alias(
            "invalid_requests"
        ),
        num_keywords.alias("keywords"),
        (num_keywords - count_answers_if(lambda genre: genre.isNotNull())).alias(
            "defaulted"
        ),
        count_answers_if(lambda genre: genre == OTHER).alias("answered_other"),
        count_answers_if(lambda genre: ~genre.isin(*GENRES)).alias("off_list"),
    ).withColumn("defaulted_share", F.try_divide("defaulted", "keywords"))


def answered_keywords(calls: DataFrame) -> DataFrame:
    """Return the decoded replies with status ``answered``."""
    return decode_replies(calls).filter(F.col("status") == ANSWERED)


def count_answers(calls: DataFrame, *, by_keyword: bool = False) -> DataFrame:
    """Return the answer count and latest request for each keyword and genre.

    ``by_keyword`` repartitions by keyword before aggregating, so that :func:`get_latest_answers`
    needs no additional shuffle. Use it when keywords rarely repeat.
    """
    answered = answered_keywords(calls)
    if by_keyword:
        answered = answered.repartition("keyword")
    latest = F.struct("requested_at", "request_id").alias("latest")
    return merge_answer_counts(
        answered.select("keyword", "genre", latest, F.lit(1).alias("answers"))
    )


def merge_answer_counts(answer_counts: DataFrame) -> DataFrame:
    """Merge :func:`count_answers` results from different calls, in any order."""
    return answer_counts.groupBy("keyword", "genre").agg(
        F.max("latest").alias("latest"), F.sum("answers").alias("answers")
    )


def get_latest_answers(answer_counts: DataFrame) -> DataFrame:
    """Return the latest genre for each answered keyword. The result can serve as a dictionary."""
    latest_answer = F.max(F.struct("latest", "genre"))
    return answer_counts.groupBy("keyword").agg(
        latest_answer["genre"].alias("genre"),
        latest_answer["latest"]["request_id"].alias("request_id"),
        F.sum("answers").alias("answers"),
        F.count("*").alias("distinct_genres"),
    )


def get_pending_keywords(
    top_keywords: DataFrame, dictionary: DataFrame, calls: DataFrame
) -> DataFrame:
    """Return the top keywords that have no genre in the dictionary or in any reply."""
    unlabelled = (
        top_keywords.filter(F.col("most_search").isNotNull())
        .groupBy(F.col("most_search").alias("keyword"))
        .agg(F.count("*").alias("top_count"))
        .join(dictionary.filter(F.col("genre").isNotNull()), "keyword", "left_anti")
    )
    attempts = (
        decode_replies(calls)
        .groupBy("keyword")
        .agg(
            F.count("*").alias("times_asked"),
            F.count_if(F.col("status") == ANSWERED).alias("answers"),
        )
    )
    history = unlabelled.join(attempts, "keyword", "left").fillna(
        0, ["times_asked", "answers"]
    )
    return history.filter(F.col("answers") == 0).drop("answers")


def majority_genres(labels: DataFrame, key: str = "keyword") -> DataFrame:
    """Return the most frequent valid genre for each ``key``."""
    valid_labels = labels.filter(F.col(key).isNotNull() & is_valid_genre())
    votes = valid_labels.groupBy(key, "genre").agg(F.count("*").alias("votes"))
    return votes.groupBy(key).agg(most_frequent("genre", "votes").alias("genre"))


def precision_and_recall(answers: DataFrame, labels: DataFrame) -> DataFrame:
    """Score ``answers`` (keyword, genre) against manual labels, with one row per valid genre."""
    ground_truth = majority_genres(labels).withColumnRenamed("genre", "verdict")
    predictions = answers.select("keyword", valid_genre_or_other().alias("prediction"))
    confusion = (
        ground_truth.join(predictions, "keyword")
        .groupBy("verdict", "prediction")
        .count()
    )

    exploded_genre = F.explode(F.array_distinct(F.array("verdict", "prediction")))
    is_actual = F.col("genre") == F.col("verdict")
    is_predicted = F.col("genre") == F.col("prediction")
    is_true_positive = is_actual & is_predicted
    metrics = {
        "labelled": is_actual,
        "predicted": is_predicted,
        "agreed": is_true_positive,
    }
    scores = (
        confusion.withColumn("genre", exploded_genre)
        .groupBy("genre")
        .agg(
            *(
                F.sum(F.when(condition, F.col("count"))).alias(name)
                for name, condition in metrics.items()
            )
        )
    )
    genres = answers.sparkSession.tvf.explode(F.lit(list(GENRES))).toDF("genre")
    return (
        genres.join(scores, "genre", "left")
        .fillna(0, list(metrics))
        .withColumns(
            {
                "genre_precision": F.try_divide("agreed", "predicted"),
                "genre_recall": F.try_divide("agreed", "labelled"),
            }
        )
    )


def _with_answers(calls: DataFrame) -> DataFrame:
    """Parse each call into its distinct ``keywords``, a ``failed`` flag and an ``answers`` array.

    ``answers`` has one element per keyword, null if unanswered. The whole array is null if the
    reply is missing or invalid.
    """
    body, members = F.col("cut"), F.col("raw")
    parsed = (
        calls.withColumn("cut", strict_json.extract_outer_braces(F.col("reply")))
        .withColumn(
            "raw",
            F.when(strict_json.is_json_object(body), strict_json.raw_members(body)),
        )
        .withColumn("keywords", F.array_distinct(F.array_compact("keywords")))
    )
    answers = F.transform(
        "keywords", lambda keyword: strict_json.string_member(members, keyword)
    )
    decoded = with_column_no_pushdown(
        parsed, "answers", F.when(members.isNotNull(), answers)
    )
    failed = F.col("reply").isNull().alias("failed")
    return decoded.select("request_id", "requested_at", "keywords", failed, "answers")
