"""Queries for keyword genre classification and for auditing the LLM classifier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchgrain.operators.search import classifiers, genres, replies
from watchgrain.operators.search.keywords import top_keywords, vocabulary
from watchgrain.operators.search.rewrites import count_rewrites
from watchgrain.plans.sql_parts import (
    DECODED_REPLIES,
    INTERESTS,
    LATEST_ANSWERS,
    LISTED_GENRES,
    TOP_KEYWORDS,
    VOCABULARY,
)
from watchgrain.sources.hosted_model import ChatModel
from watchgrain.sources.tables import Tables


def genre_unique_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct top keywords, the only input a classifier needs."""
    return classifiers.distinct_keywords(top_keywords(Tables(spark, folder).searches))


GENRE_UNIQUE_KEYWORDS_SQL = f"""WITH {TOP_KEYWORDS}
SELECT DISTINCT most_search AS keyword FROM top_keywords WHERE most_search IS NOT NULL
"""


def genre_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the monthly classification workload: rows, distinct keywords and model calls."""
    return classifiers.estimate_workload(top_keywords(Tables(spark, folder).searches))


GENRE_WORKLOAD_SQL = f"""WITH {TOP_KEYWORDS}
SELECT year_month, count(*) AS row_count, count(DISTINCT most_search) AS keywords,
    (keywords + 49) // 50 AS calls
FROM top_keywords GROUP BY year_month
"""


def genre_dictionary_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the genre of each user's monthly top keyword in the curated dictionary."""
    tables = Tables(spark, folder)
    return genres.monthly_interests(tables.searches, tables.dictionary)


GENRE_DICTIONARY_LOOKUP_SQL = (
    f"WITH {INTERESTS} SELECT * EXCLUDE (stored_genre) FROM interests"
)


def genre_hint_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a genre to each searched keyword using only the substring hint rules."""
    return genres.match_genre_hints(Tables(spark, folder).searches)


GENRE_HINT_RULES_SQL = f"""WITH {VOCABULARY}, hints(place, hint, genre) AS (VALUES
    (1, 'vtv', 'TV Channel'), (2, 'htv', 'TV Channel'), (3, 'channel', 'TV Channel'),
    (4, 'running', 'Reality Show'), (5, 'master key', 'Reality Show'),
    (6, 'reality', 'Reality Show'), (7, 'sex', 'Romance'), (8, 'romantic', 'Romance'),
    (9, 'love', 'Romance'), (10, 'potter', 'Drama'), (11, 'hogwarts', 'Drama')
)
SELECT keyword, hint, coalesce(genre, 'Other') AS genre, searches
FROM vocabulary LEFT JOIN hints ON contains(lower(keyword), hint)
QUALIFY row_number() OVER (PARTITION BY keyword ORDER BY place) = 1
"""


def genre_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Classify all keywords offline, trying dictionary, spelling, hints, then nearest title."""
    tables = Tables(spark, folder)
    classified = genres.classify_with_fallbacks(
        vocabulary(tables.searches), tables.dictionary
    )
    return classified.select("keyword", "matched_by", "genre", "searches")


def genre_batched(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the distinct top keywords in batches with the offline dictionary classifier."""
    classifier = classifiers.DictionaryClassifier(
        Tables(spark, folder).dictionary, fuzzy=True
    )
    classified = classifiers.classify_keywords(
        genre_unique_keywords(spark, folder), classifier
    )
    return classified.select("keyword", "request_id", "status", "genre")


def keyword_genre_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Propagate genres to unlabelled keywords through users' query rewrites, without a model."""
    tables = Tables(spark, folder)
    keywords = vocabulary(tables.searches)
    rewrites = count_rewrites(tables.searches)
    return genres.propagate_genres(keywords, rewrites, tables.dictionary)


def hosted_model_genres(
    spark: SparkSession, folder: str, model: ChatModel
) -> DataFrame:
    """Classify the distinct top keywords into the allowed genres with a hosted model."""
    keywords = genre_unique_keywords(spark, folder)
    classified = classifiers.classify_keywords(
        keywords, classifiers.RemoteClassifier(model)
    )
    genre_col = F.col("checked_genre").alias("genre")
    return classified.select(
        "keyword", genre_col, "status", F.lit(model.model).alias("model")
    )


def genre_decode_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw replies into a genre per requested keyword and a status explaining any Other."""
    return replies.decode_replies(Tables(spark, folder).classifier_calls).drop(
        "requested_at"
    )


GENRE_DECODE_REPLIES_SQL = f"""WITH {DECODED_REPLIES}
SELECT request_id, keyword, status, genre,
    CASE WHEN genre IN {LISTED_GENRES} THEN genre ELSE 'Other' END AS checked_genre
FROM decoded
"""


def genre_reply_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Count failed classifier calls and keywords that defaulted to Other, per day."""
    return replies.count_daily_failures(Tables(spark, folder).classifier_calls)


GENRE_REPLY_FAILURES_SQL = f"""WITH {DECODED_REPLIES}
SELECT r.requested_at::DATE AS request_day, count(DISTINCT request_id) AS requests,
    count(DISTINCT request_id) FILTER (reply IS NULL) AS failed_requests,
    count(DISTINCT request_id) FILTER (reply IS NOT NULL AND document IS NULL) AS invalid_requests,
    count(keyword) AS keywords, count(*) FILTER (status <> 'answered') AS defaulted,
    count(*) FILTER (status = 'answered' AND genre = 'Other') AS answered_other,
    count(*) FILTER (genre NOT IN {LISTED_GENRES}) AS off_list,
    count(*) FILTER (status <> 'answered') / nullif(count(keyword), 0) AS defaulted_share
FROM reply_objects r LEFT JOIN decoded USING (request_id) GROUP BY request_day
"""


def genre_pending_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Batch the unclassified top keywords for the next classifier run."""
    tables = Tables(spark, folder)
    monthly_top_keywords = top_keywords(tables.searches)
    pending = replies.get_pending_keywords(
        monthly_top_keywords, tables.dictionary, tables.classifier_calls
    )
    return classifiers.with_batch_number(pending)


GENRE_PENDING_BATCHES_SQL = f"""WITH {TOP_KEYWORDS}, {DECODED_REPLIES}
SELECT most_search AS keyword, count(*) AS top_count,
    (SELECT count(*) FROM decoded WHERE decoded.keyword = most_search) AS times_asked,
    (row_number() OVER (ORDER BY most_search) - 1) // 50 AS batch_no
FROM top_keywords
WHERE most_search IS NOT NULL
    AND most_search NOT IN (SELECT keyword FROM genre_dictionary WHERE genre IS NOT NULL)
    AND most_search NOT IN (SELECT keyword FROM decoded WHERE status = 'answered')
GROUP BY most_search
"""


def genre_reply_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-genre precision and recall of the latest model answers against manual labels."""
    tables = Tables(spark, folder)
    latest_answers = replies.get_latest_answers(
        replies.count_answers(tables.classifier_calls)
    )
    return replies.precision_and_recall(latest_answers, tables.labels)


GENRE_REPLY_ACCURACY_SQL = f"""WITH {LATEST_ANSWERS}, verdicts AS (
    SELECT keyword, genre AS verdict FROM keyword_labels WHERE genre IN {LISTED_GENRES}
    GROUP BY keyword, genre
    QUALIFY row_number() OVER (PARTITION BY keyword ORDER BY count(*) DESC, genre) = 1
), judged AS (
    SELECT verdict, CASE WHEN genre IN {LISTED_GENRES} THEN genre ELSE 'Other' END AS prediction
    FROM verdicts JOIN latest_answers USING (keyword)
), scores AS (
    SELECT genre, count(*) FILTER (verdict = genre) AS labelled,
        count(*) FILTER (prediction = genre) AS predicted,
        count(*) FILTER (verdict = prediction) AS agreed
    FROM (SELECT unnest(list_value{LISTED_GENRES}) AS genre)
    LEFT JOIN judged ON genre IN (verdict, prediction) GROUP BY genre
)
SELECT *, agreed / nullif(predicted, 0) AS genre_precision,
    agreed / nullif(labelled, 0) AS genre_recall
FROM scores
"""
