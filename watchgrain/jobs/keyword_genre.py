"""Enrich the monthly top-keyword CSVs with a classifier-assigned genre for each keyword."""

import logging
import uuid
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchgrain.functions.genres import valid_genre_or_other
from watchgrain.jobs import top_keyword
from watchgrain.jobs.incremental import GenreCache
from watchgrain.operators.search.classifiers import (
    BATCH_SIZE,
    CALLS_PER_WAVE,
    MAX_CONCURRENT_CALLS,
    Classifier,
    distinct_keywords,
    build_keyword_requests,
    iter_request_chunks,
)
from watchgrain.operators.search.genres import with_genre
from watchgrain.operators.search.replies import answered_keywords
from watchgrain.sources.csv_files import (
    list_monthly_csv_paths,
    read_monthly_csv,
    write_monthly_csv,
)
from watchgrain.sources.scratch import materialize, materialize_with_count

log = logging.getLogger(__name__)

# Maps the columns of the monthly files to their published names.
HEADER = {**top_keyword.HEADER, "genre": "Genre"}


class NoAnswersError(RuntimeError):
    """Raised when the classifier answers none of the requested keywords."""


@dataclass(frozen=True)
class Report:
    """The full output and this run's input counts. Unanswered keywords default to Other."""

    output: DataFrame
    rows: int
    keywords: int
    unanswered_keywords: int


def run(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    classifier: Classifier,
    batch_size: int = BATCH_SIZE,
    max_concurrent_calls: int = MAX_CONCURRENT_CALLS,
    *,
    months: Collection[str] | None = None,
    cache: GenreCache | None = None,
    listed_genres_only: bool = False,
    require_answers: bool = False,
    single_file: bool = False,
) -> Report:
    """Classify keywords, deduplicated across the given months (default: all available).

    If ``cache`` is set, answers are cached after each chunk of requests, and cached keywords are
    never resent. With ``listed_genres_only``, unlisted genres are mapped to Other. With
    ``require_answers``, a run in which every call fails raises and leaves existing output intact.
    """
    months = list(months or list_monthly_csv_paths(spark, input_folder))
    top_df = read_monthly_csv(spark, input_folder, top_keyword.HEADER, months)
    top_df = materialize(top_df, "top-keywords")
    n_rows, n_keywords = top_df.agg(
        F.count("*"), F.count_distinct("most_search")
    ).first()
    log.info("%d rows hold %d distinct keywords", n_rows, n_keywords)

    keywords, n_cached = distinct_keywords(top_df), 0
    if cache is None:
        requests = build_keyword_requests(keywords, batch_size)
        answers = answered_keywords(classifier.answer(requests, max_concurrent_calls))
    else:
        n_cached = keywords.join(cache.read(), "keyword", "left_semi").count()
        requests = build_keyword_requests(
            keywords.join(cache.read(), "keyword", "left_anti"), batch_size
        )
        for chunk in iter_request_chunks(requests, CALLS_PER_WAVE):
            cache.load(uuid.uuid4().hex, classifier.answer(chunk, max_concurrent_calls))
        answers = cache.read().join(keywords, "keyword", "left_semi")
    genre = valid_genre_or_other().alias("genre") if listed_genres_only else "genre"
    genres, n_answered = materialize_with_count(
        answers.select("keyword", genre), "genres"
    )
    if require_answers and n_answered == n_cached < n_keywords:
        raise NoAnswersError(
            f"none of {n_keywords - n_cached} keywords was answered; nothing is written"
        )
    if n_answered < n_keywords:
        log.warning(
            "%d keywords got no answer and become Other", n_keywords - n_answered
        )

    classified = with_genre(top_df, genres, "most_search")
    write_monthly_csv(classified, output_folder, HEADER, single_file, months)
    return Report(
        read_monthly_csv(spark, output_folder, HEADER),
        n_rows,
        n_keywords,
        n_keywords - n_answered,
    )
