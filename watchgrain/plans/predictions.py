"""Queries for model training and inference."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchgrain.functions.dates import parse_day
from watchgrain.learning import keyword_genre, next_month, segments
from watchgrain.learning.recommendations import recommend_titles
from watchgrain.operators.search.keywords import vocabulary
from watchgrain.operators.search.related import title_audiences
from watchgrain.sources.parquet_tables import overwrite_table
from watchgrain.sources.scratch import materialize, generate_scratch_path
from watchgrain.sources.tables import Tables

log = logging.getLogger(__name__)


def learned_keyword_genre(
    spark: SparkSession,
    folder: str,
    end_day: str = "20220715",
    output: str | None = None,
) -> DataFrame:
    """Train on the dictionary and labels up to ``end_day``, then predict each keyword's genre.

    Writes the model to ``<output>/model`` and its score on later labels to ``<output>/accuracy``.
    """
    tables = Tables(spark, folder)
    output = output or generate_scratch_path(spark, "keyword-genre-model")
    train_set, test_set = keyword_genre.split_examples(
        tables.labels, tables.dictionary, parse_day(end_day)
    )
    model = keyword_genre.KeywordGenreModel.train(train_set)
    model.save(f"{output}/model")

    classified = materialize(
        model.classify(vocabulary(tables.searches)), "classified-keywords"
    )
    report = overwrite_table(
        keyword_genre.accuracy_report(classified, test_set), f"{output}/accuracy"
    )
    log.info("on labels after %s: %s", end_day, report.first().asDict())
    return classified.select("keyword", "genre", "confidence", "searches")


def learned_viewer_segments(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Cluster contracts into six segments by viewing mix and write the centroids to ``output``."""
    assignments = segments.viewer_segments(Tables(spark, folder).viewing)
    overwrite_table(
        segments.segment_centres(assignments),
        output or generate_scratch_path(spark, "segments"),
    )
    return assignments


def learned_activity_drop(
    spark: SparkSession, folder: str, month: str = "202205"
) -> DataFrame:
    """Predict the probability that each High contract in ``month`` is not High the next month."""
    return next_month.predict_activity_drop(Tables(spark, folder).viewing, month)


def learned_interest_change(
    spark: SparkSession, folder: str, month: str = "202206"
) -> DataFrame:
    """Predict the probability that each search user in ``month`` changes top genre next month."""
    tables = Tables(spark, folder)
    return next_month.predict_interest_change(tables.searches, tables.dictionary, month)


def learned_title_recommendations(
    spark: SparkSession, folder: str, end_day: str = "20220630"
) -> DataFrame:
    """Recommend ten titles per user based on search history up to ``end_day``."""
    tables = Tables(spark, folder)
    search_history = tables.searches.filter(F.col("log_date") <= parse_day(end_day))
    return recommend_titles(
        title_audiences(search_history, tables.dictionary), tables.dictionary
    )
