"""Run the search pipeline (top keywords, genres, trend) as a single resumable job."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchgrain.functions.dates import in_months
from watchgrain.jobs import interest_trend
from watchgrain.jobs.publishing import publish
from watchgrain.operators.common.skew import is_skewed
from watchgrain.operators.search.genres import with_genre
from watchgrain.operators.search.keywords import top_keywords
from watchgrain.operators.search.replies import count_answers, get_latest_answers
from watchgrain.operators.search.trends import compare_months
from watchgrain.sources import filesystem
from watchgrain.sources.database import Database

log = logging.getLogger(__name__)


def run(
    searches: DataFrame,
    calls: DataFrame,
    months: Sequence[str],
    staging_folder: str,
    output_folder: str,
    database: Database | None = None,
    *,
    table: str = interest_trend.TABLE,
    mode: str = "overwrite",
    single_file: bool = False,
) -> DataFrame:
    """Publish and return the trend for ``months``, using genres from recorded classifier ``calls``.

    Rerunning with the same ``staging_folder`` skips completed stages. Use a new staging folder
    to process changed input.
    """
    checkpoint_folder = f"{staging_folder}/{'_'.join(months)}"
    period_searches = searches.filter(in_months("log_date", months))
    top_searches = _stage(
        top_keywords(period_searches), f"{checkpoint_folder}/top_keywords"
    )
    genres = _genre_stage(calls, f"{checkpoint_folder}/genres")
    interests = with_genre(top_searches, genres, "most_search")
    trend = _stage(compare_months(interests, months), f"{checkpoint_folder}/trend")

    destination = interest_trend.period_folder(output_folder, months)
    header = interest_trend.build_header(months)
    return publish(trend, header, destination, database, table, mode, single_file)


def _genre_stage(calls: DataFrame, folder: str) -> DataFrame:
    """Checkpoint and return the latest classifier answer for each keyword via :func:`_stage`.

    A classifier run requests each keyword once, so pre-aggregating before a shuffle rarely
    justifies the second shuffle it requires. It is used only when keywords repeat or there is a
    hot key.
    """
    requested_keywords = calls.select(F.explode("keywords").alias("keyword"))
    is_pending = not filesystem.has_completion_marker(calls.sparkSession, folder)
    by_keyword = is_pending and not is_skewed(requested_keywords, "keyword")
    return _stage(
        get_latest_answers(count_answers(calls, by_keyword=by_keyword)), folder
    )


def _stage(rows: DataFrame, folder: str) -> DataFrame:
    """Checkpoint ``rows`` to Parquet unless a completion marker exists, then read them back."""
    spark = rows.sparkSession
    if filesystem.has_completion_marker(spark, folder):
        log.info("%s is already finished", folder)
    else:
        rows.write.mode("overwrite").parquet(folder)
        filesystem.write_completion_marker(spark, folder)
    return spark.read.schema(rows.schema).parquet(folder)
