"""Month-over-month trends in search interest."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchgrain.functions.dates import year_month
from watchgrain.functions.genres import GENRES
from watchgrain.jobs import search_to_trend
from watchgrain.jobs.trend_correction import StoredTrend
from watchgrain.operators.search import reports, trends
from watchgrain.operators.search.genres import monthly_interests
from watchgrain.plans.genres import genre_dictionary_lookup
from watchgrain.plans.periods import SEARCH_MONTHS
from watchgrain.plans.sql_parts import (
    INTERESTS,
    LATEST_ANSWERS,
    SEARCHES,
    TOP_KEYWORDS,
    TREND,
    next_month_sql,
    trend_cte,
)
from watchgrain.sources.partitions import get_partition_values
from watchgrain.sources.scratch import materialize, generate_scratch_path
from watchgrain.sources.tables import Tables

_MOVES = f"""{INTERESTS}, moves AS (
    SELECT a.year_month AS from_month, a.genre AS from_genre, b.genre AS to_genre
    FROM interests a JOIN interests b
        ON a.user_id = b.user_id AND b.year_month = {next_month_sql("a.year_month")}
)"""


def trend_classify(
    spark: SparkSession, folder: str, months: Sequence[str] = SEARCH_MONTHS
) -> DataFrame:
    """Compare returning users' top keywords across two months and classify the genre change."""
    tables = Tables(spark, folder)
    return trends.compare_searches(tables.searches, tables.dictionary, months)


TREND_CLASSIFY_SQL = f"WITH {TREND} SELECT * FROM trend"


def trend_side_by_side(
    spark: SparkSession, folder: str, months: Sequence[str] = SEARCH_MONTHS
) -> DataFrame:
    """Return one row per returning user, with keyword and category columns for each month."""
    return trend_classify(spark, folder, months).drop("trending_type", "previous")


TREND_SIDE_BY_SIDE_SQL = (
    f"WITH {TREND} SELECT * EXCLUDE (trending_type, previous) FROM trend"
)


def search_to_trend_job(
    spark: SparkSession,
    folder: str,
    months: Sequence[str] = SEARCH_MONTHS,
    output: str | None = None,
) -> DataFrame:
    """Run the restartable search-to-trend pipeline using genres from recorded classifier calls."""
    tables = Tables(spark, folder)
    output = output or generate_scratch_path(spark, "search-to-trend")
    return search_to_trend.run(
        tables.searches,
        tables.classifier_calls,
        months,
        f"{output}/stages",
        f"{output}/trend",
    )


SEARCH_TO_TREND_JOB_SQL = f"""WITH {TOP_KEYWORDS}, {LATEST_ANSWERS}, interests AS (
    SELECT t.*, coalesce(a.genre, 'Other') AS genre
    FROM top_keywords t LEFT JOIN latest_answers a ON a.keyword = t.most_search
), {trend_cte("genre")}
SELECT * FROM trend
"""


def run_trend_correction_job(
    spark: SparkSession,
    folder: str,
    months: Sequence[str] = SEARCH_MONTHS,
    output: str | None = None,
) -> DataFrame:
    """Apply manual labels to the stored trend and return changed rows with old and new values."""
    output = output or generate_scratch_path(spark, "corrected-trend")
    stored_trend = StoredTrend(spark, f"{output}/corrected", months)
    stored_trend.start(search_to_trend_job(spark, folder, months, output))
    return stored_trend.correct(Tables(spark, folder).labels)


TREND_CORRECTION_JOB_SQL = f"""WITH verdicts AS (
    SELECT keyword, genre FROM keyword_labels WHERE genre IN {GENRES} GROUP BY keyword, genre
    QUALIFY row_number() OVER (PARTITION BY keyword ORDER BY count(*) DESC, genre) = 1
), corrected AS (
    SELECT user_id, t.category_t6 AS old_category_t6, t.category_t7 AS old_category_t7,
        trending_type AS old_trending_type, coalesce(june.genre, t.category_t6) AS category_t6,
        coalesce(july.genre, t.category_t7) AS category_t7
    FROM ({SEARCH_TO_TREND_JOB_SQL}) t
    LEFT JOIN verdicts june ON june.keyword = most_searched_t6
    LEFT JOIN verdicts july ON july.keyword = most_searched_t7
)
SELECT *, if(category_t6 = category_t7, 'Unchanged', 'Changed') AS trending_type,
    if(category_t6 = category_t7, 'Unchanged', category_t6 || ' - ' || category_t7) AS previous
FROM corrected WHERE category_t6 <> old_category_t6 OR category_t7 <> old_category_t7
"""


def export_returning_user_trends(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return monthly trends for users who searched every month.

    Also writes a copy pivoted by month to ``output``.
    """
    tables = Tables(spark, folder)
    months = get_partition_values(tables.searches.select(year_month()), "year_month")
    interests_df = monthly_interests(tables.searches, tables.dictionary)
    returning_df = materialize(
        trends.returning_users(interests_df, months), "returning-users"
    )
    wide_df = trends.pivot_by_month(
        returning_df.withColumnRenamed("category", "genre"), months
    )
    wide_df.write.mode("overwrite").parquet(
        output or generate_scratch_path(spark, "returning-users-wide")
    )
    return returning_df


TREND_RETURNING_USERS_SQL = f"""WITH {INTERESTS}, steps AS (
    SELECT user_id, year_month, most_search, genre AS category,
        lag(genre) OVER (PARTITION BY user_id ORDER BY year_month) AS previous_category
    FROM interests WHERE user_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY user_id) = (SELECT count(DISTINCT year_month) FROM searches)
)
SELECT *,
    CASE WHEN previous_category = category THEN 'Unchanged'
        WHEN previous_category <> category THEN 'Changed' END AS trending_type,
    count(*) FILTER (previous_category <> category) OVER (PARTITION BY user_id)::INTEGER AS changes
FROM steps
"""


def build_trend_transition_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build the month-over-month genre transition matrix."""
    return trends.transition_matrix(genre_dictionary_lookup(spark, folder))


TREND_TRANSITION_MATRIX_SQL = f"""WITH {_MOVES}
SELECT from_month, from_genre, to_genre, count(*) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY from_month, from_genre) AS share
FROM moves GROUP BY from_month, from_genre, to_genre
"""


def project_genre_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Project genre shares twelve months ahead using historical transition probabilities."""
    return trends.project_shares(genre_dictionary_lookup(spark, folder))


GENRE_SHARE_PROJECTION_SQL = f"""WITH RECURSIVE {_MOVES}, known AS (
    SELECT *, year_month = max(year_month) OVER () AS is_latest
    FROM interests WHERE user_id IS NOT NULL
), chances AS (
    SELECT from_genre, to_genre, count(*) / sum(count(*)) OVER (PARTITION BY from_genre) AS chance
    FROM moves GROUP BY from_genre, to_genre
    UNION ALL
    SELECT DISTINCT genre, genre, (genre NOT IN (SELECT from_genre FROM moves))::DOUBLE FROM known
), projection AS (
    SELECT 0 AS months_ahead, genre,
        count(*) FILTER (is_latest) / sum(count(*) FILTER (is_latest)) OVER () AS share
    FROM known GROUP BY genre
    UNION ALL
    SELECT months_ahead + 1, to_genre, sum(share * chance)
    FROM projection JOIN chances ON genre = from_genre WHERE months_ahead < 12 GROUP BY 1, 2
)
SELECT * FROM projection
"""


def genre_mix_drift(
    spark: SparkSession, folder: str, months: Sequence[str] = SEARCH_MONTHS
) -> DataFrame:
    """Measure the drift in each user's search genre distribution between two months."""
    tables = Tables(spark, folder)
    return trends.compute_genre_drift(tables.searches, tables.dictionary, *months)


GENRE_MIX_DRIFT_SQL = f"""WITH {SEARCHES}, counts AS (
    SELECT user_id, coalesce(genre, 'Other') AS genre,
        count(*) FILTER (year_month = '202206') AS june,
        count(*) FILTER (year_month = '202207') AS july
    FROM searches LEFT JOIN genre_dictionary USING (keyword) WHERE user_id IS NOT NULL GROUP BY 1, 2
), mixes AS (
    SELECT *, sum(june) OVER (PARTITION BY user_id)::BIGINT AS searches_t6,
        sum(july) OVER (PARTITION BY user_id)::BIGINT AS searches_t7,
        july * searches_t6 - june * searches_t7 AS gain
    FROM counts
)
SELECT user_id, searches_t6, searches_t7,
    sum(abs(july / searches_t7 - june / searches_t6)) / 2 AS drift,
    first(genre ORDER BY gain DESC, genre) FILTER (gain > 0) AS rising_genre
FROM mixes WHERE searches_t6 > 0 AND searches_t7 > 0 GROUP BY ALL
"""


def kpi_genre_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each month's genres by the number of users whose top keyword is in that genre."""
    return reports.genre_ranking(genre_dictionary_lookup(spark, folder))


KPI_GENRE_RANKING_SQL = f"""WITH {INTERESTS}
SELECT year_month, genre, count(*) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY year_month) AS share,
    rank() OVER (PARTITION BY year_month ORDER BY count(*) DESC)::INTEGER AS genre_rank
FROM interests GROUP BY year_month, genre
"""


def build_top_genre_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top genre for each month, including ties."""
    return (
        kpi_genre_ranking(spark, folder)
        .filter(F.col("genre_rank") == 1)
        .drop("genre_rank")
    )


KPI_TOP_GENRE_SQL = f"""
SELECT * EXCLUDE (genre_rank) FROM ({KPI_GENRE_RANKING_SQL}) WHERE genre_rank = 1
"""


def kpi_changed_share(
    spark: SparkSession, folder: str, months: Sequence[str] = SEARCH_MONTHS
) -> DataFrame:
    """Compute the share of returning users whose top search genre changed between two months."""
    return reports.genre_change_rate(trend_classify(spark, folder, months))


KPI_CHANGED_SHARE_SQL = f"""WITH {TREND}
SELECT count(*) AS users, count(*) FILTER (trending_type = 'Changed') AS changed,
    count(*) FILTER (trending_type = 'Unchanged') AS unchanged,
    avg((trending_type = 'Changed')::INTEGER) AS changed_share
FROM trend
"""


def kpi_top_transitions(
    spark: SparkSession, folder: str, months: Sequence[str] = SEARCH_MONTHS
) -> DataFrame:
    """Return the three most common search genre transitions between two months."""
    return reports.top_transitions(trend_classify(spark, folder, months))


KPI_TOP_TRANSITIONS_SQL = f"""WITH {TREND}
SELECT row_number() OVER (ORDER BY count(*) DESC, previous)::INTEGER AS transition_rank,
    previous, count(*) AS users, count(*) / sum(count(*)) OVER () AS share
FROM trend WHERE trending_type = 'Changed' GROUP BY previous QUALIFY transition_rank <= 3
"""
