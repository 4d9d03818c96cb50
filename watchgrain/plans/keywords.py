"""Search analytics queries: top keywords, rising keywords, reformulations and related titles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchgrain.operators.search import audience, keywords, related, rewrites, sessions
from watchgrain.plans.sql_parts import (
    SEARCHES,
    TOP_KEYWORDS,
    match_key_sql,
    next_month_sql,
    sessions_cte,
)
from watchgrain.sources.tables import Tables


def search_keyword_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count searches per month, user and keyword."""
    return keywords.keyword_counts(Tables(spark, folder).searches)


SEARCH_KEYWORD_COUNTS_SQL = f"""WITH {SEARCHES}
SELECT year_month, user_id, keyword, count(*) AS total_search FROM searches GROUP BY ALL
"""


def search_top_keyword(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's most searched keyword per month."""
    return keywords.top_keywords(Tables(spark, folder).searches)


SEARCH_TOP_KEYWORD_SQL = f"WITH {TOP_KEYWORDS} SELECT * FROM top_keywords"


def search_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly top keywords by descending user ID, for export. Only the result is sorted."""
    return search_top_keyword(spark, folder).orderBy(F.desc("user_id"), "year_month")


SEARCH_SORTED_SQL = (
    f"{SEARCH_TOP_KEYWORD_SQL} ORDER BY user_id DESC NULLS LAST, year_month"
)


def search_top_keyword_yearly(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's most searched keyword per calendar year."""
    year_col = F.year("log_date").alias("year")
    return keywords.top_keywords_per(Tables(spark, folder).searches, year_col)


SEARCH_TOP_KEYWORD_YEARLY_SQL = """
SELECT year(log_date)::INTEGER AS year, user_id, keyword AS most_search, count(*) AS total_search
FROM search_log GROUP BY 1, 2, 3
QUALIFY row_number() OVER (
    PARTITION BY year(log_date)::INTEGER, user_id ORDER BY count(*) DESC, keyword NULLS FIRST) = 1
"""


def search_top_keywords_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's top three keywords per month, with search counts and shares."""
    return keywords.ranked_keywords(Tables(spark, folder).searches)


SEARCH_TOP_KEYWORDS_RANKED_SQL = f"""WITH {TOP_KEYWORDS}
SELECT year_month, user_id, keyword_rank, keyword, total_search,
    total_search / sum(total_search) OVER (PARTITION BY year_month, user_id) AS share
FROM ranked_keywords QUALIFY keyword_rank <= 3
"""


def top_keyword_normalised(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's top keyword per month after normalising case, accents and whitespace."""
    return keywords.top_normalised_keywords(Tables(spark, folder).searches)


TOP_KEYWORD_NORMALISED_SQL = f"""WITH {SEARCHES}, spelled AS (
    SELECT year_month, user_id, keyword, {match_key_sql("keyword")} AS match_key, count(*) AS n
    FROM searches WHERE keyword IS NOT NULL GROUP BY year_month, user_id, keyword
)
SELECT year_month, user_id, match_key, sum(n)::BIGINT AS total_search, count(*) AS spellings,
    first(keyword ORDER BY n DESC, keyword) AS most_search
FROM spelled WHERE match_key <> '' GROUP BY year_month, user_id, match_key
QUALIFY row_number() OVER (PARTITION BY year_month, user_id ORDER BY sum(n) DESC, match_key) = 1
"""


def search_rising_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return each month's top 20 keywords by month-over-month gain in distinct users."""
    return keywords.rising_keywords(Tables(spark, folder).searches)


SEARCH_RISING_KEYWORDS_SQL = f"""WITH {SEARCHES}, audiences AS (
    SELECT year_month, {next_month_sql("year_month")} AS following, keyword,
        count(DISTINCT user_id) AS users
    FROM searches WHERE user_id IS NOT NULL AND keyword IS NOT NULL GROUP BY year_month, keyword
), gains AS (
    SELECT b.year_month, b.keyword, b.users, coalesce(a.users, 0) AS users_before,
        b.users - users_before AS gain
    FROM audiences b LEFT JOIN audiences a ON a.keyword = b.keyword AND a.following = b.year_month
    WHERE b.year_month IN (SELECT following FROM audiences)
)
SELECT year_month,
    row_number() OVER (PARTITION BY year_month ORDER BY gain DESC, keyword)::INTEGER AS gain_rank,
    keyword, users, users_before, gain
FROM gains WHERE gain > 0 QUALIFY gain_rank <= 20
"""


def search_user_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Count new, retained, reactivated and churned search users per month."""
    return audience.compute_user_churn(Tables(spark, folder).searches)


SEARCH_USER_TURNOVER_SQL = f"""WITH {SEARCHES}, presence AS (
    SELECT DISTINCT year_month, {next_month_sql("year_month")} AS following, user_id FROM searches
), kinds AS (
    SELECT *, year_month = min(year_month) OVER (PARTITION BY user_id) AS is_new,
        EXISTS (FROM presence a WHERE a.user_id = b.user_id AND a.following = b.year_month)
            AS stayed
    FROM presence b
)
SELECT year_month, count(user_id) AS users, count(user_id) FILTER (is_new) AS new_users,
    count(user_id) FILTER (stayed) AS retained,
    count(user_id) FILTER (NOT is_new AND NOT stayed) AS returned,
    (SELECT count(a.user_id) FROM presence a WHERE a.following = kinds.year_month)
        - count(user_id) FILTER (stayed) AS lost
FROM kinds GROUP BY year_month
"""


def search_reformulations(spark: SparkSession, folder: str) -> DataFrame:
    """Count query reformulations made soon after a search, as a source of spelling corrections."""
    return rewrites.reformulations(Tables(spark, folder).searches)


SEARCH_REFORMULATIONS_SQL = """
WITH events AS (
    SELECT DISTINCT user_id, searched_at, event_id, keyword FROM search_log
    WHERE user_id IS NOT NULL AND keyword IS NOT NULL AND searched_at IS NOT NULL
), steps AS (
    SELECT user_id, lag(keyword) OVER in_order AS from_keyword, keyword AS to_keyword,
        searched_at - lag(searched_at) OVER in_order AS pause
    FROM events WINDOW in_order AS (PARTITION BY user_id ORDER BY searched_at, event_id, keyword)
)
SELECT from_keyword, to_keyword, count(*) AS rewrites, count(DISTINCT user_id) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY from_keyword) AS share
FROM steps WHERE from_keyword <> to_keyword AND pause <= INTERVAL 120 SECOND
GROUP BY from_keyword, to_keyword
"""


def search_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionise the full search log, including late-arriving events that the stream drops."""
    return sessions.build_sessions(Tables(spark, folder).searches)


SEARCH_SESSIONS_SQL = f"WITH {sessions_cte('search_log')} SELECT * FROM sessions"


def related_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each dictionary title's top five related titles by Jaccard similarity of users."""
    tables = Tables(spark, folder)
    return related.related_titles(
        related.title_audiences(tables.searches, tables.dictionary)
    )


RELATED_TITLES_SQL = """
WITH audiences AS (
    SELECT keyword AS title, user_id, count(*) OVER (PARTITION BY keyword) AS audience
    FROM search_log JOIN genre_dictionary USING (keyword)
    WHERE user_id IS NOT NULL GROUP BY keyword, user_id
), partners AS (
    SELECT a.title, b.title AS related_title, count(*) AS shared_users,
        count(*) / (a.audience + b.audience - count(*)) AS similarity
    FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.title <> b.title
    GROUP BY a.title, b.title, a.audience, b.audience HAVING count(*) >= 2
)
SELECT title,
    row_number() OVER (PARTITION BY title ORDER BY similarity DESC, related_title)::INTEGER
        AS related_rank,
    related_title, shared_users, similarity
FROM partners QUALIFY related_rank <= 5
"""
