"""Queries for keyword normalisation and spelling correction.

DuckDB measures edit distance in bytes rather than characters, so queries that use it have no SQL
equivalent. They are tested against brute-force implementations instead.
"""

from pyspark.sql import DataFrame, SparkSession

from watchgrain.operators.search import spelling
from watchgrain.operators.search.name_repair import repair_names
from watchgrain.plans.sql_parts import VOCABULARY, match_key_sql
from watchgrain.sources.tables import Tables

_KEYED = f"""{VOCABULARY}, keyed AS (
    SELECT keyword, {match_key_sql("keyword")} AS match_key, searches FROM vocabulary
)"""


def keyword_canonical_spelling(spark: SparkSession, folder: str) -> DataFrame:
    """Map each keyword to the most searched spelling with the same match key."""
    return spelling.canonical_spellings(Tables(spark, folder).searches)


KEYWORD_CANONICAL_SPELLING_SQL = f"""WITH {_KEYED}
SELECT *, first_value(keyword) OVER (letters ORDER BY searches DESC, keyword) AS canonical,
    sum(searches) OVER letters::BIGINT AS group_searches
FROM keyed WINDOW letters AS (PARTITION BY match_key, CASE WHEN match_key = '' THEN keyword END)
"""


def genre_dictionary_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find dictionary titles whose spelling variants have conflicting genres, for editor review."""
    tables = Tables(spark, folder)
    return spelling.find_genre_conflicts(tables.searches, tables.dictionary)


GENRE_DICTIONARY_CONFLICTS_SQL = f"""WITH {_KEYED}, entries AS (
    SELECT *, {match_key_sql("keyword")} AS match_key FROM genre_dictionary WHERE genre IS NOT NULL
)
SELECT match_key, min(keyword) AS title, count(*) AS spellings,
    string_agg(DISTINCT genre, ',' ORDER BY genre) AS genres,
    (SELECT coalesce(sum(searches), 0) FROM keyed WHERE keyed.match_key = entries.match_key)::BIGINT
        AS searches
FROM entries WHERE match_key <> '' GROUP BY match_key HAVING count(DISTINCT genre) > 1
"""


def keyword_nearest_title(spark: SparkSession, folder: str) -> DataFrame:
    """Match each keyword to the nearest dictionary title within edit distance 2, if any."""
    tables = Tables(spark, folder)
    return spelling.find_nearest_titles(tables.searches, tables.dictionary)


def keyword_title_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Match each truncated keyword to the most searched title with that prefix."""
    tables = Tables(spark, folder)
    return spelling.find_title_completions(tables.searches, tables.dictionary)


KEYWORD_TITLE_COMPLETION_SQL = f"""WITH {_KEYED}, titles AS (
    SELECT keyword AS title, {match_key_sql("keyword")} AS title_key, genre,
        coalesce(searches, 0) AS title_searches
    FROM genre_dictionary LEFT JOIN vocabulary USING (keyword)
)
SELECT keyword, count(*) OVER (PARTITION BY keyword) AS candidates, title, title_searches, genre
FROM keyed JOIN titles ON starts_with(title_key, match_key)
WHERE length(match_key) >= 4 AND match_key NOT IN (SELECT title_key FROM titles)
QUALIFY row_number() OVER (PARTITION BY keyword ORDER BY title_searches DESC, title) = 1
"""


def keyword_name_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the most likely intended title for keywords that match no title."""
    tables = Tables(spark, folder)
    return repair_names(tables.searches, tables.dictionary)


def keyword_variant_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster spelling variants transitively so each cluster only needs to be classified once."""
    return spelling.cluster_variants(Tables(spark, folder).searches)
