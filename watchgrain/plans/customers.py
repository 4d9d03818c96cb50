"""Customer-level queries that combine viewing and search data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from watchgrain.functions.dates import in_months
from watchgrain.operators import customers
from watchgrain.operators.search.genres import monthly_interests
from watchgrain.operators.viewing.profile import monthly_profiles
from watchgrain.plans.periods import SEARCH_MONTHS, VIEWING_MONTH
from watchgrain.plans.sql_parts import (
    CURRENT_CONTRACTS,
    INTERESTS,
    MONTHLY_PROFILES,
    SEARCHES,
    VIEWING,
)
from watchgrain.sources.parquet_tables import overwrite_table
from watchgrain.sources.scratch import generate_scratch_path
from watchgrain.sources.tables import Tables


def unified_customer_profile(
    spark: SparkSession,
    folder: str,
    month: str = VIEWING_MONTH,
    months: Sequence[str] = SEARCH_MONTHS,
    output: str | None = None,
) -> DataFrame:
    """Overwrite the contract profile table from viewing in ``month`` and searches in ``months``."""
    tables = Tables(spark, folder)
    profiles = monthly_profiles(tables.viewing.filter(in_months("log_date", [month])))
    unified = customers.build_unified_profiles(
        profiles, tables.searches, tables.links, tables.dictionary, months
    )
    return overwrite_table(
        unified, output or generate_scratch_path(spark, "unified-profiles")
    )


UNIFIED_CUSTOMER_PROFILE_SQL = f"""WITH {MONTHLY_PROFILES}, {SEARCHES}, {CURRENT_CONTRACTS},
leaders AS (
    SELECT contract, year_month, keyword, coalesce(genre, 'Other') AS category
    FROM searches JOIN current_contracts USING (user_id) LEFT JOIN genre_dictionary USING (keyword)
    GROUP BY contract, year_month, keyword, genre
    QUALIFY row_number() OVER (
        PARTITION BY contract, year_month ORDER BY count(*) DESC, keyword NULLS FIRST) = 1
), contracts AS (
    SELECT contract, active, most_watch, taste, coalesce(users, 0) AS users
    FROM (FROM profiles WHERE year_month = '202204' AND contract IS NOT NULL)
    FULL JOIN (SELECT contract, count(*) AS users FROM current_contracts GROUP BY 1)
        USING (contract)
)
SELECT c.*, a.keyword AS most_searched_t6, a.category AS category_t6,
    b.keyword AS most_searched_t7, b.category AS category_t7,
    CASE WHEN a.category = b.category THEN 'Unchanged'
        WHEN a.category <> b.category THEN 'Changed' END AS trending_type
FROM contracts c
LEFT JOIN leaders a ON a.contract = c.contract AND a.year_month = '202206'
LEFT JOIN leaders b ON b.contract = c.contract AND b.year_month = '202207'
"""


def taste_by_search_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tabulate contracts' most watched category and their users' top search genre by month."""
    tables = Tables(spark, folder)
    profiles = monthly_profiles(tables.viewing)
    interests = monthly_interests(tables.searches, tables.dictionary)
    return customers.taste_by_search_genre(profiles, interests, tables.links)


TASTE_BY_SEARCH_GENRE_SQL = f"""WITH {MONTHLY_PROFILES}, {INTERESTS}, {CURRENT_CONTRACTS},
cells AS (
    SELECT year_month, most_watch, genre, count(*) AS users
    FROM interests JOIN current_contracts USING (user_id) JOIN profiles USING (year_month, contract)
    WHERE most_watch IS NOT NULL GROUP BY ALL
)
SELECT *, users / sum(users) OVER (PARTITION BY year_month, most_watch) AS share,
    share / (sum(users) OVER (PARTITION BY year_month, genre)
        / sum(users) OVER (PARTITION BY year_month)) AS lift
FROM cells
"""


def search_to_view_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute search-to-view conversion per genre, using the user's contract as of each search."""
    tables = Tables(spark, folder)
    return customers.search_to_view_conversion(
        tables.searches, tables.links, tables.viewing, tables.dictionary
    )


SEARCH_TO_VIEW_CONVERSION_SQL = f"""WITH {VIEWING}, {SEARCHES}, placed AS (
    SELECT year_month, coalesce(genre, 'Other') AS genre, searched_at::DATE AS day, (
        SELECT first(l.contract ORDER BY linked_at DESC, l.contract) FROM account_links l
        WHERE l.user_id = s.user_id AND l.linked_at <= s.searched_at AND l.contract IS NOT NULL
    ) AS contract
    FROM searches s LEFT JOIN genre_dictionary USING (keyword)
), outcomes AS (
    SELECT *, EXISTS (
        FROM viewing v WHERE v.contract = p.contract AND v.total_duration > 0
            AND v.log_date BETWEEN p.day AND p.day + 1
    ) AS is_followed
    FROM placed p
)
SELECT year_month, genre, count(*) AS searches, count(contract) AS linked,
    count(*) FILTER (is_followed) AS followed, followed / nullif(linked, 0) AS followed_share
FROM outcomes GROUP BY year_month, genre
"""


def household_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve contracts that share a device or a user into a single household identity."""
    tables = Tables(spark, folder)
    return customers.resolve_households(tables.viewing, tables.links)


HOUSEHOLD_IDENTITIES_SQL = f"""WITH RECURSIVE {VIEWING}, seen AS (
    SELECT contract, 'device' AS kind, nullif(device, '') AS id FROM viewing WHERE contract <> ''
    UNION SELECT contract, 'user', nullif(user_id, '') FROM account_links WHERE contract <> ''
), neighbours AS (
    SELECT DISTINCT a.contract AS member, b.contract AS neighbour
    FROM seen a JOIN seen b USING (kind, id)
), reachable AS (
    SELECT contract, contract AS member FROM seen
    UNION SELECT contract, neighbour FROM reachable JOIN neighbours USING (member)
), homes AS (
    SELECT contract, min(member) AS household FROM reachable GROUP BY contract
), sizes AS (
    SELECT household, count(DISTINCT contract) AS contracts,
        count(DISTINCT id) FILTER (kind = 'device') AS devices,
        count(DISTINCT id) FILTER (kind = 'user') AS users
    FROM homes JOIN seen USING (contract) GROUP BY household
)
SELECT * FROM homes JOIN sizes USING (household)
"""
