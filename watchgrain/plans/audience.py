"""Audience queries: dashboard KPIs, viewing habits over time and association rules."""

from pyspark.sql import DataFrame, SparkSession

from watchgrain.operators.viewing import baskets, habits, reports
from watchgrain.plans.profiles import content_profile_monthly
from watchgrain.plans.sql_parts import MONTHLY_PROFILES, VIEWING
from watchgrain.sources.tables import Tables

_ACTIVE_DAYS = f"""{VIEWING}, active_days AS (
    SELECT DISTINCT contract, log_date FROM viewing WHERE contract IS NOT NULL
)"""


def kpi_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct contracts in the viewing log."""
    return reports.count_contracts(Tables(spark, folder).viewing)


KPI_CONTRACTS_SQL = (
    "SELECT count(DISTINCT _source.contract) AS contracts FROM content_log"
)


def kpi_activity_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the monthly count and share of contracts by activity level (High or Low)."""
    return reports.activity_shares(content_profile_monthly(spark, folder))


KPI_ACTIVITY_SHARE_SQL = f"""WITH {MONTHLY_PROFILES}
SELECT year_month, active, count(*) AS contracts,
    sum(count(*)) OVER (PARTITION BY year_month)::BIGINT AS total_contracts,
    count(*) / total_contracts AS share
FROM profiles WHERE contract IS NOT NULL GROUP BY year_month, active
"""


def kpi_category_consumption(spark: SparkSession, folder: str) -> DataFrame:
    """Rank content categories by watch time within each month."""
    return reports.category_consumption(Tables(spark, folder).viewing)


KPI_CATEGORY_CONSUMPTION_SQL = f"""WITH {VIEWING}, totals AS (
    SELECT year_month, category, sum(total_duration)::BIGINT AS total_duration,
        count(DISTINCT contract) AS contracts
    FROM viewing WHERE category <> 'Error' AND total_duration IS NOT NULL GROUP BY ALL
)
SELECT *, total_duration / nullif(sum(total_duration) OVER (PARTITION BY year_month), 0) AS share,
    rank() OVER (PARTITION BY year_month ORDER BY total_duration DESC)::INTEGER AS category_rank
FROM totals
"""


def kpi_top_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the category with the most watch time across the whole log."""
    return reports.top_category(Tables(spark, folder).viewing)


KPI_TOP_CATEGORY_SQL = f"""WITH {VIEWING}
SELECT category, sum(total_duration)::BIGINT AS total_duration FROM viewing
WHERE category <> 'Error' AND total_duration IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1
"""


def kpi_profile_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly metrics by activity, most watched category and taste, with subtotals."""
    return reports.profile_cube(content_profile_monthly(spark, folder))


KPI_PROFILE_CUBE_SQL = f"""WITH {MONTHLY_PROFILES}
SELECT p.year_month,
    CASE WHEN grouping(p.active) = 1 THEN 'ALL' ELSE p.active END AS active,
    CASE WHEN grouping(p.most_watch) = 1 THEN 'ALL' ELSE p.most_watch END AS most_watch,
    CASE WHEN grouping(p.taste) = 1 THEN 'ALL' ELSE p.taste END AS taste,
    count(*) AS contracts,
    sum(list_sum([television, movies, sports, kids, entertainment, unmapped]))::BIGINT
        AS total_duration,
    avg(active_days) AS mean_active_days
FROM profiles p WHERE contract IS NOT NULL
GROUP BY p.year_month, CUBE (p.active, p.most_watch, p.taste)
"""


def content_viewer_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each month's contracts by watch time, with deciles and cumulative shares."""
    return reports.rank_viewers(Tables(spark, folder).viewing)


CONTENT_VIEWER_RANKING_SQL = f"""WITH {VIEWING}, totals AS (
    SELECT year_month, contract, sum(total_duration)::BIGINT AS total_duration
    FROM viewing WHERE contract IS NOT NULL AND total_duration > 0 GROUP BY ALL
)
SELECT *, rank() OVER heaviest AS viewer_rank,
    (1 + 10 * (rank() OVER heaviest - 1) // count(*) OVER whole)::INTEGER AS decile,
    sum(total_duration) OVER heaviest / sum(total_duration) OVER whole AS cumulative_share
FROM totals
WINDOW whole AS (PARTITION BY year_month),
    heaviest AS (PARTITION BY year_month ORDER BY total_duration DESC)
"""


def content_daily_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily audience, watch time and exact seven-day reach for each category."""
    return habits.daily_audience(Tables(spark, folder).viewing)


CONTENT_DAILY_AUDIENCE_SQL = f"""WITH {VIEWING}, days AS (
    SELECT log_date, category, count(DISTINCT contract) AS contracts,
        sum(total_duration)::BIGINT AS total_duration
    FROM viewing GROUP BY ALL
)
SELECT *, (
    SELECT count(DISTINCT contract) FROM viewing v
    WHERE v.category = days.category AND v.log_date BETWEEN days.log_date - 6 AND days.log_date
) AS contracts_7d
FROM days
"""


def content_rolling_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count contracts daily by rolling 30-day activity level, with transitions to and from High."""
    return habits.rolling_activity(Tables(spark, folder).viewing)


CONTENT_ROLLING_ACTIVITY_SQL = f"""WITH {_ACTIVE_DAYS}, calendar AS (
    SELECT unnest(generate_series(min(log_date), max(log_date), INTERVAL 1 DAY))::DATE AS as_of
    FROM viewing
), windows AS (
    SELECT as_of, contract, count(*) FILTER (log_date > as_of - 30) AS now,
        count(*) FILTER (log_date < as_of) AS before
    FROM calendar JOIN active_days ON log_date BETWEEN as_of - 30 AND as_of GROUP BY ALL
)
SELECT as_of, count(*) FILTER (now >= 15) AS high_contracts,
    count(*) FILTER (now BETWEEN 1 AND 14) AS low_contracts,
    count(*) FILTER (now >= 15 AND before < 15) AS entered_high,
    count(*) FILTER (now < 15 AND before >= 15) AS left_high
FROM calendar LEFT JOIN windows USING (as_of) GROUP BY as_of
"""


def content_activity_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each contract's longest viewing streak, longest gap and days since last activity."""
    return habits.activity_streaks(Tables(spark, folder).viewing)


CONTENT_ACTIVITY_STREAKS_SQL = f"""WITH {_ACTIVE_DAYS}, steps AS (
    SELECT *, log_date - lag(log_date) OVER (PARTITION BY contract ORDER BY log_date) - 1 AS gap
    FROM active_days
), runs AS (
    SELECT *, max(CASE WHEN gap IS DISTINCT FROM 0 THEN log_date END)
        OVER (PARTITION BY contract ORDER BY log_date) AS started
    FROM steps
)
SELECT contract, count(*)::INTEGER AS active_days,
    max(log_date - started + 1)::INTEGER AS longest_streak,
    first(started ORDER BY log_date - started DESC, started) AS streak_start,
    coalesce(max(gap), 0)::INTEGER AS longest_gap,
    ((SELECT max(log_date) FROM content_log) - max(log_date))::INTEGER AS days_idle
FROM runs GROUP BY contract
"""


def content_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly retention for cohorts of contracts grouped by first active week."""
    return habits.cohort_retention(Tables(spark, folder).viewing)


CONTENT_COHORT_RETENTION_SQL = f"""WITH {_ACTIVE_DAYS}, cohorts AS (
    SELECT contract, date_trunc('week', min(log_date))::DATE AS cohort_week,
        count(*) OVER (PARTITION BY date_trunc('week', min(log_date))) AS cohort_size
    FROM active_days GROUP BY contract
)
SELECT cohort_week, ((log_date - cohort_week) // 7)::INTEGER AS week_offset,
    count(DISTINCT contract) AS contracts, cohort_size,
    count(DISTINCT contract) / cohort_size AS retention
FROM active_days JOIN cohorts USING (contract) GROUP BY cohort_week, week_offset, cohort_size
"""


def taste_association_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Mine association rules between applications for use in recommendations."""
    return baskets.mine_association_rules(Tables(spark, folder).viewing)


TASTE_ASSOCIATION_RULES_SQL = f"""WITH RECURSIVE {VIEWING}, items AS (
    SELECT DISTINCT year_month, contract, app_name FROM viewing
    WHERE contract IS NOT NULL AND category <> 'Error' AND total_duration IS NOT NULL
), subsets AS (
    SELECT year_month, contract, [app_name] AS codes FROM items
    UNION ALL
    SELECT year_month, contract, list_append(codes, app_name)
    FROM subsets JOIN items USING (year_month, contract) WHERE app_name > codes[-1]
), held AS (
    SELECT codes, count(*) AS baskets,
        (SELECT count(DISTINCT (year_month, contract)) FROM items) AS total
    FROM subsets GROUP BY codes
), candidates AS (
    SELECT *, unnest(codes) AS consequent FROM held WHERE baskets * 20 >= total
)
SELECT array_to_string(l.codes, ',') AS antecedent, consequent, c.baskets,
    c.baskets / c.total AS support, c.baskets / l.baskets AS confidence,
    c.baskets / l.baskets / (r.baskets / c.total) AS lift
FROM candidates c
JOIN held l ON l.codes = [code FOR code IN c.codes IF code <> c.consequent]
JOIN held r ON r.codes = [c.consequent]
WHERE c.baskets * 2 >= l.baskets
"""
