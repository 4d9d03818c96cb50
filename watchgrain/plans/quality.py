"""Data quality checks for the completeness and validity of the inputs."""

from pyspark.sql import DataFrame, SparkSession

from watchgrain.functions.dates import DayRange
from watchgrain.jobs import ingest
from watchgrain.operators.search.audience import count_arrival_delays, summarise_months
from watchgrain.operators.viewing import quality, raw_lines
from watchgrain.plans.sql_parts import (
    LINE_OBJECTS,
    PARSED_LINES,
    SEARCHES,
    VIEWING,
    category_sql,
)
from watchgrain.sources.scratch import generate_scratch_path
from watchgrain.sources.tables import Tables


def content_lines_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest raw viewing lines into typed and quarantine tables, returning each with its status."""
    output = output or generate_scratch_path(spark, "ingest")
    ingest.run(Tables(spark, folder).viewing_lines, output)
    return ingest.read_lines(spark, output).select(
        "line_id", "status", *raw_lines.VIEWING_COLUMNS
    )


CONTENT_LINES_INGEST_SQL = f"WITH {PARSED_LINES} SELECT * FROM parsed_lines"


def content_day_coverage(
    spark: SparkSession,
    folder: str,
    start_day: str = "20220401",
    end_day: str = "20220510",
) -> DataFrame:
    """Report whether a viewing file is present for each day in the date range."""
    day_range = DayRange.parse(start_day, end_day)
    return raw_lines.day_coverage(Tables(spark, folder).viewing_lines, day_range)


CONTENT_DAY_COVERAGE_SQL = """
WITH days AS (
    SELECT day::DATE AS log_date, strftime(day, '%Y%m%d') || '.json' AS file_name
    FROM generate_series(DATE '2022-04-01', DATE '2022-05-10', INTERVAL 1 DAY) series(day)
)
SELECT log_date, file_name, count(line_id) AS line_count, count(line_id) > 0 AS present,
    (SELECT count(*) FROM days)::INTEGER AS days_requested
FROM days LEFT JOIN content_lines USING (file_name) GROUP BY log_date, file_name
"""


def content_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """List the fields and JSON types in each raw viewing file to detect schema drift."""
    return raw_lines.schema_drift(Tables(spark, folder).viewing_lines)


CONTENT_SCHEMA_DRIFT_SQL = f"""WITH {LINE_OBJECTS}, sources AS (
    SELECT line_id, file_name, document -> '_source' AS source,
        count(*) OVER (PARTITION BY file_name) AS file_lines
    FROM line_objects WHERE json_type(document -> '_source') = 'OBJECT'
), members AS (
    SELECT file_name, file_lines, m.key AS member_name,
        CASE m.type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer'
            WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'fraction'
            ELSE lower(m.type) END AS json_type
    FROM sources, json_each(source) m
    QUALIFY row_number() OVER (PARTITION BY line_id, m.key ORDER BY m.id DESC) = 1
)
SELECT file_name, member_name, json_type, count(*) AS line_count, count(*) / file_lines AS share,
    count(*) OVER (PARTITION BY member_name, json_type) AS files_with
FROM members GROUP BY file_name, member_name, json_type, file_lines
"""


def content_quality_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily viewing records and quality issues that would silently distort the profile."""
    return quality.compute_daily_quality_metrics(Tables(spark, folder).viewing)


CONTENT_QUALITY_DAILY_SQL = f"""WITH {VIEWING}, deliveries AS (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY log_date) AS delivery FROM viewing
)
SELECT log_date, count(*) AS row_count,
    count(*) FILTER (contract IS NULL) AS null_contracts,
    count(*) FILTER (category = 'Error') AS unmapped_rows,
    count(*) FILTER (total_duration IS NULL) AS null_durations,
    count(*) FILTER (total_duration < 0) AS negative_durations,
    count(*) FILTER (
        contract IS NULL OR category = 'Error' OR total_duration IS NULL OR total_duration < 0
    ) AS faulty_rows,
    count(*) FILTER (delivery > 1) AS repeated_rows
FROM deliveries GROUP BY log_date
"""


def content_unmapped_apps(spark: SparkSession, folder: str) -> DataFrame:
    """List unmapped app codes (category Error) so the category mapping can be fixed."""
    return quality.find_unmapped_apps(Tables(spark, folder).viewing)


CONTENT_UNMAPPED_APPS_SQL = f"""WITH {VIEWING}, codes AS (
    SELECT app_name, count(*) AS row_count, count(DISTINCT contract) AS contracts,
        sum(total_duration)::BIGINT AS total_duration,
        min(log_date) AS first_day, max(log_date) AS last_day,
        translate(trim(app_name, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            AS tidied
    FROM viewing WHERE category = 'Error' GROUP BY app_name
)
SELECT * EXCLUDE (tidied), nullif({category_sql("tidied")}, 'Error') AS suggested_category FROM codes
"""


def search_month_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the search log by month: date coverage, volume, keywords and invalid rows."""
    return summarise_months(Tables(spark, folder).searches)


SEARCH_MONTH_INVENTORY_SQL = f"""WITH {SEARCHES}
SELECT year_month, count(DISTINCT log_date)::INTEGER AS days_present,
    (day(last_day(min(log_date))) - count(DISTINCT log_date))::INTEGER AS days_missing,
    count(*) AS searches, count(DISTINCT event_id) AS distinct_events,
    count(DISTINCT user_id) AS users, count(DISTINCT keyword) AS keywords,
    count(*) - count(user_id) AS null_users, count(*) - count(keyword) AS null_keywords,
    count(*) FILTER (searched_at::DATE < log_date) AS late_rows,
    count(*) FILTER (searched_at IS NULL OR searched_at::DATE > log_date) AS bad_clock_rows
FROM searches GROUP BY year_month
"""


def search_arrival_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Count searches by arrival delay in days, to help choose a streaming watermark."""
    return count_arrival_delays(Tables(spark, folder).searches)


SEARCH_ARRIVAL_DELAYS_SQL = f"""WITH {SEARCHES}, delays AS (
    SELECT year_month,
        CASE WHEN searched_at::DATE <= log_date THEN log_date - searched_at::DATE END::INTEGER
            AS days_late
    FROM searches
)
SELECT year_month, days_late, count(*) AS searches, (
    SELECT nullif(count(*) FILTER (other.days_late <= delays.days_late), 0) / count(*)
    FROM delays other WHERE other.year_month = delays.year_month
) AS share_in_time
FROM delays GROUP BY year_month, days_late
"""
