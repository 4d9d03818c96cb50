"""Shared common table expressions (CTEs) used to build each query's DuckDB SQL."""

LISTED_GENRES = """(
    'Action', 'Romance', 'Comedy', 'Horror', 'Animation', 'Drama', 'C Drama', 'K Drama',
    'Sports', 'Music', 'Reality Show', 'TV Channel', 'News', 'Other'
)"""


def category_sql(app_name: str) -> str:
    return f"""CASE
        WHEN {app_name} IN ('CHANNEL', 'DSHD', 'KPLUS', 'KPlus', 'APP') THEN 'Truyền Hình'
        WHEN {app_name} IN ('VOD', 'FIMS_RES', 'BHD_RES', 'VOD_RES', 'FIMS', 'BHD', 'DANET')
            THEN 'Phim Truyện'
        WHEN {app_name} = 'SPORT' THEN 'Thể Thao'
        WHEN {app_name} = 'CHILD' THEN 'Thiếu Nhi'
        WHEN {app_name} = 'RELAX' THEN 'Giải Trí'
        ELSE 'Error' END"""


def viewing_cte(source_query: str) -> str:
    """Build the ``viewing`` CTE, which adds month and category columns to ``source_query``."""
    return f"""viewing AS (
    SELECT *, strftime(log_date, '%Y%m') AS year_month, {category_sql("app_name")} AS category
    FROM ({source_query})
)"""


VIEWING = viewing_cte("SELECT record_id, log_date, _source.* FROM content_log")


def profiles_cte(group_keys: str) -> str:
    """Build the ``profiles`` CTE, which aggregates ``viewing`` by ``group_keys``."""
    return f"""category_times AS (
    SELECT {group_keys}, count(DISTINCT log_date)::INTEGER AS active_days,
        sum(total_duration) FILTER (category = 'Truyền Hình')::BIGINT AS television,
        sum(total_duration) FILTER (category = 'Phim Truyện')::BIGINT AS movies,
        sum(total_duration) FILTER (category = 'Thể Thao')::BIGINT AS sports,
        sum(total_duration) FILTER (category = 'Thiếu Nhi')::BIGINT AS kids,
        sum(total_duration) FILTER (category = 'Giải Trí')::BIGINT AS entertainment,
        sum(total_duration) FILTER (category = 'Error')::BIGINT AS unmapped
    FROM viewing GROUP BY {group_keys}
), profiles AS (
    SELECT *,
        CASE WHEN contract IS NULL THEN NULL WHEN active_days >= 15 THEN 'High' ELSE 'Low' END
            AS active,
        CASE greatest(television, movies, sports, kids, entertainment)
            WHEN television THEN 'Truyền Hình' WHEN movies THEN 'Phim Truyện'
            WHEN sports THEN 'Thể Thao' WHEN kids THEN 'Thiếu Nhi'
            WHEN entertainment THEN 'Giải Trí' END AS most_watch,
        concat_ws('-',
            CASE WHEN entertainment IS NOT NULL THEN 'Giải Trí' END,
            CASE WHEN movies IS NOT NULL THEN 'Phim Truyện' END,
            CASE WHEN sports IS NOT NULL THEN 'Thể Thao' END,
            CASE WHEN kids IS NOT NULL THEN 'Thiếu Nhi' END,
            CASE WHEN television IS NOT NULL THEN 'Truyền Hình' END) AS taste
    FROM category_times
)"""


PROFILES = f"{VIEWING}, {profiles_cte('contract')}"
MONTHLY_PROFILES = f"{VIEWING}, {profiles_cte('year_month, contract')}"

SEARCHES = (
    "searches AS (SELECT *, strftime(log_date, '%Y%m') AS year_month FROM search_log)"
)

TOP_KEYWORDS = f"""{SEARCHES}, ranked_keywords AS (
    SELECT year_month, user_id, keyword, count(*) AS total_search,
        row_number() OVER (
            PARTITION BY year_month, user_id ORDER BY count(*) DESC, keyword NULLS FIRST
        )::INTEGER AS keyword_rank
    FROM searches GROUP BY year_month, user_id, keyword
), top_keywords AS (
    SELECT year_month, user_id, keyword AS most_search, total_search
    FROM ranked_keywords WHERE keyword_rank = 1
)"""

INTERESTS = f"""{TOP_KEYWORDS}, interests AS (
    SELECT t.*, coalesce(d.genre, 'Other') AS genre,
        CASE WHEN d.keyword IS NULL THEN 'Other' ELSE d.genre END AS stored_genre
    FROM top_keywords t LEFT JOIN genre_dictionary d ON d.keyword = t.most_search
)"""


def next_month_sql(year_month: str) -> str:
    return f"strftime(strptime({year_month}, '%Y%m') + INTERVAL 1 MONTH, '%Y%m')"


def trend_cte(genre_col: str) -> str:
    """Build the ``trend`` CTE, comparing ``genre_col`` in ``interests`` for June and July 2022."""
    return f"""trend AS (
    SELECT a.user_id, a.most_search AS most_searched_t6, a.{genre_col} AS category_t6,
        b.most_search AS most_searched_t7, b.{genre_col} AS category_t7,
        CASE WHEN a.{genre_col} = b.{genre_col} THEN 'Unchanged' ELSE 'Changed' END AS trending_type,
        CASE WHEN a.{genre_col} = b.{genre_col} THEN 'Unchanged'
            ELSE concat_ws(' - ', a.{genre_col}, b.{genre_col}) END AS previous
    FROM interests a JOIN interests b ON a.user_id = b.user_id
    WHERE a.year_month = '202206' AND b.year_month = '202207'
)"""


TREND = f"{INTERESTS}, {trend_cte('stored_genre')}"


def strict_json_object_sql(text: str) -> str:
    """Build SQL to parse a strict JSON object, else NULL. DuckDB allows NaN and trailing commas."""
    return rf"""CASE WHEN json_valid({text}) AND regexp_matches({text}, '^\s*\{{')
        AND NOT regexp_matches(
            regexp_replace({text}, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}}]|nan|inf')
        THEN {text} END::JSON"""


DECODED_REPLIES = rf"""reply_objects AS (
    SELECT *, {strict_json_object_sql("cut")} AS document
    FROM (SELECT *, regexp_extract(reply, '(?s)\{{.*\}}') AS cut FROM classifier_replies)
), reply_members AS (
    SELECT request_id, m.key AS keyword,
        CASE WHEN m.type = 'VARCHAR' THEN m.value ->> '$' END AS answer
    FROM reply_objects, json_each(document) m
    QUALIFY row_number() OVER (PARTITION BY request_id, m.key ORDER BY m.id DESC) = 1
), asked AS (
    SELECT request_id, requested_at, unnest(list_distinct(keywords)) AS keyword,
        reply IS NULL AS failed, document IS NULL AS unusable
    FROM reply_objects
), decoded AS (
    SELECT request_id, requested_at, keyword, coalesce(answer, 'Other') AS genre,
        CASE WHEN failed THEN 'failed' WHEN unusable THEN 'invalid'
            WHEN answer IS NULL THEN 'unanswered' ELSE 'answered' END AS status
    FROM asked LEFT JOIN reply_members USING (request_id, keyword)
)"""

LATEST_ANSWERS = f"""{DECODED_REPLIES}, latest_answers AS (
    SELECT keyword, last(genre ORDER BY requested_at, request_id) AS genre,
        last(request_id ORDER BY requested_at, request_id) AS request_id,
        count(*) AS answers, count(DISTINCT genre) AS distinct_genres
    FROM decoded WHERE status = 'answered' GROUP BY keyword
)"""

LINE_OBJECTS = f"""line_objects AS (
    SELECT *, {strict_json_object_sql("line_text")} AS document FROM content_lines
)"""

PARSED_LINES = rf"""{LINE_OBJECTS}, judged_lines AS (
    SELECT *, document -> '_source' AS source, source -> 'TotalDuration' AS duration,
        CASE WHEN regexp_full_match(file_name, '[0-9]{{8}}\.json')
            THEN try_strptime(file_name[:8], '%Y%m%d')::DATE END AS log_date,
        CASE WHEN log_date IS NULL THEN 'stray_file'
            WHEN regexp_full_match(line_text, '[ \t]*') THEN 'blank'
            WHEN document IS NULL THEN 'malformed'
            WHEN json_type(source) IS DISTINCT FROM 'OBJECT' THEN 'no_source'
            WHEN coalesce(json_type(duration), 'NULL') = 'NULL' THEN 'ok'
            WHEN json_type(duration) IN ('BIGINT', 'UBIGINT')
                AND try_cast(duration::VARCHAR AS BIGINT) IS NOT NULL THEN 'ok'
            ELSE 'bad_duration' END AS status
    FROM line_objects
), parsed_lines AS (
    SELECT line_id, status, log_date,
        CASE WHEN status = 'ok' THEN source ->> 'Contract' END AS contract,
        CASE WHEN status = 'ok' THEN source ->> 'AppName' END AS app_name,
        CASE WHEN status = 'ok' THEN try_cast(duration::VARCHAR AS BIGINT) END AS total_duration
    FROM judged_lines
)"""

VOCABULARY = """vocabulary AS (
    SELECT keyword, count(*) AS searches FROM search_log WHERE keyword IS NOT NULL GROUP BY keyword
)"""


def match_key_sql(text: str) -> str:
    """Build the SQL expression that normalises ``text`` into a match key.

    DuckDB has no NFD normalisation. Once accents are stripped, only Hangul syllables still need
    decomposing, which is done arithmetically.
    """
    return rf"""array_to_string([
        CASE WHEN unicode(c) BETWEEN 44032 AND 55203
            THEN chr(4352 + (unicode(c) - 44032) // 588)
                || chr(4449 + (unicode(c) - 44032) % 588 // 28)
                || replace(chr(4519 + (unicode(c) - 44032) % 28), chr(4519), '')
            ELSE c END
        FOR c IN regexp_extract_all(
            replace(lower(strip_accents({text})), 'đ', 'd'), '[\p{{L}}\p{{N}}]')
    ] || [''], '')"""


CURRENT_CONTRACTS = """current_contracts AS (
    SELECT user_id, contract FROM account_links WHERE user_id IS NOT NULL AND contract IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY linked_at DESC NULLS LAST, contract) = 1
)"""


def sessions_cte(source_table: str) -> str:
    """Build the ``sessions`` CTE, sessionising ``source_table`` with a 30-minute inactivity gap."""
    return f"""paused AS (
    SELECT *,
        searched_at - lag(searched_at) OVER (PARTITION BY user_id ORDER BY searched_at) AS pause
    FROM {source_table} WHERE user_id IS NOT NULL AND searched_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
        OVER (PARTITION BY user_id ORDER BY searched_at) AS session
    FROM paused
), sessions AS (
    SELECT user_id, min(searched_at) AS session_start, max(searched_at) AS session_end,
        count(*) AS searches, count(DISTINCT keyword) AS keywords,
        first(keyword ORDER BY searched_at, event_id, keyword NULLS FIRST) AS first_keyword,
        last(keyword ORDER BY searched_at, event_id, keyword NULLS FIRST) AS last_keyword
    FROM numbered GROUP BY user_id, session
)"""
