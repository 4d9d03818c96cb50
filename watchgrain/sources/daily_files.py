"""Readers for daily exports. Each day has one date-named entry: a file or a folder of part files.

The requested days are read in a single scan, and no other days are opened.
"""

import logging
import re
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from watchgrain.functions.dates import DAY_FORMAT, DayRange, parse_day, parse_month
from watchgrain.sources import filesystem, schemas
from watchgrain.sources.filesystem import MissingInputError
from watchgrain.sources.parquet_tables import create_empty_df
from watchgrain.sources.tables import flatten_viewing

log = logging.getLogger(__name__)

# Search entry names start with the month, usually followed by the day.
_MONTH_AND_DAY_PATTERN = r"^([0-9]{6})(?:[-_]?([0-9]{2}))?"
_TEMP_FILE_PATTERN = r"\.(?:tmp|partial|_COPYING_)$"
# By default, a stream silently skips files over a week older than the newest file it has seen.
_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def viewing_file_name(day: date) -> str:
    return f"{day:%Y%m%d}.json"


def list_visible_names(spark: SparkSession, folder: str) -> set[str]:
    """List entry names in ``folder``, excluding the marker and hidden files that Spark ignores."""
    return {
        name for name in filesystem.list_names(spark, folder) if name[0] not in "._"
    }


def read_viewing_lines(
    spark: SparkSession,
    folder: str,
    days: DayRange | None = None,
    missing_ok: bool = False,
) -> DataFrame:
    """Read raw lines from daily ``yyyyMMdd.json`` entries as ``file_name`` and ``line_text``.

    If ``days`` is given, every day must have an entry unless ``missing_ok`` is set. Otherwise, all
    entries are read, including those with unexpected names, so they can be audited or quarantined.
    """
    names = list_visible_names(spark, folder)
    requested = names if days is None else set(map(viewing_file_name, days.days()))
    if not missing_ok and (requested - names or not names):
        missing = ", ".join(sorted(requested - names)) or "viewing files"
        raise MissingInputError(f"{folder} lacks {missing}")
    if not requested & names:
        return spark.createDataFrame([], "file_name string, line_text string")
    # Unexpected names may contain glob characters, so never pass them to Spark as paths.
    paths = (
        [f"{folder}/{name}" for name in sorted(requested & names)] if days else [folder]
    )
    text_df = spark.read.text(paths, recursiveFileLookup=True)
    return _select_lines_with_file_name(text_df, filesystem.entry_name(spark, folder))


def stream_viewing_lines(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream raw lines from ``.json`` entries in ``folder``, like :func:`read_viewing_lines`.

    Other files are never opened, so partial files and files awaiting a rename are safely ignored.
    """
    text_df = _create_stream_reader(spark, options).text(
        folder, recursiveFileLookup=True
    )
    lines_df = _select_lines_with_file_name(
        text_df, filesystem.entry_name(spark, folder)
    )
    return lines_df.filter(F.col("file_name").endswith(".json"))


def stream_viewing_records(
    spark: SparkSession, folder: str, **options: str
) -> DataFrame:
    """Stream parsed viewing records from Parquet files in ``folder``."""
    reader = _create_stream_reader(spark, options).schema(schemas.CONTENT_LOG)
    return flatten_viewing(reader.parquet(folder, recursiveFileLookup=True))


def stream_search_records(
    spark: SparkSession, folder: str, **options: str
) -> DataFrame:
    """Stream search records from Parquet files in ``folder`` that include a ``log_date`` column."""
    reader = _create_stream_reader(spark, options).schema(schemas.SEARCH_LOG)
    return reader.parquet(folder, recursiveFileLookup=True)


def list_search_entries_by_month(
    spark: SparkSession, folder: str, any_ending: bool = False
) -> dict[str, list[str]]:
    """Group search entry names by their ``yyyyMM`` prefix, in ascending order.

    Names with an invalid day or a temporary file suffix are skipped unless ``any_ending`` is set.
    Names without a valid month are always skipped. Every skipped name is logged.
    """
    entries_by_month: dict[str, list[str]] = {}
    for name in sorted(list_visible_names(spark, folder)):
        if _is_search_entry(name, any_ending):
            entries_by_month.setdefault(name[:6], []).append(name)
        else:
            log.warning(
                "passing over %s/%s, which is not named like a search entry",
                folder,
                name,
            )
    return entries_by_month


def read_searches(
    spark: SparkSession,
    folder: str,
    months: Collection[str] | None = None,
    user_id_type: str | None = None,
) -> DataFrame:
    """Read the Parquet search entries for the given months (default: all) and add ``log_date``.

    The date is parsed from the entry name, defaulting to the first of the month if it has no day.
    """
    entries = list_search_entries_by_month(spark, folder)
    if missing := sorted(set(months or ()) - set(entries)):
        raise MissingInputError(f"{folder} has no searches for {', '.join(missing)}")
    if not entries:
        raise MissingInputError(f"{folder} holds no daily search entries")
    names = sorted(name for month in set(months or entries) for name in entries[month])
    return _with_log_date(read_search_entries(spark, folder, names, user_id_type))


def read_search_entries(
    spark: SparkSession,
    folder: str,
    names: Collection[str],
    user_id_type: str | None = None,
) -> DataFrame:
    """Read the named entries, adding ``entry_name`` and casting ``user_id`` to string.

    Columns are resolved by name, so their order may vary between days. The ``user_id`` type may
    also vary, unless ``user_id_type`` is given, which avoids inspecting each entry's schema.
    """

    def infer_type(name: str) -> str:
        entry_df = spark.read.parquet(f"{folder}/{name}", recursiveFileLookup=True)
        return dict(entry_df.dtypes).get("user_id", "string")

    # Escape glob characters so that Spark treats the names literally.
    names = [re.sub(r"[][{}*?\\]", r"\\\g<0>", name) for name in names]
    with ThreadPoolExecutor() as pool:
        types = (
            [user_id_type] * len(names)
            if user_id_type
            else list(pool.map(infer_type, names))
        )
    dfs = (
        [create_empty_df(spark, f"{schemas.SEARCH_ENTRY}, entry_name string")]
        if not names
        else []
    )
    for dtype in sorted(set(types)):
        paths = [
            f"{folder}/{name}"
            for name, id_type in zip(names, types)
            if id_type == dtype
        ]
        df = spark.read.schema(_build_search_entry_schema(dtype)).parquet(
            *paths, recursiveFileLookup=True
        )
        dfs.append(_with_entry_name(df, folder))
    return reduce(DataFrame.union, dfs)


def stream_searches(
    spark: SparkSession, folder: str, user_id_type: str = "string", **options: str
) -> DataFrame:
    """Stream searches, like :func:`read_searches`. Skipped names are logged on each call."""
    list_search_entries_by_month(spark, folder)
    reader = _create_stream_reader(spark, options).schema(
        _build_search_entry_schema(user_id_type)
    )
    entries_df = _with_entry_name(
        reader.parquet(folder, recursiveFileLookup=True), folder
    )
    searches_df = _with_log_date(
        entries_df.filter(~F.col("entry_name").rlike(_TEMP_FILE_PATTERN))
    )
    return searches_df.filter(F.col("log_date").isNotNull())


def _create_stream_reader(
    spark: SparkSession, options: dict[str, str]
) -> DataStreamReader:
    return spark.readStream.options(**_MAX_FILE_AGE_OPTIONS | options)


def _is_search_entry(name: str, any_ending: bool) -> bool:
    try:
        parse_month(name[:6])
        if not any_ending:
            parse_day(
                "".join(re.match(_MONTH_AND_DAY_PATTERN, name).groups(default="01"))
            )
    except ValueError:
        return False
    return any_ending or not re.search(_TEMP_FILE_PATTERN, name)


def _build_search_entry_schema(user_id_type: str) -> str:
    return schemas.SEARCH_ENTRY.replace("user_id string", f"user_id {user_id_type}")


def _select_lines_with_file_name(text_df: DataFrame, entry_name: Column) -> DataFrame:
    return text_df.select(
        entry_name.alias("file_name"), F.col("value").alias("line_text")
    )


def _with_entry_name(df: DataFrame, folder: str) -> DataFrame:
    name = filesystem.entry_name(df.sparkSession, folder)
    # Plus signs are literal in URL paths, so escape them to avoid decoding them as spaces.
    decoded = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return df.withColumns(
        {"user_id": F.col("user_id").cast("string"), "entry_name": decoded}
    )


def _with_log_date(entries_df: DataFrame) -> DataFrame:
    month, day = (
        F.regexp_extract("entry_name", _MONTH_AND_DAY_PATTERN, group)
        for group in (1, 2)
    )
    log_date = F.try_to_date(
        F.substring(F.concat(month, day, F.lit("01")), 1, 8), DAY_FORMAT
    )
    return entries_df.select(
        "event_id",
        log_date.alias("log_date"),
        "searched_at",
        "user_id",
        "keyword",
        "platform",
    )
