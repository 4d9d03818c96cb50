"""Turn daily viewing and search logs into customer profiles, genres and interest trends."""

import inspect
import logging
import os
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from watchgrain.functions.dates import DayRange
from watchgrain.jobs import (
    content_profile,
    incremental,
    ingest,
    interest_trend,
    keyword_genre,
    maintenance,
    search_ingest,
    search_to_trend,
    top_keyword,
    trend_correction,
)
from watchgrain.learning.keyword_genre import KeywordGenreModel
from watchgrain.operators.search import classifiers
from watchgrain.operators.viewing.raw_lines import day_coverage, get_valid_viewing
from watchgrain.plans.catalog import QUERIES
from watchgrain.session import get_or_create_session
from watchgrain.sources import daily_files, schemas
from watchgrain.sources.csv_files import write_csv
from watchgrain.sources.database import Database
from watchgrain.sources.filesystem import MissingInputError
from watchgrain.sources.hosted_model import ChatModel
from watchgrain.sources.merged_table import MergedTable
from watchgrain.sources.parquet_tables import overwrite_table
from watchgrain.sources.scratch import scratch_scope
from watchgrain.sources.tables import flatten_viewing
from watchgrain.streaming.event_time import (
    HourlyGenres,
    SearchSessions,
    TrendingKeywords,
)
from watchgrain.streaming.searches import DistinctSearches, InterestTrend
from watchgrain.streaming.viewing import HighActivityAlerts, MonthlyProfiles

# Read secrets from the environment so they never appear on the command line.
_DB_CREDENTIAL_ENV_VARS = {
    "user": "WATCHGRAIN_DB_USER",
    "password": "WATCHGRAIN_DB_PASSWORD",
}
_MODEL_KEY_ENV_VAR = "WATCHGRAIN_MODEL_KEY"

_USER_ID_TYPES = ("string", "bigint")

_STREAMS = {
    "profiles": (MonthlyProfiles, daily_files.stream_viewing_lines),
    "activity-alerts": (HighActivityAlerts, daily_files.stream_viewing_records),
    "distinct-searches": (DistinctSearches, daily_files.stream_searches),
    "interest-trend": (InterestTrend, daily_files.stream_searches),
    "hourly-genres": (HourlyGenres, daily_files.stream_searches),
    "sessions": (SearchSessions, daily_files.stream_searches),
    "trending-keywords": (TrendingKeywords, daily_files.stream_searches),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. Invalid arguments or missing input exit with status 2 and a short error."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("watchgrain").setLevel(logging.INFO)
    spark = spark or get_or_create_session(f"watchgrain {args.command}", args.web_ui)
    try:
        with scratch_scope(spark):
            args.run(spark, args)
    except (MissingInputError, ValueError, AnalysisException) as error:
        if (
            isinstance(error, AnalysisException)
            and error.getCondition() != "PATH_NOT_FOUND"
        ):
            raise
        print(f"watchgrain: {error}", file=sys.stderr)
        return 2
    except keyword_genre.NoAnswersError as error:
        print(f"watchgrain: {error}", file=sys.stderr)
        return 1
    return 0


def _content_profile(spark: SparkSession, args: Namespace) -> None:
    """Build contract profiles from daily JSON viewing files and publish to CSV and a database."""
    content_profile.run(
        spark,
        args.input,
        args.start,
        args.end,
        args.output,
        **_build_publish_options(args),
    )


def _top_keywords(spark: SparkSession, args: Namespace) -> None:
    """Find each user's top keyword in daily Parquet search logs; write one CSV folder per month."""
    options = {
        name: getattr(args, name) for name in ("months", "single_file", "user_id_type")
    }
    top_keyword.run(spark, args.input, args.output, **options)


def _keyword_genres(spark: SparkSession, args: Namespace) -> None:
    """Enrich monthly top-keyword CSVs with genres from a model or a dictionary."""
    keyword_genre.run(
        spark,
        args.input,
        args.output,
        _build_classifier(spark, args),
        args.batch_size,
        args.max_calls,
        months=args.months,
        cache=incremental.GenreCache(spark, args.cache) if args.cache else None,
        listed_genres_only=args.listed_genres_only,
        require_answers=args.require_answers,
        single_file=args.single_file,
    )


def _interest_trend(spark: SparkSession, args: Namespace) -> None:
    """Detect user interest changes in monthly genre CSVs and publish to CSV and a database."""
    interest_trend.run(
        spark, args.input, args.months, args.output, **_build_publish_options(args)
    )


def _search_to_trend(spark: SparkSession, args: Namespace) -> None:
    """Build the interest trend from daily search logs and recorded model calls (resumable)."""
    searches = daily_files.read_searches(spark, args.input, args.months)
    calls = spark.read.schema(schemas.CLASSIFIER_REPLIES).parquet(args.calls)
    search_to_trend.run(
        searches,
        calls,
        args.months,
        args.stages,
        args.output,
        **_build_publish_options(args),
    )


def _correct_trend(spark: SparkSession, args: Namespace) -> None:
    """Apply manual genre labels to a stored trend and list the affected users."""
    trend = trend_correction.StoredTrend(spark, args.output, args.months)
    trend.start(spark.read.parquet(args.input))
    trend.correct(spark.read.schema(schemas.KEYWORD_LABELS).parquet(args.labels))


def _coverage(spark: SparkSession, args: Namespace) -> None:
    """Show which days in a date range have a viewing file, with line counts."""
    days = DayRange.parse(args.start, args.end)
    lines = daily_files.read_viewing_lines(spark, args.input, days, missing_ok=True)
    day_coverage(lines, days).orderBy("log_date").show(len(days), truncate=False)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest daily JSON viewing files into a typed, day-partitioned table; quarantine bad lines."""
    if bool(args.start) != bool(args.end):
        raise ValueError("give both --start and --end, or neither")
    days = DayRange.parse(args.start, args.end) if args.start else None
    lines = daily_files.read_viewing_lines(spark, args.input, days)
    ingest.run(lines, args.output, days.days() if days else None)


def _ingest_searches(spark: SparkSession, args: Namespace) -> None:
    """Ingest search exports of any naming or user ID type into a typed, month-partitioned table."""
    search_ingest.run(spark, args.input, args.output)


def _load_profiles(spark: SparkSession, args: Namespace) -> None:
    """Add or replace days in a stored profile table from JSON viewing files."""
    days = DayRange.parse(args.start, args.end)
    viewing = get_valid_viewing(daily_files.read_viewing_lines(spark, args.input, days))
    incremental.ProfileTable(spark, args.output).load(
        args.load_id, viewing, days.days()
    )


def _load_records(spark: SparkSession, args: Namespace) -> None:
    """Upsert Parquet viewing records into a stored table of their latest versions."""
    table = incremental.RecordTable(spark, args.output)
    table.load(args.load_id, _read_records(spark, args))
    if args.settle:
        table.settle()


def _load_history(spark: SparkSession, args: Namespace) -> None:
    """Merge one month of Parquet viewing records into the stored profile history."""
    incremental.ProfileHistory(spark, args.output).merge_month(
        args.month, _read_records(spark, args)
    )


def _load_genres(spark: SparkSession, args: Namespace) -> None:
    """Merge recorded model calls into the genre cache."""
    calls = spark.read.schema(schemas.CLASSIFIER_REPLIES).parquet(args.input)
    incremental.GenreCache(spark, args.output).load(args.load_id, calls)


def _refresh_top_keywords(spark: SparkSession, args: Namespace) -> None:
    """Recompute monthly partitions of a stored top-keyword table from the daily search logs."""
    searches = daily_files.read_searches(spark, args.input, args.months)
    incremental.TopKeywordTable(spark, args.output).refresh(
        args.run_no, searches, args.months
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table as daily files land in a folder."""
    job_cls, source = _STREAMS[args.name]
    lookups = (
        [_dictionary(spark, args)] if job_cls in (InterestTrend, HourlyGenres) else []
    )
    source_args = [args.user_id_type] if source is daily_files.stream_searches else []
    job_cls(spark, args.output, *lookups).run(
        source(spark, args.input, *source_args), args.every
    )


def _maintain(spark: SparkSession, args: Namespace) -> None:
    """Compact a stored table's small files and print its obsolete paths."""
    report = maintenance.run(
        MergedTable.open(spark, args.input), args.file_mb << 20, args.keep
    )
    for path in report.obsolete:
        print(path)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over a folder of tables and show or save the result."""
    query = QUERIES[args.name]
    raw_options = {
        name: getattr(args, name, None) for name in _get_query_options(query)
    }
    if "model" in raw_options:
        raw_options["model"] = _build_chat_model(args)
    options = {name: value for name, value in raw_options.items() if value}
    _output_result(query(spark, args.tables, **options), args)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Show or save the current snapshot of a table updated by incremental loads or a stream."""
    _output_result(MergedTable.open(spark, args.input).read(), args)


def _output_result(result: DataFrame, args: Namespace) -> None:
    if args.parquet:
        overwrite_table(result, args.parquet)
    elif args.csv:
        write_csv(result, args.csv)
    else:
        result.show(truncate=40)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="watchgrain", description=__doc__)
    parser.add_argument(
        "--web-ui", action="store_true", help="serve Spark's web page meanwhile"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(name: str, handler: Callable, *path_options: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True, metavar="PATH")
        return subparser

    _add_batch_commands(add_command)
    _add_incremental_commands(add_command)
    _add_query_command(add_command("query", _query))
    _add_output_args(add_command("export", _export, "input"))
    return parser


def _add_batch_commands(add_command: Callable[..., ArgumentParser]) -> None:
    parser = add_command("content-profile", _content_profile, "input", "output")
    _add_date_range_args(parser)
    _add_publish_args(parser, content_profile.TABLE)

    parser = add_command("top-keywords", _top_keywords, "input", "output")
    parser.add_argument(
        "--user-id-type", choices=_USER_ID_TYPES, help="as stored; else looked up"
    )
    _add_months_arg(parser)
    _add_single_file_arg(parser)

    parser = add_command("keyword-genres", _keyword_genres, "input", "output")
    _add_months_arg(parser)
    _add_single_file_arg(parser)
    _add_model_args(parser)
    offline_group = parser.add_mutually_exclusive_group()
    offline_group.add_argument(
        "--trained-model", metavar="PATH", help="answer from this saved model"
    )
    offline_group.add_argument(
        "--dictionary", metavar="PATH", help="answer from this table"
    )
    parser.add_argument(
        "--fuzzy", action="store_true", help="let the dictionary forgive spelling"
    )
    parser.add_argument(
        "--cache", metavar="PATH", help="keep answers here and never ask twice"
    )
    parser.add_argument("--batch-size", type=int, default=classifiers.BATCH_SIZE)
    parser.add_argument(
        "--max-calls", type=int, default=classifiers.MAX_CONCURRENT_CALLS
    )
    parser.add_argument("--listed-genres-only", action="store_true")
    parser.add_argument(
        "--require-answers", action="store_true", help="stop if every call fails"
    )

    parser = add_command("interest-trend", _interest_trend, "input", "output")
    _add_months_arg(parser)
    _add_publish_args(parser, interest_trend.TABLE)

    parser = add_command(
        "search-to-trend", _search_to_trend, "input", "calls", "stages", "output"
    )
    _add_months_arg(parser, required=True)
    _add_publish_args(parser, interest_trend.TABLE)

    parser = add_command("correct-trend", _correct_trend, "input", "labels", "output")
    _add_months_arg(parser, required=True)

    add_command("ingest-searches", _ingest_searches, "input", "output")
    _add_date_range_args(add_command("coverage", _coverage, "input"))
    _add_date_range_args(
        add_command("ingest", _ingest, "input", "output"), required=False
    )


def _add_incremental_commands(add_command: Callable[..., ArgumentParser]) -> None:
    profiles_parser = add_command("load-profiles", _load_profiles, "input", "output")
    _add_date_range_args(profiles_parser)
    records_parser = add_command("load-records", _load_records, "input", "output")
    records_parser.add_argument(
        "--settle", action="store_true", help="then drop the replaced versions"
    )
    genres_parser = add_command("load-genres", _load_genres, "input", "output")
    for parser in (profiles_parser, records_parser, genres_parser):
        parser.add_argument(
            "--load-id", required=True, help="a load with a known id is skipped"
        )

    parser = add_command("load-history", _load_history, "input", "output")
    parser.add_argument("--month", required=True, metavar="yyyyMM")

    parser = add_command(
        "refresh-top-keywords", _refresh_top_keywords, "input", "output"
    )
    _add_months_arg(parser)
    parser.add_argument("--run-no", required=True, type=int)

    parser = add_command("stream", _stream, "input", "output")
    parser.add_argument("name", choices=_STREAMS)
    parser.add_argument(
        "--dictionary", metavar="PATH", help="for the streams that report genres"
    )
    parser.add_argument(
        "--every", help='keep running, e.g. "10 minutes"; else stop when caught up'
    )
    parser.add_argument(
        "--user-id-type", choices=_USER_ID_TYPES, default="string", help="as stored"
    )

    parser = add_command("maintain", _maintain, "input")
    parser.add_argument(
        "--file-mb", type=int, default=maintenance.TARGET_FILE_BYTES >> 20
    )
    parser.add_argument(
        "--keep", type=int, default=2, help="how many commits readers may still use"
    )


def _add_query_command(parser: ArgumentParser) -> None:
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="name")
    for name, query in QUERIES.items():
        doc = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("--tables", required=True, metavar="PATH")
        _add_output_args(subparser)
        for option in _get_query_options(query):
            if option == "model":
                _add_model_args(subparser)
            elif option == "months":
                _add_months_arg(subparser)
            elif option in ("month", "start_day", "end_day", "output"):
                subparser.add_argument(f"--{option.replace('_', '-')}")


def _add_output_args(parser: ArgumentParser) -> None:
    output_group = parser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--parquet", metavar="PATH", help="replace this folder by the result"
    )
    output_group.add_argument(
        "--csv", metavar="PATH", help="replace this folder by the result"
    )


def _add_date_range_args(parser: ArgumentParser, required: bool = True) -> None:
    parser.add_argument("--start", required=required, metavar="yyyyMMdd")
    parser.add_argument("--end", required=required, metavar="yyyyMMdd", help="included")


def _add_months_arg(parser: ArgumentParser, required: bool = False) -> None:
    parser.add_argument("--months", nargs="+", required=required, metavar="yyyyMM")


def _add_single_file_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--single-file", action="store_true", help="one CSV file; small data only"
    )


def _add_publish_args(parser: ArgumentParser, default_table: str) -> None:
    _add_single_file_arg(parser)
    env_vars = " and ".join(_DB_CREDENTIAL_ENV_VARS.values())
    parser.add_argument(
        "--jdbc-url", help=f"also write a database table; logs in with {env_vars}"
    )
    parser.add_argument("--table", default=default_table)
    parser.add_argument(
        "--mode", default="overwrite", choices=["overwrite", "append", "error"]
    )


def _add_model_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--model-url",
        help=f"a chat-completions endpoint; its key is {_MODEL_KEY_ENV_VAR}",
    )
    parser.add_argument("--model", help="the name of the model at that endpoint")


def _get_query_options(query: Callable) -> list[str]:
    return list(inspect.signature(query).parameters)[2:]


def _build_publish_options(args: Namespace) -> dict:
    credentials = {
        key: os.environ[name]
        for key, name in _DB_CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    return {
        "database": Database(args.jdbc_url, credentials) if args.jdbc_url else None,
        "table": args.table,
        "mode": args.mode,
        "single_file": args.single_file,
    }


def _build_classifier(spark: SparkSession, args: Namespace) -> classifiers.Classifier:
    if args.trained_model:
        return KeywordGenreModel.load(args.trained_model)
    if args.dictionary:
        return classifiers.DictionaryClassifier(_dictionary(spark, args), args.fuzzy)
    return classifiers.RemoteClassifier(_build_chat_model(args))


def _build_chat_model(args: Namespace) -> ChatModel:
    if not (args.model_url and args.model and _MODEL_KEY_ENV_VAR in os.environ):
        raise ValueError(
            f"a hosted model needs --model-url, --model and {_MODEL_KEY_ENV_VAR}"
        )
    return ChatModel(args.model_url, args.model, os.environ[_MODEL_KEY_ENV_VAR])


def _dictionary(spark: SparkSession, args: Namespace) -> DataFrame:
    if not args.dictionary:
        raise ValueError("this job needs --dictionary")
    return spark.read.schema(schemas.GENRE_DICTIONARY).parquet(args.dictionary)


def _read_records(spark: SparkSession, args: Namespace) -> DataFrame:
    return flatten_viewing(spark.read.schema(schemas.CONTENT_LOG).parquet(args.input))
