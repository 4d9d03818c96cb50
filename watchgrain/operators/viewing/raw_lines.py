"""Parsing and auditing the raw lines (file_name, line_text) of daily JSON viewing files."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchgrain.functions import strict_json
from watchgrain.functions.binding import let
from watchgrain.functions.dates import DAY_FORMAT, DayRange
from watchgrain.operators.common.projection import with_column_no_pushdown
from watchgrain.operators.common.skew import with_group_totals
from watchgrain.sources import schemas
from watchgrain.sources.scratch import materialize

OK = "ok"
VIEWING_COLUMNS = ("log_date", "contract", "app_name", "total_duration")

# Matches strings that Spark's parser may have coerced from another JSON type, altering their text.
_MAYBE_COERCED_PATTERN = r'\A(?:[\[{"]|-?[0-9]++\.|0\z)'


def parse_file_date() -> Column:
    """Parse the date from ``file_name``; null unless the name is exactly ``yyyyMMdd.json``."""
    name = F.col("file_name")
    is_daily_file = name.rlike(r"\A[0-9]{8}\.json\z")
    return F.when(is_daily_file, F.try_to_date(F.substring(name, 1, 8), DAY_FORMAT))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``status`` and the typed viewing columns to every line, without raising on bad input.

    The status is the first that applies: ``stray_file`` (the file is not named after a valid date),
    ``blank``, ``malformed`` (not exactly one JSON object), ``no_source`` (no ``_source`` object),
    ``bad_duration`` (neither null nor a 64-bit integer), else ``ok``. Only ok lines have values.
    A non-string Contract or AppName is returned as JSON text, preserving numeric literals.
    """
    line = F.col("line_text")
    options = {**strict_json.STRICT_OPTIONS, "columnNameOfCorruptRecord": "_misfit"}
    record = F.from_json(line, f"{schemas.VIEWING_LINE}, _misfit string", options)
    source = F.col("_record._source")
    fields = {
        "contract": source["Contract"],
        "app_name": source["AppName"],
        "total_duration": source["TotalDuration"].try_cast("bigint"),
    }
    parsed = lines.withColumns(
        {"_record": record, "log_date": parse_file_date()}
    ).withColumns(fields)
    parsed = parsed.withColumn("status", _line_status(line, F.col("_record")))

    needs_reparse = F.col("status").isin("no_source", "bad_duration") | (
        F.col("status") == OK
    ) & (
        F.col("contract").rlike(_MAYBE_COERCED_PATTERN)
        | F.col("app_name").rlike(_MAYBE_COERCED_PATTERN)
    )
    parse_result = F.when(needs_reparse, _parse_strict(line)).otherwise(
        F.struct("status", *fields)
    )
    validated = with_column_no_pushdown(parsed, "_read", parse_result)
    status = F.col("_read.status")
    value_columns = (
        F.when(status == OK, F.col("_read")[name]).alias(name) for name in fields
    )
    return validated.select(*lines.columns, status, "log_date", *value_columns)


def get_valid_viewing(lines: DataFrame) -> DataFrame:
    """Return the viewing records parsed from lines with status ``ok``."""
    return parse_lines(lines).filter(F.col("status") == OK).select(*VIEWING_COLUMNS)


def day_coverage(lines: DataFrame, days: DayRange) -> DataFrame:
    """Report the expected file, its line count and whether it exists for each day in the range."""
    expected = days.calendar(lines.sparkSession).withColumn(
        "file_name", F.concat(F.date_format("log_date", DAY_FORMAT), F.lit(".json"))
    )
    line_counts = lines.groupBy("file_name").agg(F.count("*").alias("lines"))
    return expected.join(line_counts, "file_name", "left").select(
        "log_date",
        "file_name",
        F.coalesce("lines", F.lit(0)).alias("line_count"),
        F.col("lines").isNotNull().alias("present"),
        F.lit(len(days)).alias("days_requested"),
    )


def schema_drift(lines: DataFrame) -> DataFrame:
    """Count the members of ``_source`` by file, name and JSON type.

    ``share`` is relative to the file's lines that have a ``_source`` object. ``files_with`` counts
    the files containing that name and type, so a low value indicates a new member or a type change.
    Files have few distinct JSON shapes, so lines are grouped by shape and only shapes are parsed.
    """
    shape = F.col("shape")
    shapes = lines.groupBy(
        "file_name", strict_json.shape(F.col("line_text")).alias("shape")
    ).agg(F.count("*").alias("lines"))
    raw_members = F.when(
        strict_json.is_json_object(shape), strict_json.raw_members(shape, "_source")
    )
    sources = with_column_no_pushdown(shapes, "raw", raw_members).filter(
        F.col("raw").isNotNull()
    )
    members = sources.select(
        "file_name",
        "lines",
        F.posexplode_outer(strict_json.typed_members(F.col("raw"))).alias(
            "position", "member"
        ),
    )
    # Every exploded shape, even one without members, has exactly one first row. Summing over those
    # rows gives the file's line count without a second scan.
    is_first = F.coalesce("position", F.lit(0)) == 0
    counts = members.groupBy(
        "file_name", F.col("member.name").alias("member_name"), "member.json_type"
    ).agg(
        F.sum("lines").alias("line_count"),
        F.sum(F.when(is_first, F.col("lines"))).alias("first_rows"),
    )
    counts = materialize(counts, "member-counts")
    with_totals = with_group_totals(
        counts, ["file_name"], "member_name", file_lines=(F.sum, "first_rows")
    )
    return with_totals.filter(F.col("member_name").isNotNull()).select(
        "file_name",
        "member_name",
        "json_type",
        "line_count",
        (F.col("line_count") / F.col("file_lines")).alias("share"),
        F.count("*")
        .over(Window.partitionBy("member_name", "json_type"))
        .alias("files_with"),
    )


def _line_status(line: Column, record: Column) -> Column:
    source = record["_source"]
    matches_schema = record["_misfit"].isNull()
    # A line that matches the schema closes two objects. If its second closing brace is also its
    # last character, there is no trailing content, so nearly all lines skip the second parse.
    no_trailing_text = (
        F.octet_length(F.substring_index(line, "}", 2)) == F.octet_length(line) - 1
    )
    well_formed = (
        matches_schema & source.isNotNull() & no_trailing_text
    ) | strict_json.is_json_object(line)
    duration_type = F.coalesce(
        F.schema_of_variant(source["TotalDuration"]), F.lit("VOID")
    )
    return (
        F.when(F.col("log_date").isNull(), "stray_file")
        .when(
            ~well_formed,
            F.when(line.rlike(r"\A[ \t]*\z"), "blank").otherwise("malformed"),
        )
        .when(source.isNull(), "no_source")
        .when(matches_schema & duration_type.isin("BIGINT", "VOID"), OK)
        .otherwise("bad_duration")
    )


def _parse_strict(line: Column) -> Column:
    """Return the status and values of a well-formed line.

    This parses the line several times, so it is only used as a fallback for ambiguous lines.
    """

    def parse_source(source: Column) -> Column:
        members = ("Contract", "AppName", "TotalDuration")
        contract, app_name, duration = (
            strict_json.extract_member_literal(source, m) for m in members
        )
        parsed_duration = F.when(
            duration.rlike(r"\A-?[0-9]+\z"), duration.try_cast("bigint")
        )
        status = F.when(duration.isNull() | parsed_duration.isNotNull(), OK).otherwise(
            "bad_duration"
        )
        return F.struct(
            F.when(source.startswith("{"), status)
            .otherwise("no_source")
            .alias("status"),
            let(contract, strict_json.string_or_json).alias("contract"),
            let(app_name, strict_json.string_or_json).alias("app_name"),
            parsed_duration.alias("total_duration"),
        )

    return let(strict_json.extract_member_literal(line, "_source"), parse_source)
