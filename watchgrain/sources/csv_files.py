"""CSV readers and writers that round-trip strings losslessly.

By default, Spark trims whitespace, splits rows on embedded newlines and reads empty strings as
null. These readers and writers follow RFC 4180 instead: null is an empty field, an empty string is
``""``, and quotes are escaped by doubling.
"""

import re
import uuid
from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from watchgrain.sources import filesystem
from watchgrain.sources.filesystem import MissingInputError
from watchgrain.sources.partitions import replace_partitions

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # If unset, this defaults to the NUL character, which is then stripped from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_MONTH_ENTRY_PATTERN = r"^(?:year_month=)?([0-9]{6})(?:\.csv)?$"


def write_csv(df: DataFrame, folder: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV, overwriting ``folder``.

    ``single_file`` writes all rows in one task, so use it only for small exports.
    """
    output_df = df.repartition(1) if single_file else df
    output_df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(folder)


def write_monthly_csv(
    df: DataFrame,
    folder: str,
    header: Mapping[str, str],
    single_file: bool = False,
    months: Iterable[str] = (),
) -> None:
    """Write ``df`` as CSV, partitioned into ``year_month=yyyyMM`` folders, in a single job.

    ``header`` maps the columns to write to their CSV header names. Overwrites the months present
    in ``df`` and those in ``months``, even if they have no rows; other partitions are unchanged.
    ``single_file`` writes each month in one task, so use it only for small exports.
    """
    renamed_df = df.select("year_month", *header).toDF("year_month", *header.values())
    output_df = renamed_df.repartition("year_month") if single_file else renamed_df
    replace_partitions(
        output_df, folder, ["year_month"], zip(months), "csv", **_CSV_OPTIONS
    )


def read_csv(
    spark: SparkSession, paths: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read CSV files, failing if a header does not match the schema."""
    # Spark converts unquoted empty fields to the null marker. A unique marker that cannot match
    # real data prevents quoted empty strings from also being read as null.
    null_marker = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS, recursiveFileLookup=True)
    return reader.csv(
        paths,
        nullValue=null_marker,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    )


def list_monthly_csv_paths(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map each month to its path (``yyyyMM``, ``yyyyMM.csv`` or ``year_month=yyyyMM``)."""
    paths: dict[str, str] = {}
    for name in filesystem.list_names(spark, folder):
        if match := re.match(_MONTH_ENTRY_PATTERN, name):
            if match[1] in paths:
                raise ValueError(f"{folder} holds more than one entry for {match[1]}")
            paths[match[1]] = f"{folder}/{name}"
    return dict(sorted(paths.items()))


def read_monthly_csv(
    spark: SparkSession,
    folder: str,
    header: Mapping[str, str],
    months: Collection[str] | None = None,
) -> DataFrame:
    """Read the given months (default: all) as strings, deriving ``year_month`` from the path.

    ``header`` maps the columns to return to their CSV header names.
    """
    if not filesystem.exists(spark, folder):
        raise MissingInputError(f"{folder} does not exist")
    paths = list_monthly_csv_paths(spark, folder)
    if missing := sorted(set(months or ()) - set(paths)):
        raise MissingInputError(f"{folder} has no CSV for {', '.join(missing)}")
    if not paths:
        return spark.createDataFrame([], _build_string_schema(["year_month", *header]))
    selected_paths = [paths[month] for month in sorted(set(months or paths))]
    df = read_csv(spark, selected_paths, _build_string_schema(header.values()))
    month = F.regexp_extract(
        filesystem.entry_name(spark, folder), _MONTH_ENTRY_PATTERN, 1
    )
    return df.select(month, "*").toDF("year_month", *header)


def _build_string_schema(names: Iterable[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])
