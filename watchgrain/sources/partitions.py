"""Helpers for selectively overwriting output partitioned by day or month."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from watchgrain.sources import filesystem


def get_partition_values(rows: DataFrame, column: str) -> list:
    """Collect the sorted, distinct, non-null values of a partition column.

    Use only for low-cardinality columns such as days or months, never for keys.
    """
    return sorted(
        row[0] for row in rows.select(column).distinct().collect() if row[0] is not None
    )


def replace_partitions(
    rows: DataFrame,
    folder: str,
    columns: Sequence[str],
    covered: Iterable[Sequence] = (),
    file_format: str = "parquet",
    **options: str | bool,
) -> None:
    """Overwrite the partitions present in ``rows``, leaving other partitions unchanged.

    ``covered`` lists the partition values for which ``rows`` is the complete result. These
    partitions are overwritten even if they receive no rows, so they do not retain stale data.
    """
    spark = rows.sparkSession
    paths = (
        "/".join([folder, *map("{}={}".format, columns, values)]) for values in covered
    )
    existing_files = {path: filesystem.list_names(spark, path) for path in paths}

    writer = rows.write.partitionBy(*columns).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.save(folder, file_format, "overwrite", **options)
    for path, file_names in existing_files.items():
        if file_names and filesystem.list_names(spark, path) == file_names:
            rows.drop(*columns).limit(0).write.save(
                path, file_format, "overwrite", **options
            )
