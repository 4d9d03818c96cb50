"""Listing and marker file utilities for any file system Spark supports (local, HDFS, S3, ...)."""

import uuid
from collections.abc import Iterable
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_FINISHED = "_FINISHED"


class MissingInputError(FileNotFoundError):
    """Raised when there is no input for a requested day or month."""


class StorageUsage(NamedTuple):
    files: int
    bytes: int


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``(FileSystem, Path)`` pair for ``path``."""
    context = spark.sparkContext
    hadoop_path = getattr(context._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return sorted file and subfolder names, or an empty list if ``folder`` does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_storage_usage(spark: SparkSession, folders: Iterable[str]) -> StorageUsage:
    """Return the total file count and size under ``folders``, skipping missing folders."""
    paths = (resolve_hadoop_path(spark, folder) for folder in folders)
    summaries = [fs.getContentSummary(path) for fs, path in paths if fs.exists(path)]
    return StorageUsage(
        sum(s.getFileCount() for s in summaries), sum(s.getLength() for s in summaries)
    )


def delete_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or folder. Use only for paths created by the current job."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def entry_name(spark: SparkSession, folder: str) -> Column:
    """Return a column naming the direct child of ``folder`` that each scanned row was read from.

    This is the source file or, for exports made of part files, the enclosing folder.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    depth = fs.makeQualified(hadoop_path).toString().rstrip("/").count("/") + 1
    return F.substring_index(
        F.substring_index("_metadata.file_path", "/", depth + 1), "/", -1
    )


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Never overwrites an existing file."""
    fs, target_path = resolve_hadoop_path(spark, path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.tmp")
    with closing(fs.create(temp_path)) as stream:
        stream.write(text.encode())
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"{path} was written by another run")


def write_completion_marker(spark: SparkSession, folder: str) -> None:
    """Mark a folder as complete. Clusters may disable Spark's own ``_SUCCESS`` marker."""
    write_text(spark, f"{folder}/{_FINISHED}", "finished\n")


def has_completion_marker(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/{_FINISHED}")
