"""Intermediate tables stored in the cluster's shared checkpoint directory.

Like Spark's own checkpoints, they survive executor loss. Tables created in a :func:`scratch_scope`
are deleted when it exits; all others are subject to the directory's retention policy.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from watchgrain.sources import filesystem

_scoped_scratch_folders: ContextVar[list[str]] = ContextVar("scratch folders")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver JVM (``local[n]``) rather than on a cluster."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def generate_scratch_path(spark: SparkSession, name: str) -> str:
    """A path that nothing has used yet, under ``spark.checkpoint.dir``."""
    path = f"{_get_checkpoint_root(spark)}/watchgrain/{name}-{uuid.uuid4().hex}"
    _scoped_scratch_folders.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the paths that :func:`generate_scratch_path` returned in this scope.

    Results may read from those paths, so write them out before the scope exits.
    """
    scratch_paths: list[str] = []
    token = _scoped_scratch_folders.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for path in scratch_paths:
            filesystem.delete_path(spark, path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a scratch path as Parquet and read it back.

    This truncates the lineage and gives the planner accurate size statistics, so later joins
    broadcast the result only if it is actually small.
    """
    spark = df.sparkSession
    path = generate_scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_count(df: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Return the result of :func:`materialize` and its row count, read from Parquet metadata.

    An ``Observation`` would avoid the small count job, but in Spark 4.1 it leaves the session
    unable to serialise MLlib models.
    """
    materialized_df = materialize(df, name)
    return materialized_df, materialized_df.count()


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        # In local mode all tasks share this directory, and Spark deletes it when the session ends.
        root = f"file://{SparkFiles.getRootDirectory()}"
    return root.rstrip("/")
