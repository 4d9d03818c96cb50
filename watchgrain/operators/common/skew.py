"""Joins and group totals that do not send a hot key to a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALT_COLUMN = "_salt"
NUM_SALT_BUCKETS = 1024
_SAMPLE_FRACTION = 0.001
_MIN_HOT_KEY_ROWS = 10_000

AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def with_salt(df: DataFrame, *spread_by: str) -> DataFrame:
    """Add :data:`SALT_COLUMN`. It is a deterministic hash, so a retried task yields the same salt."""
    return df.withColumn(
        SALT_COLUMN, F.pmod(F.xxhash64(*spread_by), F.lit(NUM_SALT_BUCKETS))
    )


def has_hot_group(df: DataFrame, *keys: Column | str) -> bool:
    """Return whether any group has more rows than an average shuffle partition.

    This is an estimate. Use it only to choose between two plans that give the same result.
    """
    group_sizes = df.sample(_SAMPLE_FRACTION, seed=0).groupBy(*keys).count()
    max_count, total_count = (
        group_sizes.agg(F.max("count"), F.sum("count")).fillna(0).first()
    )
    return max_count > max(
        _MIN_HOT_KEY_ROWS * _SAMPLE_FRACTION, total_count / _get_shuffle_partitions(df)
    )


def is_skewed(df: DataFrame, key: str) -> bool:
    """Return whether one shuffle by ``key`` sends any task more rows than a two-stage aggregation.

    The first stage shuffles a key once per task that reads it, and the second once in total.
    Like :func:`has_hot_group`, this is an estimate, only for choosing between two plans.
    """
    target_partition = F.pmod(F.hash(key), F.lit(_get_shuffle_partitions(df))).alias(
        "target"
    )
    assignments = df.select(
        key, target_partition, F.spark_partition_id().alias("source")
    )
    sizes = assignments.groupingSets(
        [["target", "source"], ["target"]], "target", "source"
    ).agg(F.count("*").alias("rows"), F.approx_count_distinct(key).alias("keys"))
    tasks = sizes.groupBy("target").agg(
        (F.max("rows") > F.sum("keys")).alias("gets_more")
    )
    return any(task.gets_more for task in tasks.collect())


def with_group_totals(
    df: DataFrame, keys: Sequence[str], spread_by: str, **totals: AggregateSpec
) -> DataFrame:
    """Add group totals to each row, like a window over ``keys`` but for groups of any size.

    Specify each total as ``name=(aggregate, value)`` with an aggregate that can merge its partial
    results: ``F.sum``, ``F.min`` or ``F.max``. Each group is salted by ``spread_by`` into up to
    :data:`NUM_SALT_BUCKETS` buckets. The window sees one row per bucket, and the join key includes
    the salt. Keys must not be null.
    """
    salted = with_salt(df, spread_by)
    subtotals = salted.groupBy(*keys, SALT_COLUMN).agg(
        *(agg_func(value).alias(name) for name, (agg_func, value) in totals.items())
    )
    window = Window.partitionBy(*keys)
    group_totals = subtotals.withColumns(
        {name: agg_func(name).over(window) for name, (agg_func, _) in totals.items()}
    )
    return salted.join(group_totals, [*keys, SALT_COLUMN]).select(*df.columns, *totals)


def join_skewed_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: str | list[str],
    how: str = "left",
    stored: bool = False,
) -> DataFrame:
    """Join a DataFrame with hot keys to a computed lookup table that has one row per key.

    Adaptive query execution splits a hot key only when both sides of the join are plain shuffles.
    The output of a ``groupBy`` on the key is not, so a rebalance hint gives the lookup its own stage.
    Spark then knows its size and broadcasts it if it fits, or else splits the hot key. A lookup
    that is ``stored`` in files needs no such stage, and its size is known before any shuffle.
    """
    return df.join(lookup if stored else lookup.hint("rebalance"), on, how)


def repartition_evenly(df: DataFrame, *spread_by: str) -> DataFrame:
    """Repartition for full parallelism before a step that explodes rows or is expensive per row.

    Adaptive query execution sizes tasks by input bytes, and would give such a step too few.
    ``spread_by`` co-locates equal keys; Spark skips the shuffle if already partitioned that way.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(min(_get_shuffle_partitions(df), 4 * parallelism), *spread_by)


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
