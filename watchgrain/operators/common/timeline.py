"""Skew-safe lag and as-of join over each key's events in time order.

Neither sorts all of a key's events in one task, even if a shared account with a stuck clock gives a
third of all events the same timestamp.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchgrain.functions.dates import MICROS_PER_SECOND, timestamp_ntz_to_micros
from watchgrain.operators.common.ranking import with_running_totals
from watchgrain.operators.common.skew import has_hot_group, join_skewed_lookup
from watchgrain.sources.scratch import materialize

_SLICE_MICROS = 3600 * MICROS_PER_SECOND


def time_bucket(micros: Column, width: int) -> Column:
    """Round a timestamp down to the start of its bucket of ``width`` microseconds."""
    return micros - F.pmod(micros, F.lit(width))


def with_previous(
    events: DataFrame,
    key: str,
    time: str,
    tie_breakers: Sequence[str],
    value: str,
    within_seconds: int,
    name: str,
) -> DataFrame:
    """Add ``name``, the ``value`` of the key's previous event if at most ``within_seconds`` earlier.

    The window is partitioned by key and hourly bucket, with the last events of each bucket copied
    into the next. If even one bucket is too large for a task, the events are range-partitioned
    evenly instead, which costs a second shuffle. Timestamps must not be null.
    """
    lookback_micros = within_seconds * MICROS_PER_SECOND
    width = max(_SLICE_MICROS, lookback_micros)
    timestamped = events.withColumn("_at", timestamp_ntz_to_micros(time))
    event_micros = F.col("_at")
    order_by = ["_at", *tie_breakers]
    event_bucket = time_bucket(event_micros, width)

    if has_hot_group(timestamped, key, event_bucket):
        event = F.struct(*order_by, F.col(value).alias("_value"))
        lagged = with_running_totals(
            _with_partition_id(timestamped),
            [key],
            [*order_by, "_origin"],
            earlier_only=True,
            _last=(F.max, event),
        )
    else:
        buckets = F.array_distinct(
            F.array(event_bucket, time_bucket(event_micros + lookback_micros, width))
        )
        window = Window.partitionBy(key, "_slice").orderBy(*order_by)
        lagged = (
            timestamped.withColumn("_slice", F.explode(buckets))
            .withColumn(
                "_last",
                F.lag(F.struct(event_micros, F.col(value).alias("_value"))).over(
                    window
                ),
            )
            .filter(F.col("_slice") == event_bucket)
        )
    previous_value = F.when(
        event_micros - F.col("_last._at") <= lookback_micros, F.col("_last._value")
    )
    return lagged.select(*events.columns, previous_value.alias(name))


def as_of_join(
    events: DataFrame,
    changes: DataFrame,
    key: str,
    event_time: str,
    change_time: str,
    value: str,
) -> DataFrame:
    """Add to each event the ``value`` of its key's latest change at or before it, or null if none.

    Most events fall after their key's last change or before its first, and are resolved by a lookup
    with one row per key. The rest are unioned and sorted with the changes instead of joined to them,
    so the work stays linear when a key has many of both. ``changes`` must have no nulls and at most
    one row per key and timestamp.
    """
    change = F.struct(F.col(change_time).alias("at"), F.col(value).alias("value"))
    changes = materialize(changes.select(key, change.alias("_change")), "changes")
    change_bounds = changes.groupBy(key).agg(
        F.min("_change.at").alias("_first_at"), F.max("_change").alias("_latest")
    )
    is_after = F.col(event_time) >= F.col("_latest.at")
    is_between = (F.col(event_time) >= F.col("_first_at")) & ~is_after
    outside_events = join_skewed_lookup(events, change_bounds, key).filter(
        ~is_between.eqNullSafe(True)
    )

    multi_change_keys = change_bounds.filter(F.col("_first_at") < F.col("_latest.at"))
    between_events = (
        join_skewed_lookup(events, multi_change_keys, key, "inner")
        .filter(is_between)
        .select(*events.columns)
    )
    # Changes have a null _origin, so they sort before events with the same timestamp.
    timeline = _with_partition_id(between_events).unionByName(
        changes.withColumn(event_time, F.col("_change.at")), allowMissingColumns=True
    )
    order_by = [event_time, F.asc_nulls_first("_origin")]
    forward_filled = with_running_totals(
        timeline, [key], order_by, _latest=(F.max, "_change")
    )

    output_cols = [
        *events.columns,
        F.when(is_after, F.col("_latest.value")).alias(value),
    ]
    return outside_events.select(output_cols).union(
        forward_filled.dropna(subset="_origin").select(output_cols)
    )


def _with_partition_id(events: DataFrame) -> DataFrame:
    """Add each row's source partition id, so even exact duplicates can be split across ranges."""
    return events.withColumn("_origin", F.spark_partition_id())
