"""Data quality checks and record deduplication for the viewing log.

The checks detect invalid rows that would otherwise silently distort a profile.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchgrain.functions.categories import DEFAULT_RULES, ProfileRules

# The latest version of a record is the maximum over these columns, compared in this order.
_VERSION_ORDER = ("log_date", "total_duration", "contract", "app_name", "device")


def compute_daily_quality_metrics(
    viewing: DataFrame, rules: ProfileRules = DEFAULT_RULES
) -> DataFrame:
    """Count invalid rows and duplicate deliveries of a ``record_id`` for each day."""
    duration = F.col("total_duration")
    violations = {
        "null_contracts": F.col("contract").isNull(),
        "unmapped_rows": rules.mapped_label(F.col("app_name")).isNull(),
        "null_durations": duration.isNull(),
        "negative_durations": duration < 0,
    }
    daily_counts = viewing.groupBy("log_date").agg(
        F.count("*").alias("row_count"),
        *(F.count_if(condition).alias(name) for name, condition in violations.items()),
        F.count_if(F.greatest(*violations.values())).alias("faulty_rows"),
    )
    first_seen = viewing.groupBy("record_id").agg(F.min("log_date").alias("log_date"))
    new_records = first_seen.groupBy("log_date").agg(F.count("*").alias("new_records"))
    duplicate_count = F.col("row_count") - F.coalesce("new_records", F.lit(0))
    joined = daily_counts.join(new_records, "log_date", "left")
    return joined.select(*daily_counts.columns, duplicate_count.alias("repeated_rows"))


def find_unmapped_apps(
    viewing: DataFrame, rules: ProfileRules = DEFAULT_RULES
) -> DataFrame:
    """Return application codes missing from the category mapping, with their viewing totals.

    ``suggested_category`` is set when a code matches the mapping after trimming and uppercasing.
    """
    unmapped = viewing.filter(rules.mapped_label(F.col("app_name")).isNull())
    normalized_code = F.translate(F.trim("app_name"), ascii_lowercase, ascii_uppercase)
    app_stats = unmapped.groupBy("app_name").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("contract").alias("contracts"),
        F.sum("total_duration").alias("total_duration"),
        F.min("log_date").alias("first_day"),
        F.max("log_date").alias("last_day"),
    )
    return app_stats.withColumn(
        "suggested_category", rules.mapped_label(normalized_code)
    )


def with_delivery_metadata(viewing: DataFrame) -> DataFrame:
    """Initialize the ``first_day`` and ``deliveries`` columns for :func:`get_latest_versions`."""
    initial_count = F.lit(1).cast("long")
    return viewing.withColumns(
        {"first_day": F.col("log_date"), "deliveries": initial_count}
    )


def get_latest_versions(records: DataFrame) -> DataFrame:
    """Return the latest version of each ``record_id``, with its first day and delivery count.

    The result can be merged again with new deliveries, regardless of arrival order.
    """
    merged = records.groupBy("record_id").agg(
        F.max(F.struct(*_VERSION_ORDER)).alias("winner"),
        F.min("first_day").alias("first_day"),
        F.sum("deliveries").alias("deliveries"),
    )
    return merged.select("record_id", "winner.*", "first_day", "deliveries")


def find_duplicate_ids(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming record IDs that occur more than once across both inputs."""
    ids = existing.selectExpr("record_id", "false AS arrived").union(
        incoming.selectExpr("record_id", "true")
    )
    is_duplicate = ((F.count("*") > 1) & F.bool_or("arrived")).alias("repeats")
    return (
        ids.groupBy("record_id").agg(is_duplicate).filter("repeats").select("record_id")
    )


def merge_duplicates(records: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Apply :func:`get_latest_versions` only to the records listed in ``duplicate_ids``.

    Nearly all records are unique and pass through without a version comparison.
    """
    # A semi join would filter null IDs out of one branch only. With EXISTS both branches have the
    # same input, so they reuse one scan and one shuffle when the ID set is too large to broadcast.
    records = records.alias("records")
    duplicate_ids = duplicate_ids.alias("repeats")
    same_id = F.col("repeats.record_id") == F.col("records.record_id").outer()
    is_duplicate = duplicate_ids.filter(same_id).exists()
    return records.filter(~is_duplicate).unionByName(
        get_latest_versions(records.filter(is_duplicate))
    )
