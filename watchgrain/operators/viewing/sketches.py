"""Approximate audience metrics computed from bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchgrain.functions.categories import DEFAULT_RULES, ProfileRules
from watchgrain.functions.dates import week_start, year_month
from watchgrain.operators.viewing.profile import drop_null_contracts
from watchgrain.operators.viewing.reports import ALL


def daily_audience_sketches(
    viewing: DataFrame, precision: int = 14, rules: ProfileRules = DEFAULT_RULES
) -> DataFrame:
    """Build a HyperLogLog sketch of the contracts for each day and category.

    At the default precision a sketch uses at most 16 KiB and has a standard error of 0.8%.
    """
    # Hash contracts first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("contract"), precision)
    groups = drop_null_contracts(viewing).groupBy("log_date", rules.category())
    return groups.agg(F.count("*").alias("row_count"), sketch.alias("sketch"))


def audience_rollup(sketches: DataFrame) -> DataFrame:
    """Estimate distinct contracts per day, week, month and overall from daily sketches."""
    period_starts = {
        "day": F.col("log_date"),
        "week": week_start(),
        "month": F.trunc("log_date", "month"),
        "all": F.lit(None).cast("date"),
    }
    periods = (
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    )
    return (
        sketches.withColumn("category", F.explode(F.array("category", F.lit(ALL))))
        .select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start", "category")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("contracts"),
        )
    )


def duration_quantiles(
    viewing: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 2000,
    rules: ProfileRules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate percentiles of monthly watch time per contract for each category.

    The relative rank error is ``1 / accuracy``.
    """
    with_duration = drop_null_contracts(viewing).filter(
        F.col("total_duration").isNotNull()
    )
    totals = with_duration.groupBy(year_month(), rules.category(), "contract").agg(
        F.sum("total_duration").alias("time")
    )
    quantiles = totals.groupBy("year_month", "category").agg(
        F.count("*").alias("contracts"),
        F.percentile_approx("time", [pct / 100 for pct in percentiles], accuracy).alias(
            "quantiles"
        ),
    )
    percentile_map = F.map_from_arrays(F.lit(list(percentiles)), "quantiles")
    exploded = quantiles.select(
        "*", F.explode(percentile_map).alias("pct", "total_duration")
    )
    return exploded.select(
        "year_month", "category", "pct", "contracts", "total_duration"
    )
