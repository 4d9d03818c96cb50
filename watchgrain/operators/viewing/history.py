"""Contract profile history as a type 2 slowly changing dimension (SCD).

A *run* covers consecutive months with the same activity level and most watched category.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchgrain.functions.dates import shift_month
from watchgrain.operators.viewing.profile import drop_null_contracts

RUN_SCHEMA = (
    "contract string, from_month string, to_month string, months int, "
    "active string, most_watch string, is_current boolean"
)


def merge_profile_history(
    current_runs: DataFrame, profiles: DataFrame, month: str
) -> DataFrame:
    """Merge the profiles for ``month`` into the runs that were current before it.

    A run is extended if its profile is unchanged, and closed (``is_current`` is false) if the
    profile changed or lapsed. Changed, returning and new contracts start a new run.
    """
    run_fields = [
        "from_month",
        "to_month",
        "months",
        "active",
        "most_watch",
        "is_current",
    ]
    runs = current_runs.select("contract", F.struct(*run_fields).alias("run"))
    new_runs = drop_null_contracts(profiles).select(
        "contract", _new_run(month).alias("opening")
    )

    run, new_run = F.col("run"), F.col("opening")
    is_continuation = (
        (run["to_month"] == shift_month(month, -1))
        & (run["active"] == new_run["active"])
        & run["most_watch"].eqNullSafe(new_run["most_watch"])
    )
    extended = run.withField("to_month", F.lit(month)).withField(
        "months", run["months"] + 1
    )
    closed = run.withField("is_current", F.lit(False))
    merged_runs = F.when(is_continuation, F.array(extended)).otherwise(
        F.array(closed, new_run)
    )
    joined = runs.join(new_runs, "contract", "full")
    return joined.select("contract", F.inline(F.array_compact(merged_runs)))


def _new_run(month: str) -> Column:
    return F.struct(
        F.lit(month).alias("from_month"),
        F.lit(month).alias("to_month"),
        F.lit(1).alias("months"),
        "active",
        "most_watch",
        F.lit(True).alias("is_current"),
    )
