"""Most frequent values, top-k lists, row numbers and running totals over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from watchgrain.operators.common.skew import AggregateSpec
from watchgrain.sources.scratch import materialize

_RANGE, _IS_OWN = "_range", "_is_own"


def frequency_sort_key(value: Column | str, count_col: str) -> Column:
    """Build a ``struct<lead, value>`` that sorts by descending count, then ascending value."""
    return F.struct((-F.col(count_col)).alias("lead"), _as_column(value).alias("value"))


def most_frequent(value: Column | str, count_col: str) -> Column:
    """Aggregate to the value with the highest count. Ties go to the smallest value, nulls first."""
    return F.min(frequency_sort_key(value, count_col))["value"]


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit in every map task before the shuffle (``WindowGroupLimit``), so a group
    of any size sends at most ``limit`` rows per task. This only applies up to a configured threshold.
    """
    max_limit = int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if not 1 <= limit <= max_limit:
        raise ValueError(f"limit must be between 1 and {max_limit}, not {limit}")
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    earlier_only: bool = False,
    **totals: AggregateSpec,
) -> DataFrame:
    """Add running totals per group, up to and including the current row and its ties.

    Specify each total as ``name=(aggregate, value)`` with ``F.sum``, ``F.min`` or ``F.max``. With
    ``earlier_only`` the frame ends at the previous row, and a group's first row gets null.

    A plain window would sort each group in one task. Instead, the rows are range-partitioned evenly,
    and the group-wide window sees only one subtotal per range. Each range is then seeded with an
    extra row holding the total of the preceding ranges. The ranges are materialized, since their
    bounds come from a sample and must be the same for both uses.
    """

    def aggregate_over(rows: DataFrame, window: WindowSpec) -> DataFrame:
        return rows.withColumns(
            {
                name: agg_func(name).over(window)
                for name, (agg_func, _) in totals.items()
            }
        )

    partitioned = rows.repartitionByRange(*keys, *order_by).withColumn(
        _RANGE, F.spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges").withColumns(
        {name: _as_column(value) for name, (_, value) in totals.items()}
    )
    subtotals = partitioned.groupBy(*keys, _RANGE).agg(
        *(agg_func(name).alias(name) for name, (agg_func, _) in totals.items())
    )
    prefix_totals = aggregate_over(
        subtotals, _preceding_rows_frame(Window.partitionBy(*keys).orderBy(_RANGE))
    )
    seeded = partitioned.withColumn(_IS_OWN, F.lit(True)).unionByName(
        prefix_totals.dropna("all", subset=list(totals)), allowMissingColumns=True
    )
    range_window = Window.partitionBy(*keys, _RANGE).orderBy(
        F.asc_nulls_first(_IS_OWN), *order_by
    )
    running_totals = aggregate_over(
        seeded, _preceding_rows_frame(range_window) if earlier_only else range_window
    )
    return running_totals.filter(F.col(_IS_OWN)).select(*rows.columns, *totals)


def with_row_index(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add a consecutive, zero-based row index per group. ``order_by`` must not have ties."""
    numbered = with_running_totals(rows, keys, order_by, **{name: (F.sum, F.lit(1))})
    return numbered.withColumn(name, F.col(name) - 1)


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
