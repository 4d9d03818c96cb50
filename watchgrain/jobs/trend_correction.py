"""Apply manual genre labels to a stored interest trend without reprocessing the searches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchgrain.jobs import interest_trend
from watchgrain.operators.common.skew import join_skewed_lookup
from watchgrain.operators.search.replies import majority_genres
from watchgrain.operators.search.trends import month_suffixes, with_category_change
from watchgrain.sources.merged_table import MergedTable
from watchgrain.sources.scratch import materialize


class StoredTrend:
    """The ``trend`` table for ``months`` and its companion ``corrections`` table.

    Each row retains its original values, and corrections are always applied to those. Rerunning
    or resuming an interrupted run is therefore idempotent for both tables.
    """

    def __init__(self, spark: SparkSession, folder: str, months: Sequence[str]):
        def open_table(name: str, columns: list[str]) -> MergedTable:
            return MergedTable(
                spark, f"{folder}/{name}", ", ".join(f"{c} string" for c in columns)
            )

        self._months = months
        self._columns = list(interest_trend.build_header(months))
        self._judged = [
            *(f"category_{suffix}" for suffix in month_suffixes(months)),
            "trending_type",
        ]
        old_columns = [f"old_{name}" for name in self._judged]
        self._trend = open_table("trend", [*self._columns, *old_columns])
        self._corrections = open_table(
            "corrections", ["user_id", *old_columns, *self._judged, "previous"]
        )

    def start(self, trend: DataFrame) -> None:
        """Initialize the trend table from the search pipeline's output, unless already stored."""
        old_columns = {f"old_{name}": F.col(name) for name in self._judged}
        self._trend.commit("start", trend.withColumns(old_columns))

    def correct(self, labels: DataFrame) -> DataFrame:
        """Apply the majority genre in ``labels`` to each matching top keyword; return corrections."""
        trend = self._trend.read()
        overrides = materialize(majority_genres(labels), "verdicts")
        for suffix in month_suffixes(self._months):
            keyword_col = f"most_searched_{suffix}"
            category_col = f"category_{suffix}"
            joined = join_skewed_lookup(
                trend, overrides.toDF(keyword_col, "verdict"), keyword_col, stored=True
            )
            trend = joined.withColumn(
                category_col, F.coalesce("verdict", f"old_{category_col}")
            )
            trend = trend.drop("verdict")
        self._trend.commit(None, with_category_change(trend, self._months))

        change_flags = [
            ~F.col(name).eqNullSafe(F.col(f"old_{name}")) for name in self._judged
        ]
        self._corrections.commit(
            None, self._trend.read().filter(F.greatest(*change_flags))
        )
        return self._corrections.read()

    def read(self) -> DataFrame:
        """Read the current trend for all users."""
        return self._trend.read().select(*self._columns)
