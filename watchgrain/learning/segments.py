"""Audience segmentation using k-means on each contract's viewing shares."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchgrain.functions.categories import DEFAULT_RULES, ProfileRules
from watchgrain.operators.viewing.profile import viewing_mixes
from watchgrain.sources.scratch import materialize_with_count

_GRID_DECIMALS = 2


def viewer_segments(
    viewing: DataFrame,
    n_segments: int = 6,
    seed: int = 1,
    rules: ProfileRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each contract's viewing share per mapped category, and its ``segment``.

    Centroids are fitted on a histogram of the share vectors, with one weighted point per 1% grid
    cell, so iteration cost is independent of the number of contracts. Each contract is then
    assigned to the centroid nearest its unrounded shares.
    """
    share_columns = [f"{category.column}_share" for category in rules.mapped]
    shares = viewing_mixes(viewing, rules).select(
        "contract",
        *(F.col("mix")[i].alias(name) for i, name in enumerate(share_columns)),
    )
    shares, n_contracts = materialize_with_count(shares, "mixes")
    if not n_contracts:
        return shares.withColumn("segment", F.lit(0))

    histogram = shares.groupBy(
        *(F.round(name, _GRID_DECIMALS) for name in share_columns)
    ).agg(
        array_to_vector(F.array(*map(F.avg, share_columns))).alias("features"),
        F.count("*").alias("contracts"),
    )
    estimator = KMeans(
        k=n_segments,
        seed=seed,
        maxIter=100,
        weightCol="contracts",
        predictionCol="segment",
    )
    points = shares.withColumn("features", array_to_vector(F.array(*share_columns)))
    return estimator.fit(histogram).transform(points).drop("features")


def segment_centres(assignments: DataFrame) -> DataFrame:
    """Return the size and mean viewing shares of each segment from :func:`viewer_segments`."""
    share_columns = [name for name in assignments.columns if name.endswith("_share")]
    return assignments.groupBy("segment").agg(
        F.count("*").alias("contracts"),
        *(F.avg(name).alias(name) for name in share_columns),
    )
