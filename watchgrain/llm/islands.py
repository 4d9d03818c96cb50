"""Partition a corpus into candidate regions so that every Jaccard match falls within one region.

Unrelated texts are all at distance 1 from one another, and therefore from any pivot. Pivots can
partition overlapping texts but cannot separate unrelated ones. The two steps here do that using
shingle counts. They only prune pairs that cannot match, so there are no false negatives.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchgrain.llm.tables import store
from watchgrain.operators.common.components import with_component
from watchgrain.operators.common.skew import join_skewed_lookup


def probe_fraction(threshold: Fraction) -> float:
    """Return the hash range fraction that holds enough unique shingles to prune a typical text."""
    return min(1.0, float(1 - threshold) * 5 / 3)


def prune_isolated_rows(probes_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Drop rows that have too many unique shingles to match any other row.

    ``probes_df`` has row, size, and the ``shingles`` in one fixed part of the hash range. All rows
    use the same range, so a shingle listed by only one row occurs in no other row's full set.
    """
    by_shingle = probes_df.select(
        "row", F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    unique_df = by_shingle.agg(
        F.min("row").alias("row"), F.count("*").alias("n")
    ).filter("n = 1")
    unique_counts_df = unique_df.groupBy("row").agg(F.count("*").alias("own"))
    joined_df = (
        probes_df.drop("shingles")
        .join(unique_counts_df, "row", "left")
        .fillna(0, "own")
    )
    return joined_df.filter(
        F.col("size") - F.col("own") >= _min_overlap(threshold)
    ).drop("own")


def find_candidate_regions(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return node and ``region`` for rows of ``sets_df`` (node, size, shingles) that may have a match.

    Uses prefix filtering: two sets that share ``n`` shingles must share one outside the ``n - 1``
    most frequent of either set. These rarer shingles form a set's prefix, and a region is a
    connected component of sets with overlapping prefixes. Boilerplate is frequent, so it appears
    only in the prefixes of texts that are mostly boilerplate.
    """
    exploded_df = sets_df.select("node", "size", F.explode("shingles").alias("shingle"))
    frequency_df = exploded_df.groupBy("shingle").count().filter("count > 1")
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    shared_df = join_skewed_lookup(exploded_df, frequency_df, "shingle", "inner")
    ranked_df = shared_df.withColumn("rank", F.row_number().over(frequency_window))
    prefixes_df = ranked_df.filter(F.col("rank") >= _min_overlap(threshold)).select(
        "node", "shingle"
    )
    prefixes_df = store(prefixes_df, "anchors")

    hubs_df = prefixes_df.groupBy("shingle").agg(
        F.min("node").alias("hub"), F.count("*").alias("n")
    )
    edges_df = join_skewed_lookup(
        prefixes_df, hubs_df.filter("n > 1"), "shingle", "inner"
    )
    edges_df = store(edges_df.selectExpr("node AS a", "hub AS b").distinct(), "spokes")
    components_df = with_component(
        edges_df.selectExpr("a AS node").distinct(), "node", edges_df
    )
    return components_df.withColumnRenamed("component", "region")


def _min_overlap(threshold: Fraction) -> Column:
    """Return ``ceil(size * threshold)``, the minimum number of shingles a set shares with a match."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    return F.expr(f"(size * {numerator} + {denominator - 1}) DIV {denominator}")
