"""An exact Jaccard similarity self-join of documents, represented as sets of word shingles.

Identical texts are deduplicated, and the corpus is split into candidate regions of overlapping
texts (:mod:`islands`). These are the initial regions of the metric join, which finds every match:
pivots partition regions into Voronoi cells, windows replicate the sets near a boundary, and the
cells are joined recursively (:mod:`region_join`, :mod:`voronoi`). Matches are never sampled or
capped. Shingles are compared by their 64-bit hashes.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchgrain.llm.arrays import sanitise_text
from watchgrain.llm.islands import (
    find_candidate_regions,
    probe_fraction,
    prune_isolated_rows,
)
from watchgrain.llm.region_join import link_regions
from watchgrain.llm.shingles import shingle_set
from watchgrain.llm.tables import store, materialize_result
from watchgrain.llm.words import WORD_BREAK
from watchgrain.operators.common.components import with_component
from watchgrain.operators.common.ranking import top_per_group
from watchgrain.operators.common.skew import join_skewed_lookup


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their shingle sets is at least ``threshold``.

    ``task_load`` is roughly how many shingles a task compares at once. It does not affect results.
    """

    words_per_shingle: int = 5
    threshold: float = 0.8
    task_load: int = 400_000

    def __post_init__(self) -> None:
        if (
            self.words_per_shingle < 1
            or self.task_load < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                f"{self} needs positive sizes and a threshold above 0, up to 1"
            )


def near_duplicate_groups(
    docs_df: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and n_links for each row of ``docs_df`` (doc_id, text).

    ``component_id`` is the smallest id in the row's connected component, including its own, and
    ``n_links`` is the number of other rows it matches. A text that is null or has no words matches
    nothing. Repeated rows are treated like any other duplicates. A null id is used as the
    component id only if the group has no non-null id.
    """
    return _compute_groups(docs_df, config).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs_df: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the row with the smallest id in each of the :func:`near_duplicate_groups`.

    Ties on id are broken by row content. Texts with no words are always kept.
    """
    representatives_df = (
        _compute_groups(docs_df, config).filter("leads").select("digest").distinct()
    )
    has_words = ~sanitise_text("text").rlike(rf"\A(?:{WORD_BREAK})?\z")
    keyed_df = docs_df.filter(has_words).select(
        _text_digest(), F.struct("*").alias("doc")
    )
    sort_order = [
        F.asc_nulls_last("doc.doc_id"),
        F.col("doc").dropFields("text").cast("string"),
    ]
    deduplicated_df = top_per_group(keyed_df, ["digest"], sort_order, 1, "copy")
    retained_df = deduplicated_df.join(
        representatives_df, "digest", "left_semi"
    ).select("doc.*")
    return retained_df.union(docs_df.filter(~has_words))


def _compute_groups(docs_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Run the join, adding each row's ``digest`` and ``leads`` (whether its text represents the group)."""
    threshold = Fraction(config.threshold).limit_denominator(1_000_000)
    texts_df = docs_df.select("doc_id", _text_digest(), "text")

    def extract_shingles(hash_fraction: float) -> Column:
        return shingle_set("text", config.words_per_shingle, hash_fraction).alias("set")

    def build_groups() -> DataFrame:
        probes_df = texts_df.select(
            "doc_id", "digest", extract_shingles(probe_fraction(threshold))
        )
        rows_df = store(
            probes_df.select(_surrogate_id("row"), "doc_id", "digest", "set.*"),
            "probes",
        )
        candidates = prune_isolated_rows(rows_df.filter("size > 0"), threshold).groupBy(
            "digest"
        )
        candidates = candidates.agg(
            F.count("*").alias("copies"), F.min("doc_id").alias("first_id")
        )

        distinct_texts_df = texts_df.drop("doc_id").dropDuplicates(["digest"])
        sets_df = distinct_texts_df.join(
            store(candidates, "candidates"), "digest"
        ).select("*", extract_shingles(1))
        sets_df = store(
            sets_df.select(
                _surrogate_id("node"), "digest", "copies", "first_id", "set.*"
            ),
            "sets",
        )
        return _join_components_to_rows(
            rows_df, _compute_components(sets_df, threshold, config.task_load)
        )

    return materialize_result(docs_df.sparkSession, build_groups, "groups")


def _compute_components(
    sets_df: DataFrame, threshold: Fraction, task_load: int
) -> DataFrame:
    """Return the digest, first_id, connected component and match count of each distinct text."""
    members_df = sets_df.join(
        store(find_candidate_regions(sets_df, threshold), "islands"), "node"
    )
    members_df = members_df.select("region", "node", "copies", "shingles")
    matches_df = store(link_regions(members_df, threshold, task_load), "links")

    match_counts_df = matches_df.groupBy("node").agg(F.sum("links").alias("links"))
    nodes_df = sets_df.join(match_counts_df, "node", "left").selectExpr(
        "node", "digest", "first_id", "coalesce(links, 0) + copies - 1 AS n_links"
    )
    edges_df = matches_df.selectExpr("node AS a", "leader AS b")
    return store(with_component(nodes_df, "node", edges_df), "components")


def _join_components_to_rows(rows_df: DataFrame, components_df: DataFrame) -> DataFrame:
    sort_key = F.struct(F.col("first_id").isNull(), "first_id", "digest")
    representatives_df = components_df.groupBy("component").agg(
        F.min(sort_key).alias("leader")
    )
    groups_df = join_skewed_lookup(
        components_df, representatives_df, "component"
    ).select("digest", "n_links", "leader")
    return rows_df.join(groups_df, "digest", "left").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(leader.first_id, doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
        "digest",
        "coalesce(leader.digest = digest, true) AS leads",
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2(sanitise_text("text"), 256)).alias("digest")


def _surrogate_id(name: str) -> Column:
    """Generate a unique row id. It is not stable until the DataFrame is materialized."""
    return F.monotonically_increasing_id().alias(name)
