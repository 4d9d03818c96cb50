"""Fuzzy matching of search keywords to each other and to known titles.

All operators work on distinct keywords and their match keys (see ``functions.text``).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchgrain.functions.text import match_key
from watchgrain.operators.common.components import with_component
from watchgrain.operators.common.edit_distance import (
    edit_distance_join,
    find_one_edit_links,
    signature,
)
from watchgrain.operators.common.projection import with_column_no_pushdown
from watchgrain.operators.common.ranking import frequency_sort_key
from watchgrain.operators.common.skew import join_skewed_lookup, with_group_totals
from watchgrain.operators.search.keywords import vocabulary
from watchgrain.sources.scratch import materialize

MAX_TYPOS = 2
MIN_FUZZY_KEY_LENGTH = 5
MIN_PREFIX_LENGTH = 4
MIN_CLUSTER_KEY_LENGTH = 10


def with_match_key(keywords: DataFrame) -> DataFrame:
    return with_column_no_pushdown(keywords, "match_key", match_key("keyword"))


def build_vocabulary(searches: DataFrame) -> DataFrame:
    """Materialize the distinct keywords with their ``searches`` and ``match_key`` for reuse."""
    return materialize(with_match_key(vocabulary(searches)), "vocabulary")


def count_searches_per_key(searches: DataFrame) -> DataFrame:
    """Count the ``searches`` for each non-empty ``match_key``."""
    keyed = with_match_key(vocabulary(searches)).filter(F.col("match_key") != "")
    return keyed.groupBy("match_key").agg(F.sum("searches").alias("searches"))


def first_title_per_key(dictionary: DataFrame) -> DataFrame:
    """Return the ``title`` that sorts first, and its genre, for each non-empty ``match_key``."""
    entry = F.struct(F.col("keyword").alias("title"), "genre")
    keyed = with_match_key(dictionary).filter(F.col("match_key") != "")
    deduplicated = keyed.groupBy("match_key").agg(F.min(entry).alias("entry"))
    return materialize(deduplicated.select("match_key", "entry.*"), "titles")


def canonical_spellings(searches: DataFrame) -> DataFrame:
    """Map every keyword to the most searched spelling with the same match key.

    A keyword without letters or numbers has an empty match key and maps to itself.
    """
    keywords = build_vocabulary(searches)
    fallback_key = F.when(F.col("match_key") == "", F.col("keyword")).otherwise("")
    grouped = with_group_totals(
        keywords.withColumn("alone", fallback_key),
        ["match_key", "alone"],
        spread_by="keyword",
        leader=(F.min, frequency_sort_key("keyword", "searches")),
        group_searches=(F.sum, "searches"),
    )
    canonical = F.col("leader.value").alias("canonical")
    return grouped.select(
        "keyword", "match_key", "searches", canonical, "group_searches"
    )


def find_genre_conflicts(searches: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return the titles whose spellings map to different genres, with their search counts.

    The genre of such a title depends on its spelling, which can look like a change of interest.
    """
    entries = with_match_key(dictionary.dropna()).filter(F.col("match_key") != "")
    titles = entries.groupBy("match_key").agg(
        F.min("keyword").alias("title"),
        F.count("*").alias("spellings"),
        F.sort_array(F.collect_set("genre")).alias("genres"),
    )
    conflicts = titles.filter(F.size("genres") > 1).withColumn(
        "genres", F.array_join("genres", ",")
    )
    return conflicts.join(count_searches_per_key(searches), "match_key", "left").fillna(
        0, ["searches"]
    )


def nearest_title_per_key(keywords: DataFrame, titles: DataFrame) -> DataFrame:
    """Return the nearest title within ``MAX_TYPOS`` edits for each ``match_key`` that has one.

    No candidate is missed. Short keys must match exactly, because allowing two edits would give
    too many false positives.
    """
    texts = keywords.select(F.col("match_key").alias("text")).distinct()
    targets = titles.withColumnRenamed("match_key", "target")
    is_short = F.length("text") < MIN_FUZZY_KEY_LENGTH
    exact_pairs = texts.filter(is_short).withColumns(
        {"target": F.col("text"), "distance": F.lit(0)}
    )
    fuzzy_pairs = edit_distance_join(texts.filter(~is_short), targets, MAX_TYPOS)
    best_matches = (
        fuzzy_pairs.unionByName(exact_pairs)
        .join(targets, "target")
        .groupBy(F.col("text").alias("match_key"))
        .agg(F.min(F.struct("distance", "title", "genre")).alias("best"))
    )
    return best_matches.select("match_key", "best.title", "best.distance", "best.genre")


def find_nearest_titles(searches: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return each keyword with its nearest title, distance and genre, or nulls if unmatched."""
    keywords = build_vocabulary(searches)
    nearest = nearest_title_per_key(keywords, first_title_per_key(dictionary))
    matched = join_skewed_lookup(keywords, nearest, "match_key")
    return matched.select("keyword", "title", "distance", "genre")


def count_title_searches(keywords: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return each dictionary ``title`` with its match key and exact-match ``title_searches``."""
    counted = dictionary.join(keywords.select("keyword", "searches"), "keyword", "left")
    return with_match_key(counted).select(
        F.col("keyword").alias("title"),
        F.coalesce("searches", F.lit(0)).alias("title_searches"),
        "genre",
        "match_key",
    )


def completions_per_prefix(titles: DataFrame) -> DataFrame:
    """Return the number of ``candidates`` and the most searched title for each ``prefix``.

    Prefixes that are a full title are excluded. Candidates are pre-aggregated on the dictionary
    side, so a keyword joins to one row however many titles share the prefix. ``all_searches`` is
    the total across all candidates.
    """
    key = F.col("match_key")
    lengths = F.sequence(F.lit(MIN_PREFIX_LENGTH), F.length(key))
    eligible_titles = titles.filter(F.length(key) >= MIN_PREFIX_LENGTH)
    prefixes = eligible_titles.withColumn("length", F.explode(lengths))
    title = F.struct("title", "title_searches", "genre")
    prefix_stats = prefixes.groupBy(F.left(key, "length").alias("prefix")).agg(
        F.count("*").alias("candidates"),
        F.sum("title_searches").alias("all_searches"),
        F.min(frequency_sort_key(title, "title_searches")).alias("leader"),
        F.bool_or(F.length(key) == F.col("length")).alias("is_whole"),
    )
    proper_prefixes = prefix_stats.filter(~F.col("is_whole"))
    return proper_prefixes.select(
        "prefix", "candidates", "all_searches", "leader.value.*"
    )


def find_title_completions(searches: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Match each incomplete keyword to the most searched title that has it as a prefix."""
    keywords = build_vocabulary(searches)
    completions = completions_per_prefix(count_title_searches(keywords, dictionary))
    prefixes = keywords.select("keyword", F.col("match_key").alias("prefix"))
    return join_skewed_lookup(prefixes, completions, "prefix", "inner").drop(
        "prefix", "all_searches"
    )


def cluster_variants(searches: DataFrame) -> DataFrame:
    """Cluster match keys into connected components, linking keys that are one edit apart.

    Each cluster is labelled with its most searched key.
    """
    keys = materialize(count_searches_per_key(searches), "match-keys")
    eligible_keys = keys.filter(F.length("match_key") >= MIN_CLUSTER_KEY_LENGTH)
    edges = find_one_edit_links(eligible_keys.select(F.col("match_key").alias("text")))
    nodes = keys.withColumn("node", signature(F.col("match_key")))
    clusters = with_group_totals(
        materialize(
            with_component(nodes, "node", edges).drop("node"), "clustered-keys"
        ),
        ["component"],
        spread_by="match_key",
        leader=(F.min, frequency_sort_key("match_key", "searches")),
        cluster_size=(F.sum, F.lit(1)),
        cluster_searches=(F.sum, "searches"),
    )
    cluster_key = F.col("leader.value").alias("cluster_key")
    return clusters.select(
        "match_key", "searches", cluster_key, "cluster_size", "cluster_searches"
    )
