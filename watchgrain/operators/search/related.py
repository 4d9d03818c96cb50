"""Exact audience overlap between titles, computed without generating title pairs.

The co-occurrence matrix is the user-by-title matrix multiplied by its transpose. It is computed in
blocks (the "stripes" of Lin and Dyer, "Data-Intensive Text Processing with MapReduce", 2010): a
task streams one shard of users and accumulates their baskets into counters for one stripe of
titles. This handles skew on both sides: a popular title is split across shards and a heavy user is
split across stripes, so no user has to be capped or dropped. Baskets and per-title counters are
bounded by the dictionary size, regardless of log volume.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchgrain.operators.common.ranking import with_row_index
from watchgrain.operators.common.skew import repartition_evenly
from watchgrain.operators.search.keywords import drop_anonymous_users
from watchgrain.sources.scratch import materialize_with_count

_COUNTERS_PER_TASK = 4_000_000
_FEWEST_BLOCKS = 16
_COUNT_SCHEMA = (
    "id int, partners array<int>, shared array<bigint>, audience_sums array<bigint>"
)
_RANK_SCHEMA = (
    "id int, related_rank int, partner int, shared_users bigint, similarity double"
)


def title_audiences(searches: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return distinct ``(user_id, title)`` for searches that exactly match a dictionary entry."""
    # Join last so that nothing depends on its partitioning and Spark can split skewed titles.
    user_keywords = (
        drop_anonymous_users(searches).select("user_id", "keyword").distinct()
    )
    matched = user_keywords.join(dictionary, "keyword", "left_semi")
    return matched.select("user_id", F.col("keyword").alias("title"))


def related_titles(
    audiences: DataFrame,
    limit: int = 5,
    min_shared: int = 2,
    rows_per_shard: int = 20_000_000,
) -> DataFrame:
    """Return each title's most similar titles by Jaccard index of their :func:`title_audiences`."""
    audiences, num_rows = materialize_with_count(audiences, "audiences")
    audience_sizes = audiences.groupBy("title").agg(F.count("*").alias("audience"))
    # Assign IDs in code point order so that tasks can break ties by ID.
    indexed = with_row_index(
        audience_sizes.filter(F.col("audience") >= min_shared), ["title"], "id"
    )
    titles, num_titles = materialize_with_count(
        indexed.withColumn("id", F.col("id").cast("int")), "titles"
    )
    num_shards = max(1, math.ceil(num_rows / rows_per_shard))
    num_stripes = math.ceil(
        max(num_titles**2 / _COUNTERS_PER_TASK, _FEWEST_BLOCKS / num_shards)
    )

    baskets = (
        audiences.join(titles, "title")
        .groupBy("user_id")
        .agg(F.collect_list(F.struct("id", "audience")).alias("basket"))
        .filter(F.size("basket") > 1)
    )
    stripes = F.array_distinct(
        F.transform("basket.id", lambda title_id: title_id % num_stripes)
    )
    blocks = baskets.select(
        F.explode(stripes).alias("stripe"),
        F.pmod(F.xxhash64("user_id"), F.lit(num_shards)).alias("shard"),
        "basket",
    )
    # Counts below min_shared can be pruned early only if no other shard can add to them.
    count_block = _make_block_counter(
        num_titles, num_stripes, min_shared if num_shards == 1 else 1
    )
    counts = repartition_evenly(blocks, "stripe", "shard").groupBy("stripe", "shard")
    counts = repartition_evenly(counts.applyInArrow(count_block, _COUNT_SCHEMA), "id")
    ranked = counts.sortWithinPartitions("id").mapInArrow(
        _make_similarity_ranker(num_titles, limit, min_shared), _RANK_SCHEMA
    )

    lookup = titles.select(
        F.col("id").alias("partner"), F.col("title").alias("related_title")
    )
    joined = ranked.join(titles, "id").join(lookup, "partner")
    return joined.select(
        "title", "related_rank", "related_title", "shared_users", "similarity"
    )


def _make_block_counter(num_titles: int, num_stripes: int, min_shared: int):
    def count_block(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        stripe = key[0].as_py()
        sizes = np.zeros(num_titles, np.int64)
        overlaps = defaultdict(lambda: np.zeros(num_titles, np.int64))
        for batch in batches:
            entries = batch["basket"].flatten()
            ids = entries.field("id").to_numpy()
            sizes[ids] = entries.field("audience").to_numpy()
            basket_indices = batch["basket"].value_parent_indices().to_numpy()
            in_stripe = ids % num_stripes == stripe
            stripe_ids = ids[in_stripe]
            stripe_baskets = basket_indices[in_stripe]
            for title_id in np.unique(stripe_ids):
                cooccurring = (
                    batch["basket"]
                    .take(stripe_baskets[stripe_ids == title_id])
                    .flatten()
                )
                overlaps[title_id] += np.bincount(
                    cooccurring.field("id").to_numpy(), minlength=num_titles
                )

        rows = []
        for title_id, counts in overlaps.items():
            counts[title_id] = 0
            neighbours = np.flatnonzero(counts >= min_shared).astype(np.int32)
            rows.append(
                (
                    title_id,
                    neighbours,
                    counts[neighbours],
                    sizes[neighbours] + sizes[title_id],
                )
            )
        columns = [pa.array(column) for column in zip(*rows)]
        yield pa.record_batch(
            columns, names=["id", "partners", "shared", "audience_sums"]
        )

    return count_block


def _make_similarity_ranker(num_titles: int, limit: int, min_shared: int):
    def iter_shard_counts(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for title_id, *arrays in zip(batch["id"].to_numpy(), *batch.columns[1:]):
                yield title_id, [array.values.to_numpy() for array in arrays]

    def get_top_neighbours(title_id: np.int32, partials) -> list[np.ndarray]:
        overlaps, size_sums = np.zeros((2, num_titles), np.int64)
        for _, (neighbours, counts, audience_sums) in partials:
            overlaps[neighbours] += counts
            size_sums[neighbours] = audience_sums
        neighbours = np.flatnonzero(overlaps >= min_shared).astype(np.int32)
        similarity = overlaps[neighbours] / (
            size_sums[neighbours] - overlaps[neighbours]
        )
        top_k = np.argsort(-similarity, kind="stable")[:limit]
        ranks = np.arange(1, len(top_k) + 1, dtype=np.int32)
        top_ids = neighbours[top_k]
        return [
            np.full(len(top_k), title_id),
            ranks,
            top_ids,
            overlaps[top_ids],
            similarity[top_k],
        ]

    def rank_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_title = groupby(iter_shard_counts(batches), key=itemgetter(0))
        if results := [
            get_top_neighbours(title_id, partials) for title_id, partials in by_title
        ]:
            names = ["id", "related_rank", "partner", "shared_users", "similarity"]
            yield pa.record_batch(
                [np.concatenate(column) for column in zip(*results)], names=names
            )

    return rank_neighbours
