"""Approximate maximum inner product search using a k-means tree.

The tree is fitted on a bounded sample, and every row is assigned to a leaf. Queries probe leaves in
best-bin-first order. The number of probes is calibrated by increasing it until a sample of the
queries reaches the target recall.

Adjacent leaves are grouped into shards of bounded size, and a leaf skewed by duplicate vectors is
split across several shards. Each task scores one shard against one block of the queries probing it.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchgrain.llm.arrays import flatten_list_array, offsets_to_parent_indices
from watchgrain.llm.kmeans_tree import KMeansTree
from watchgrain.llm.tables import store
from watchgrain.operators.common.ranking import top_per_group

_SHARD_PROBES_TYPE = pa.list_(
    pa.struct({"shard": pa.int64(), "leaves": pa.list_(pa.int32())})
)
_CANDIDATE_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "leaf": pa.int32(),
        "score": pa.float64(),
    }
)
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class IndexConfig:
    """Settings for building and searching the index.

    The tree is fitted on at most ``sample_rows`` vectors; ``leaf_size`` counts sampled vectors.
    """

    sample_rows: int = 32_768
    branching: int = 32
    leaf_size: int = 48
    shard_rows: int = 8192
    queries_per_task: int = 8192
    calibration_queries: int = 256


@dataclass(frozen=True)
class _Shards:
    """Shard layout: the indexed row count, first shard and shard count of each tree node."""

    rows: list[int]
    first: list[int]
    count: list[int]

    @classmethod
    def of_leaves(cls, row_counts: list[int], shard_rows: int) -> "_Shards":
        first_shards = []
        shard_counts = []
        shard = 0
        shard_size = 0
        for size in row_counts:
            if size and shard_size and shard_size + size > shard_rows:
                shard, shard_size = shard + 1, 0
            first_shards.append(shard)
            shard_counts.append(math.ceil(size / shard_rows))
            shard = shard + max(shard_counts[-1] - 1, 0)
            shard_size = shard_size + size
        return cls(row_counts, first_shards, shard_counts)

    def visited(
        self, leaves: Iterator[int], leaf_visits: int, min_rows: int
    ) -> list[tuple]:
        """Group the first ``leaf_visits`` leaves by shard, adding more to reach ``min_rows``."""
        leaves_by_shard, n_rows = defaultdict(list), 0
        for n_probed, leaf in enumerate(leaves):
            if n_probed >= leaf_visits and n_rows >= min_rows:
                break
            n_rows += self.rows[leaf]
            for shard in range(self.first[leaf], self.first[leaf] + self.count[leaf]):
                leaves_by_shard[shard].append(leaf)
        return list(leaves_by_shard.items())


@dataclass(frozen=True)
class VectorIndex:
    """A k-means tree and its indexed ``vectors`` (vec_id, embedding, leaf)."""

    tree: KMeansTree
    vectors: DataFrame
    shards: _Shards
    indexing: IndexConfig

    @classmethod
    def build(
        cls, embeddings: DataFrame, indexing: IndexConfig = IndexConfig()
    ) -> "VectorIndex":
        """Index every row returned by :func:`filter_valid_vectors`."""
        valid_df = store(filter_valid_vectors(embeddings), "vectors")
        dimensions = valid_df.agg(F.max(F.size("embedding"))).first()[0] or 1
        sample = _to_matrix(
            _sample(valid_df, indexing.sample_rows).toArrow()["embedding"], dimensions
        )
        tree = KMeansTree.fit(sample, indexing.branching, indexing.leaf_size)

        def assign_leaves(vectors: pa.Array) -> pa.Array:
            return pa.array(tree.leaves_of(_to_matrix(vectors, dimensions)))

        vectors = store(
            valid_df.withColumn("leaf", F.arrow_udf(assign_leaves, "int")("embedding")),
            "index",
        )
        leaf_sizes = dict(vectors.groupBy("leaf").count().collect())
        row_counts = [leaf_sizes.get(node, 0) for node in range(len(tree.children))]
        return cls(
            tree, vectors, _Shards.of_leaves(row_counts, indexing.shard_rows), indexing
        )

    def calibrate(self, queries: DataFrame, k: int, recall: float) -> int:
        """Return the number of leaves to probe to reach the target ``recall``.

        The target applies to the mean recall of a query sample minus two standard errors.
        """
        sample = _sample(queries, self.indexing.calibration_queries)
        true_leaves = defaultdict(list)
        for row in self.search(
            sample, k, leaf_visits=len(self.tree.children)
        ).collect():
            true_leaves[row.query_id].append(row.leaf)

        sample_table = sample.toArrow()
        true_leaf_ranks = []
        vectors = _to_matrix(sample_table["embedding"], self.tree.centres.shape[1])
        for query_id, vector in zip(sample_table["vec_id"].to_pylist(), vectors):
            if query_id in true_leaves:
                leaf_rank = {
                    leaf: rank for rank, leaf in enumerate(self.tree.best_bins(vector))
                }
                true_leaf_ranks.append(
                    np.array([leaf_rank[leaf] for leaf in true_leaves[query_id]])
                )

        leaf_visits = 1
        while true_leaf_ranks and leaf_visits < len(self.tree.children):
            recalls = np.array(
                [np.mean(ranks < leaf_visits) for ranks in true_leaf_ranks]
            )
            if (
                recalls.mean() - 2 * recalls.std() / math.sqrt(len(true_leaf_ranks))
                >= recall
            ):
                break
            leaf_visits = math.ceil(leaf_visits * 1.05)
        return leaf_visits

    def search(self, queries: DataFrame, k: int, leaf_visits: int) -> DataFrame:
        """Return each query's top ``k`` matches as query_id, rank, vec_id, score and leaf.

        ``queries`` must come from :func:`filter_valid_vectors`.
        """
        tree, shards = self.tree, self.shards
        dimensions = tree.centres.shape[1]

        def plan_probes(vectors: pa.Array) -> pa.Array:
            bins = map(tree.best_bins, _to_matrix(vectors, dimensions))
            return pa.array(
                [shards.visited(leaves, leaf_visits, k + 1) for leaves in bins],
                _SHARD_PROBES_TYPE,
            )

        def search_shard(rows: pa.Table, probes: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                _top_k_in_shard(rows, probes, dimensions, k), _CANDIDATE_SCHEMA
            )

        plan_udf = F.arrow_udf(
            plan_probes, "array<struct<shard bigint, leaves array<int>>>"
        )
        planned = store(
            queries.select("vec_id", "embedding", plan_udf("embedding").alias("to")),
            "visits",
        )
        probes_df = planned.select("vec_id", "embedding", F.inline("to"))
        n_blocks = F.ceil(F.count("*") / self.indexing.queries_per_task).alias("blocks")
        block_counts = store(probes_df.groupBy("shard").agg(n_blocks), "blocks")

        all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        query_block = F.pmod(F.xxhash64("vec_id", "shard"), "blocks")
        replicated_rows, salted_probes = (
            df.join(block_counts, "shard").withColumn("block", block).drop("blocks")
            for df, block in [(self._sharded(), all_blocks), (probes_df, query_block)]
        )
        cogrouped = replicated_rows.groupBy("shard", "block").cogroup(
            salted_probes.groupBy("shard", "block")
        )
        candidates = cogrouped.applyInArrow(
            search_shard, "query_id bigint, vec_id bigint, leaf int, score double"
        )
        top_k = top_per_group(
            candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
        )
        return top_k.select("query_id", "rank", "vec_id", "score", "leaf")

    def _sharded(self) -> DataFrame:
        layout = {"first": self.shards.first, "count": self.shards.count}
        layout["leaf"] = pa.array(range(len(self.shards.first)), pa.int32())
        layout_df = F.broadcast(
            self.vectors.sparkSession.createDataFrame(pa.table(layout))
        )
        shard = F.col("first") + F.pmod(F.xxhash64("vec_id"), "count")
        return self.vectors.join(layout_df, "leaf").select(
            *self.vectors.columns, shard.alias("shard")
        )


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return vec_id and embedding for the searchable rows, deduplicated by vec_id.

    A row is dropped if its id is null, or its vector is null, empty or zero, or has a null or
    non-finite component. Duplicate ids keep the lexicographically smallest vector. The search
    treats shorter vectors as zero-padded.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    valid_df = embeddings.select(F.col("vec_id").cast("bigint"), "embedding").filter(
        is_valid
    )
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def nearest_neighbours(
    embeddings: DataFrame,
    is_query: Column,
    k: int = 20,
    recall: float = 0.95,
    indexing: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours for each row whose vec_id satisfies ``is_query``.

    Returns query_id, rank (1-based), vec_id and score, the exact inner product in double precision.
    Self-matches are excluded, and ties go to the smaller id. If there are fewer than ``k`` other
    rows, all of them are returned.
    """
    index = VectorIndex.build(embeddings, indexing)
    queries = index.vectors.filter(is_query)
    return index.search(queries, k, index.calibrate(queries, k, recall)).drop("leaf")


def _sample(vectors: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows by hash, pre-filtering to keep the total task output small."""
    hash_bucket = F.pmod(F.xxhash64("vec_id"), F.lit(max(vectors.count(), 1)))
    return (
        vectors.filter(hash_bucket < limit).orderBy(hash_bucket, "vec_id").limit(limit)
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    values, offsets = flatten_list_array(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :dimensions]


def _top_k_in_shard(
    rows: pa.Table, probes: pa.Table, dimensions: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` rows from the leaves it probes in this shard."""
    if not len(rows):
        return
    rows = rows.sort_by("leaf")
    ids = rows["vec_id"].to_numpy()
    leaves = rows["leaf"].to_numpy()
    vectors = _to_matrix(rows["embedding"], dimensions)
    tolerance = (
        4 * dimensions * np.finfo(float).eps * np.linalg.norm(vectors, axis=1).max()
    )

    for batch in probes.to_batches(_QUERY_BATCH_SIZE):
        query_ids, queries = batch["vec_id"].to_numpy(), _to_matrix(
            batch["embedding"], dimensions
        )
        probed_leaves, offsets = flatten_list_array(batch["leaves"])
        probe_query_idx = offsets_to_parent_indices(offsets)
        approx_scores = np.full((len(queries), len(vectors)), -np.inf)
        for leaf in np.unique(probed_leaves):
            leaf_query_idx = probe_query_idx[probed_leaves == leaf]
            span = slice(*np.searchsorted(leaves, [leaf, leaf + 1]))
            approx_scores[leaf_query_idx, span] = (
                queries[leaf_query_idx] @ vectors[span].T
            )
        approx_scores[query_ids[:, None] == ids] = -np.inf

        # Matrix multiplication can round the scores of identical vectors differently. Rescore the
        # top-k candidates with a fixed summation order so that ties are exact.
        kth = min(k, len(vectors))
        cutoff = np.partition(approx_scores, -kth)[
            :, -kth
        ] - tolerance * np.linalg.norm(queries, axis=1)
        query_idx, row_idx = np.nonzero(
            (approx_scores >= cutoff[:, None]) & (approx_scores > -np.inf)
        )
        scores = sum(
            queries[query_idx, d] * vectors[row_idx, d] for d in range(dimensions)
        )
        order = np.lexsort((ids[row_idx], -scores, query_idx))
        top_k = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        columns = [
            query_ids[query_idx[top_k]],
            ids[row_idx[top_k]],
            leaves[row_idx[top_k]],
            scores[top_k],
        ]
        yield pa.record_batch(columns, _CANDIDATE_SCHEMA)
