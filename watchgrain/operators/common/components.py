"""Connected components of a graph given as an edge list."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchgrain.sources.scratch import materialize

# Half a million edges at Spark's default batch size. This bounds memory use per task.
_BATCHES_PER_PATCH = 50


def with_component(nodes: DataFrame, node: str, links: DataFrame) -> DataFrame:
    """Add ``component``, the representative node of each component formed by ``links`` (a, b).

    Each iteration merges every node into its minimum-hash neighbour, which removes a constant
    fraction of the nodes for any graph shape. The number of iterations is therefore logarithmic even
    for long chains, and each is cheaper than the last (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020). Each iteration is materialized, so a lost executor costs
    only the current one, and its joins are between plain tables, where Spark splits hot keys.
    """
    edges = materialize(_deduplicate_edges(links), "edges")
    merge_history: list[DataFrame] = []
    while not edges.isEmpty():
        merges = materialize(
            _find_min_hash_neighbours(edges, seed=len(merge_history)), "merges"
        )
        contracted = _relabel_nodes(_relabel_nodes(edges, "a", merges), "b", merges)
        edges = materialize(_deduplicate_edges(contracted), "edges")
        merge_history.append(merges)

    labelled = nodes.withColumn("component", F.col(node))
    if not merge_history:
        return labelled
    # Resolve in reverse order so that every table is joined once, to a smaller one.
    resolved_merges = merge_history.pop()
    for merges in reversed(merge_history):
        resolved_merges = _relabel_nodes(merges, "merged_into", resolved_merges)
    return _relabel_nodes(labelled, "component", resolved_merges)


def _deduplicate_edges(links: DataFrame) -> DataFrame:
    without_self_loops = links.filter(F.col("a") != F.col("b"))
    return without_self_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the minimum-hash node among itself and its neighbours.

    Each task processes its edges in chunks, and all nodes connected within a chunk count as
    neighbours. This needs no shuffle and avoids a long tail of iterations over a small graph.
    """
    hashes = (
        F.xxhash64(F.lit(seed), endpoint).alias(f"hash_{endpoint}")
        for endpoint in ("a", "b")
    )
    node_type = edges.schema["a"].dataType.simpleString()
    local_roots = edges.select("a", "b", *hashes).mapInArrow(
        _make_local_root_finder(_BATCHES_PER_PATCH),
        f"node {node_type}, hash bigint, leader {node_type}",
    )
    min_hash_root = F.min(F.struct("hash", "leader"))["leader"]
    return local_roots.groupBy("node").agg(min_hash_root.alias("merged_into"))


def _make_local_root_finder(batches_per_chunk: int):
    def union_find(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
        """Return the lowest node index in each node's component. Nodes are indexed from 0."""
        roots = np.arange(num_nodes)
        while (unmerged := roots[a] != roots[b]).any():
            a, b = roots[a[unmerged]], roots[b[unmerged]]
            np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(roots, roots[roots]):
                roots = roots[roots]
        return roots

    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in map(pa.concat_batches, batched(batches, batches_per_chunk)):
            endpoints = pa.concat_arrays([chunk["a"], chunk["b"]]).dictionary_encode()
            node_ids = endpoints.dictionary
            indices = endpoints.indices.to_numpy()
            hashes = np.empty(len(node_ids), np.int64)
            hashes[indices] = np.concatenate([chunk["hash_a"], chunk["hash_b"]])

            hash_order = np.argsort(hashes)
            hash_rank = np.argsort(hash_order)
            roots = hash_order[
                union_find(*hash_rank[indices].reshape(2, -1), len(node_ids))[hash_rank]
            ]
            columns = {
                "node": node_ids,
                "hash": hashes[roots],
                "leader": node_ids.take(roots),
            }
            yield pa.record_batch(columns)

    return find_local_roots


def _relabel_nodes(rows: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with the node it was merged into, if any."""
    mapping = merges.select(
        F.col("node").alias(column), F.col("merged_into").alias("_new_name")
    )
    joined = rows.join(mapping, column, "left")
    return joined.withColumn(column, F.coalesce("_new_name", column)).select(
        *rows.columns
    )
