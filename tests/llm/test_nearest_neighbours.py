import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import read_fixture_rows, with_conflicting_columns
from tests.support import assert_rows_equal, tables_folder
from watchgrain.llm import queries
from watchgrain.llm.kmeans_tree import KMeansTree
from watchgrain.llm.nearest_neighbours import (
    IndexConfig,
    VectorIndex,
    nearest_neighbours,
)

SCHEMA = "vec_id long, embedding array<double>"
SMALL_INDEX_CONFIG = IndexConfig(
    sample_rows=600, branching=4, leaf_size=16, shard_rows=150, queries_per_task=25
)


def brute_force_neighbours(vectors: np.ndarray, k: int) -> list[tuple]:
    rows = []
    for query_id in range(0, len(vectors), 20):
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        rows += [
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(top_k, 1)
        ]
    return rows


def recall(actual: list, expected: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def generate_clustered_vectors(count: int) -> np.ndarray:
    """Generate vectors clustered around 30 centroids, with widely varying norms."""
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(30, 12))[rng.integers(30, size=count)]
    return (centroids + 0.3 * rng.normal(size=centroids.shape)) * rng.uniform(
        0.5, 2, (count, 1)
    )


def test_tree_search_visits_each_leaf_once():
    vectors = generate_clustered_vectors(500)
    tree = KMeansTree.fit(vectors, branching=3, leaf_size=10)
    leaves = [node for node, children in enumerate(tree.children) if not children]
    assert sorted(tree.best_bins(vectors[0])) == leaves
    assert len(leaves) >= 50 and set(tree.leaves_of(vectors)) <= set(leaves)


def test_calibration_reaches_target_recall_with_fraction_of_leaves(spark):
    vectors = generate_clustered_vectors(3000)
    index = VectorIndex.build(
        spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA), SMALL_INDEX_CONFIG
    )
    queries_df = index.vectors.filter("vec_id % 20 = 0")
    n_probes = index.calibrate(
        index.vectors.filter("vec_id % 20 = 1"), k=10, recall=0.95
    )
    assert index.vectors.count() == 3000 and n_probes < len(index.tree.children) / 4
    assert (
        recall(
            index.search(queries_df, 10, n_probes).collect(),
            brute_force_neighbours(vectors, 10),
        )
        >= 0.93
    )


def test_exhaustive_search_is_exact_with_many_duplicate_vectors(spark, like_a_cluster):
    vectors = generate_clustered_vectors(1200)
    vectors[::3] = 2 * vectors[0]
    index = VectorIndex.build(
        spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA), SMALL_INDEX_CONFIG
    )
    neighbours_df = index.search(
        index.vectors.filter("vec_id % 20 = 0"), 20, len(index.tree.children)
    )
    assert max(index.shards.count) >= 3
    assert sorted(
        map(tuple, neighbours_df.drop("leaf").collect())
    ) == brute_force_neighbours(vectors, 20)


def test_skips_invalid_rows_and_returns_all_neighbours_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (1, [3.0]),
        (2, [1.0, 1.0]),
        (2, [1.0, 1.0]),
        (3, [-1.0, 0.0]),
    ]
    rows += [(None, [9.0, 9.0]), *zip(range(20, 200, 20), invalid_vectors)]
    embeddings_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    neighbours_df = nearest_neighbours(
        embeddings_df, F.col("vec_id") % 20 == 0, indexing=IndexConfig(leaf_size=1)
    )
    assert_rows_equal(neighbours_df, [(0, 1, 1, 3.0), (0, 2, 2, 3.0), (0, 3, 3, -1.0)])


def test_similar_vectors_query_recall_is_at_least_90_percent(spark):
    rows = sorted(
        read_fixture_rows("embeddings", "sf0.1"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    actual = queries.similar_vectors(spark, tables_folder("sf0.1")).collect()
    expected = brute_force_neighbours(vectors, 20)
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
    assert [row.score for row in actual] == pytest.approx(
        [vectors[row.query_id] @ vectors[row.vec_id] for row in actual], rel=1e-12
    )
