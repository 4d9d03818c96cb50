import random
import re
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_rows_equal, tables_folder
from watchgrain.llm import queries
from watchgrain.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from watchgrain.llm.region_join import link_regions
from watchgrain.llm.voronoi import Sets, choose_pivots, join_region, assign_cells

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None, size: int) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_CASE))
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, 1))
        if words
    }


def brute_force_groups(
    sets: list[set], threshold: Fraction
) -> tuple[list[set[int]], list[list[int]]]:
    """Return each set's connected component and direct neighbours by comparing all pairs."""
    components = [{n} for n in range(len(sets))]
    neighbours = [[] for _ in sets]
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if a and len(a & b) >= threshold * len(a | b):
            neighbours[i].append(j)
            neighbours[j].append(i)
            if components[i] is not components[j]:
                merged = components[i] | components[j]
                for member in merged:
                    components[member] = merged
    return components, neighbours


def expected_groups(rows: list[tuple], similarity: SimilarityConfig) -> list[tuple]:
    sets = [shingles(text, similarity.words_per_shingle) for _, text in rows]
    components, neighbours = brute_force_groups(
        sets, Fraction(str(similarity.threshold))
    )
    component_doc_ids = [
        {rows[member][0] for member in component} - {None} for component in components
    ]
    return [
        (row[0], len(shingle_set), min(doc_ids, default=None), len(adjacent))
        for row, shingle_set, doc_ids, adjacent in zip(
            rows, sets, component_doc_ids, neighbours
        )
    ]


def generate_mutated_sets(seed: int, count: int) -> list[set[int]]:
    """Generate random sets and mutated copies of earlier ones to cover the full range of distances."""
    rng, sets = random.Random(seed), []
    for _ in range(count):
        if not sets or rng.random() < 0.04:
            sets.append(set(rng.sample(range(400), rng.randint(1, 80))))
        else:
            parent, mutation_rate = (
                rng.choice(sets[-rng.choice([3, 200]) :]),
                rng.random() / 8,
            )
            retained = {value for value in parent if rng.random() > mutation_rate}
            sets.append(
                retained
                | set(rng.sample(range(400), 1 + int(mutation_rate * len(parent))))
            )
    return sets


def flat(sets: list[set[int]]) -> Sets:
    return Sets.of([np.array(sorted(values)) for values in sets])


@pytest.mark.parametrize("threshold", ["0.3", "0.6", "0.8", "0.85", "1"])
@pytest.mark.parametrize("seed", range(3))
def test_join_region_finds_each_edge_exactly_once(seed, threshold):
    sets = generate_mutated_sets(seed, 300)
    copy_counts = np.arange(300) % 3 + 1
    random.Random(seed).shuffle(sets)
    components, neighbours = brute_force_groups(sets, Fraction(threshold))
    component_ids, degrees = join_region(
        flat(sets), copy_counts, np.zeros(300, int), 0, Fraction(threshold)
    )
    assert component_ids.tolist() == list(map(min, components))
    assert degrees.tolist() == [copy_counts[adjacent].sum() for adjacent in neighbours]


def test_pivots_partition_chain_and_replicate_only_boundary_rows():
    chain = flat([set(range(start, start + 100)) for start in range(0, 640, 5)])
    assignments = assign_cells(chain, choose_pivots(chain, 0.15), 0.15)
    assert sorted(assignments.row[~assignments.visiting]) == list(range(len(chain)))
    assert np.bincount(assignments.cell).max() < len(chain) / 8
    assert 0 < assignments.visiting.sum() < len(chain) / 2


def test_join_is_exact_when_oversized_regions_are_split_and_tiled(spark):
    dense_sets = [
        set(range(1000, 1060)) - {1000 + n % 60} | {2000 + n} for n in range(60)
    ]
    borderline_sets = [
        set(range(1000 + n % 7, 1060)) | {3000 + n, 4000 + n} for n in range(50)
    ]
    sets = generate_mutated_sets(7, 150) + dense_sets + borderline_sets
    rows = [(0, node, 2, sorted(values)) for node, values in enumerate(sets)]
    region_df = spark.createDataFrame(
        rows, "region long, node long, copies long, shingles array<long>"
    )
    degrees = Counter()
    components = [{node} for node in range(len(sets))]
    for row in link_regions(region_df, Fraction("0.85"), task_load=8000).collect():
        degrees[row.node] += row.links
        merged = components[row.node] | components[row.leader]
        for member in merged:
            components[member] = merged
    expected_components, neighbours = brute_force_groups(sets, Fraction("0.85"))
    assert components == expected_components
    assert [degrees[node] for node in range(len(sets))] == [
        2 * len(adjacent) for adjacent in neighbours
    ]


def mixed_corpus() -> list[tuple]:
    base = generate_text(150, "base")
    passage = generate_text(60, "passage")
    words = generate_text(400, "chain").split()
    texts = [
        *(replace_words(base, n % 5, n) for n in range(40)),
        *(" ".join(words[start : start + 100]) for start in range(0, 300, 6)),
        *(f"{passage} {generate_text(n, n)}" for n in range(0, 90, 3)),
        base.upper().replace(" ", "\t\n"),
        replace_words(generate_text(40_000, "long"), 100, "nearly"),
        *[
            "Two words",
            "two  WORDS",
            "two",
            "words two",
            "É",
            "é",
            "la " * 9,
            "la " * 30,
        ],
    ]
    return make_edge_case_rows() + list(enumerate(reversed(texts), 100))


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(4, 0.85), SimilarityConfig(task_load=6000)]
)
def test_near_duplicate_groups_match_brute_force(spark, like_a_cluster, similarity):
    rows = mixed_corpus()
    docs = with_conflicting_columns(documents(spark, rows))
    assert_rows_equal(
        near_duplicate_groups(docs, similarity), expected_groups(rows, similarity)
    )


def test_similarity_threshold_is_inclusive(spark):
    words = generate_text(23, "edge").split()
    other_words = generate_text(23, "beyond").split()
    rows = [(1, words), (2, words[:20]), (3, other_words), (4, other_words[:19])]
    docs = documents(
        spark, [(doc_id, " ".join(doc_words)) for doc_id, doc_words in rows]
    )
    expected = [(1, 20, 1, 1), (2, 17, 1, 1), (3, 20, 3, 0), (4, 16, 4, 0)]
    assert_rows_equal(near_duplicate_groups(docs, SimilarityConfig(4, 0.85)), expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(200, "text")
    other_text = generate_text(200, "other")
    retained_rows = [
        (2, replace_words(text, 1, 0)),
        (7, other_text, "de"),
        (8, None),
        (9, " "),
        (None, "no id"),
    ]
    duplicate_rows = [
        (5, text),
        (6, text),
        (None, text),
        (7, other_text, "de"),
        (7, other_text, "en"),
    ]
    docs, expected_df = (
        with_conflicting_columns(documents(spark, rows))
        for rows in (duplicate_rows + retained_rows, retained_rows)
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(deduplicated_df, expected_df.collect())


def test_rejects_invalid_similarity_config():
    for kwargs in ({"threshold": 0}, {"threshold": 1.1}, {"words_per_shingle": 0}):
        with pytest.raises(ValueError):
            SimilarityConfig(**kwargs)


def test_jaccard_groups_query_matches_reference_sql(spark):
    folder = tables_folder("sf0.01")
    assert_matches_sql(
        queries.jaccard_groups(spark, folder), queries.JACCARD_GROUPS_SQL, folder
    )
