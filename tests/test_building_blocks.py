"""Test the common operators against brute-force references on multi-partition data."""

import itertools
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import assert_rows_equal
from watchgrain.operators.common import (
    components,
    edit_distance,
    ranking,
    skew,
    timeline,
)

pytestmark = pytest.mark.usefixtures("like_a_cluster")

MIDNIGHT = datetime(2022, 6, 1)


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    lengths = range(max_length + 1)
    return [
        "".join(letters)
        for n in lengths
        for letters in itertools.product(alphabet, repeat=n)
    ]


def test_running_totals_include_ties_and_span_range_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("aab"), rng.randrange(60), rng.randrange(-5, 9)) for _ in range(500)
    ]
    df = spark.createDataFrame(rows, "group string, place int, value int")
    totals_df = ranking.with_running_totals(
        df, ["group"], [F.desc("place")], so_far=(F.sum, "value")
    )
    expected = [
        (*row, sum(v for g, p, v in rows if g == row[0] and p >= row[1]))
        for row in rows
    ]
    assert_rows_equal(totals_df, expected)


def test_row_index_is_contiguous(spark):
    df = spark.range(0, 3000, 3).repartition(5)
    assert_rows_equal(
        ranking.with_row_index(df, ["id"], "n"), [(3 * n, n) for n in range(1000)]
    )


def test_top_per_group_rejects_limit_too_large_for_pushdown(spark):
    with pytest.raises(ValueError, match="limit"):
        ranking.top_per_group(spark.range(3), [], ["id"], 10**6, "rank")


def test_group_totals_are_added_to_every_row_and_skewed_group_is_split(spark):
    df = spark.range(6000).withColumn("group", F.greatest(F.col("id") - 5997, F.lit(0)))
    totals_df = skew.with_group_totals(
        df, ["group"], "id", size=(F.sum, F.lit(1)), top=(F.max, "id")
    )
    assert_rows_equal(
        totals_df,
        [(n, 0, 5998, 5997) for n in range(5998)]
        + [(5998, 1, 1, 5998), (5999, 2, 1, 5999)],
    )
    partition_counts_df = totals_df.groupBy(F.spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] < 6000 / 4


def test_has_hot_group_detects_only_groups_larger_than_one_partition(spark):
    df = spark.range(300_000)
    assert skew.has_hot_group(df, F.least("id", F.lit(200_000)))
    assert not skew.has_hot_group(df, F.col("id") % 100)
    assert not skew.has_hot_group(df.limit(0), "id")


@pytest.mark.parametrize("crowded", [False, True])
def test_finds_previous_event_across_time_buckets_and_range_partitions(
    spark, monkeypatch, crowded
):
    monkeypatch.setattr(timeline, "has_hot_group", lambda *_: crowded)
    rng = random.Random(2)
    offsets = [
        3600 * rng.randrange(-2, 3) + 20 * rng.randrange(-15, 15) for _ in range(150)
    ]
    events = [
        (rng.choice("uv"), MIDNIGHT + timedelta(seconds=s), n)
        for n, s in enumerate(offsets)
    ]
    df = spark.createDataFrame(events, "user string, at timestamp_ntz, id int")

    sorted_events = sorted(events)
    expected = [
        (
            *event,
            (
                prev[2]
                if prev[0] == event[0] and (event[1] - prev[1]).seconds <= 120
                else None
            ),
        )
        for prev, event in zip([(None,) * 3, *sorted_events], sorted_events)
    ]
    assert_rows_equal(
        timeline.with_previous(df, "user", "at", ["id"], "id", 120, "previous"),
        expected,
    )


def test_as_of_join_matches_latest_change_at_or_before_event_time(spark):
    rng = random.Random(3)

    def generate_events(users, count):
        return [
            (rng.choice(users), MIDNIGHT + timedelta(minutes=20 * rng.randrange(60)))
            for _ in range(count)
        ]

    events = generate_events("uvw", 300)
    events_with_nulls = [("u", None), (None, MIDNIGHT)]
    changes = [
        (*event, n) for n, event in enumerate(dict.fromkeys(generate_events("uvx", 30)))
    ]
    joined_df = timeline.as_of_join(
        spark.createDataFrame(
            events + events_with_nulls, "user string, at timestamp_ntz"
        ),
        spark.createDataFrame(changes, "user string, since timestamp_ntz, value int"),
        key="user",
        event_time="at",
        change_time="since",
        value="value",
    )
    expected = [
        (
            user,
            ts,
            max((c for c in changes if c[0] == user and c[1] <= ts), default=[None])[
                -1
            ],
        )
        for user, ts in events
    ]
    assert_rows_equal(
        joined_df, expected + [(*event, None) for event in events_with_nulls]
    )


def test_duplicate_events_are_distributed_across_partitions(spark):
    event_time = F.lit(MIDNIGHT.isoformat()).cast("timestamp_ntz")
    duplicates_df = spark.range(40_000, numPartitions=8).select(
        F.lit("u").alias("user"), event_time.alias("at"), F.lit(7).alias("id")
    )
    result_df = timeline.with_previous(
        duplicates_df, "user", "at", ["id"], "id", 120, "previous"
    )
    partition_counts = (
        result_df.groupBy(F.spark_partition_id()).agg(F.count("previous")).collect()
    )
    assert sum(count for _, count in partition_counts) == 39_999
    assert max(count for _, count in partition_counts) <= 20_000


@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_edit_distance_join_finds_all_pairs_within_threshold(spark, most):
    texts = generate_all_strings("a😀", 7)
    pairs_df = edit_distance.edit_distance_join(
        spark.createDataFrame(list(zip(texts)), "text string"),
        spark.createDataFrame(list(zip(texts[::3])), "target string"),
        most,
    )
    distances = (
        (a, b, brute_force.bounded_edit_distance(a, b, most))
        for a in texts
        for b in texts[::3]
    )
    assert_rows_equal(
        pairs_df.distinct(), [pair for pair in distances if pair[2] is not None]
    )


def test_one_edit_links_yield_same_components_as_brute_force(spark):
    rng = random.Random(4)
    texts = set(rng.sample(generate_all_strings("ab😀", 7), 200))
    for length in (99, 100, 101, 102, 400):
        for pos in (0, length // 2, length - 1):
            long_text = "".join(rng.choices("abc", k=length))
            texts |= {
                long_text,
                long_text[:pos] + rng.choice(["", "x"]) + long_text[pos + 1 :],
            }
    for pos in range(122):
        for num_removed in (0, 1):
            long_text = "".join(rng.choices("abc", k=121))
            texts |= {long_text, long_text[:pos] + "x" + long_text[pos + num_removed :]}
    df = spark.createDataFrame(list(zip(texts)), "text string")
    text_by_signature = dict(
        df.select(edit_distance.signature(F.col("text")), "text").collect()
    )
    edges = [
        (text_by_signature[a], text_by_signature[b])
        for a, b in edit_distance.find_one_edit_links(df).collect()
    ]
    reference_edges = [
        pair
        for pair in itertools.combinations(texts, 2)
        if brute_force.bounded_edit_distance(*pair, 1)
    ]
    assert brute_force.connected_components(
        texts, edges
    ) == brute_force.connected_components(texts, reference_edges)


@pytest.mark.parametrize("edges_per_patch", [1, 40, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(
    spark, configure, monkeypatch, edges_per_patch
):
    monkeypatch.setattr(components, "_BATCHES_PER_PATCH", 1)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(edges_per_patch)})
    rng = random.Random(5)
    edges = [(n, n + 1) for n in range(300)] + [(400, n) for n in range(400, 700)]
    edges += [(rng.randrange(700, 1000), rng.randrange(700, 1000)) for _ in range(150)]
    edges_df = spark.createDataFrame(edges, "a long, b long")
    labelled_df = components.with_component(spark.range(1000), "id", edges_df)
    expected = brute_force.connected_components(range(1000), edges)
    members = labelled_df.groupBy("component").agg(F.collect_set("id")).collect()
    assert {frozenset(ids) for _, ids in members} == set(expected.values())
