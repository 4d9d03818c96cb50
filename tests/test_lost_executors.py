"""Results stay the same when Spark must recompute shuffle output, as after losing an executor."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest

from tests.support import assert_matches_sql
from watchgrain.plans import audience, backfills, customers, genres

# Queries that depend on sampled range boundaries, partition IDs or iterative algorithms.
CASES = {
    audience.content_viewer_ranking: audience.CONTENT_VIEWER_RANKING_SQL,
    genres.genre_pending_batches: genres.GENRE_PENDING_BATCHES_SQL,
    customers.search_to_view_conversion: customers.SEARCH_TO_VIEW_CONVERSION_SQL,
    customers.household_identities: customers.HOUSEHOLD_IDENTITIES_SQL,
    backfills.genre_cache_upsert: backfills.GENRE_CACHE_UPSERT_SQL,
}


@contextmanager
def losing_shuffle_output(spark):
    """Unregister the map output of each new shuffle once and yield the affected shuffle IDs."""
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    stop_event, invalidated_ids = Event(), set()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, tracker.shuffleStatuses().keySet().mkString(" ").split()))

    def invalidate_new_shuffles(existing_ids: set[int]) -> None:
        while not stop_event.wait(0.01):
            for shuffle_id in get_shuffle_ids() - existing_ids - invalidated_ids:
                if tracker.getNumAvailableOutputs(shuffle_id):
                    invalidated_ids.add(shuffle_id)
                    tracker.unregisterAllMapAndMergeOutput(shuffle_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(invalidate_new_shuffles, get_shuffle_ids())
        try:
            yield invalidated_ids
        finally:
            stop_event.set()
    future.result()


@pytest.mark.parametrize("query", CASES)
def test_lost_shuffle_output_does_not_change_results(
    spark, odd_folder, like_a_cluster, query
):
    with losing_shuffle_output(spark) as invalidated_ids:
        assert_matches_sql(query(spark, odd_folder), CASES[query], odd_folder)
    assert len(invalidated_ids) >= 3
