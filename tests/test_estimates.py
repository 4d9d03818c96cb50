"""Approximate query results stay within their documented error bounds."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.brute_force import table, viewing_shares
from tests.support import tables_folder
from watchgrain.operators.search.keywords import frequent_keywords
from watchgrain.operators.viewing.lookalikes import find_nearest_neighbours
from watchgrain.plans import estimates
from watchgrain.plans.sql_parts import SEARCHES, VIEWING


@pytest.fixture(params=["supplied", "odd"])
def folder(request, odd_folder):
    """Use the edge-case tables or the largest supplied ones; sketches are exact on small data."""
    return odd_folder if request.param == "odd" else tables_folder("sf0.1")


def test_audience_rollup(spark, folder):
    daily_sql = """SELECT log_date, category, list(contract) FROM viewing
        WHERE contract NOT NULL GROUP BY ALL"""
    exact = defaultdict(list)
    for day, category, contracts in table(folder, f"WITH {VIEWING} {daily_sql}"):
        week_start = day - timedelta(days=day.weekday())
        month_start = day.replace(day=1)
        for period in (
            ("day", day),
            ("week", week_start),
            ("month", month_start),
            ("all", None),
        ):
            exact[*period, category] += contracts
            exact[*period, "ALL"] += contracts

    rows = estimates.approx_audience_rollup(spark, folder).collect()
    assert {row[:3]: row.row_count for row in rows} == {
        key: len(exact[key]) for key in exact
    }
    for row in rows:
        assert row.contracts == pytest.approx(len(set(exact[row[:3]])), rel=0.05, abs=2)


def test_duration_quantiles(spark, folder):
    totals_sql = f"""WITH {VIEWING} SELECT year_month, category, contract, sum(total_duration)
        FROM viewing WHERE contract NOT NULL AND total_duration NOT NULL GROUP BY ALL"""
    exact = defaultdict(list)
    for month, category, _, total in table(folder, totals_sql):
        exact[month, category].append(total)

    rows = estimates.approx_duration_quantiles(spark, folder).collect()
    assert len(rows) == 5 * len(exact)
    for row in rows:
        values = np.sort(exact[row[:2]])
        ranks = np.flatnonzero(values == row.total_duration) + 1
        assert row.contracts == len(values)
        assert abs(ranks - len(values) * row.pct / 100).min() <= 0.005 * len(values) + 1


def test_frequent_keywords(spark, folder):
    counts_sql = f"""WITH {SEARCHES}
        SELECT year_month, keyword, count(*), sum(count(*)) OVER (PARTITION BY year_month)
        FROM searches WHERE keyword NOT NULL GROUP BY year_month, keyword"""
    reported = {
        row[:2]: row
        for row in estimates.approx_frequent_keywords(spark, folder).collect()
    }
    for month, keyword, search_count, total in table(folder, counts_sql):
        if row := reported.pop((month, keyword), None):
            assert search_count >= 0.001 * total >= abs(row.searches - search_count)
            assert row.month_searches == total
        else:
            assert search_count < 0.002 * total
    assert not reported


def test_frequent_keyword_thresholds_when_cardinality_exceeds_sketch_size(spark):
    row_id = F.col("id")
    keyword = F.when(row_id % 500 == 0, "at 0.002").when(
        row_id % 1001 == 1, "below 0.001"
    )
    searches = spark.range(500_000).select(
        F.to_date(F.lit("2022-06-01")).alias("log_date"),
        F.coalesce(keyword, row_id.cast("string")).alias("keyword"),
    )
    (row,) = frequent_keywords(searches).collect()
    assert (row.keyword, row.searches) == ("at 0.002", pytest.approx(1000, abs=500))


def test_lookalikes(spark, folder):
    shares = viewing_shares(folder)
    points = np.array(list(shares.values()))
    neighbours = defaultdict(list)
    for row in sorted(estimates.approx_lookalike_contracts(spark, folder).collect()):
        neighbours[row.contract].append(row)

    within_tolerance = []
    assert neighbours.keys() == shares.keys()
    for contract, rows in neighbours.items():
        distances = [
            np.linalg.norm(shares[contract] - shares[row.lookalike]) for row in rows
        ]
        assert np.allclose(
            [row.distance for row in rows], sorted(distances), atol=1e-12
        )
        assert [row.lookalike_rank for row in rows] == [1, 2, 3, 4, 5]
        assert len({row.lookalike for row in rows} - {contract}) == 5
        exact_kth_distance = np.partition(
            np.linalg.norm(points - shares[contract], axis=1), 5
        )[5]
        within_tolerance += [
            distance <= exact_kth_distance + 0.01 for distance in distances
        ]
    assert np.mean(within_tolerance) >= 0.99


@pytest.mark.parametrize(("contracts", "each"), [(1, 0), (3, 2), (10_000, 5)])
def test_lookalikes_with_identical_vectors(spark, like_a_cluster, contracts, each):
    shares = spark.range(contracts).select(
        F.col("id").cast("string").alias("contract"),
        F.lit([1.0, 0.0, 0.0]).alias("mix"),
    )
    rows = find_nearest_neighbours(shares, dimensions=3).collect()
    assert (
        len({(row.contract, row.lookalike) for row in rows})
        == len(rows)
        == contracts * each
    )
    assert all(row.distance == 0 and row.contract != row.lookalike for row in rows)
