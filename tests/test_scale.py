"""Check the physical plan properties that the jobs rely on at scale."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_dictionary_df,
    get_physical_plan,
    tables_folder,
    make_viewing_df,
)
from watchgrain.functions.categories import Category, ProfileRules
from watchgrain.functions.dates import DayRange
from watchgrain.jobs.trend_correction import StoredTrend
from watchgrain.operators.common.skew import join_skewed_lookup
from watchgrain.operators.search import related
from watchgrain.operators.search.genres import with_genre
from watchgrain.operators.viewing.baskets import mine_association_rules
from watchgrain.operators.viewing.profile import contract_profiles, range_profiles
from watchgrain.operators.viewing.raw_lines import get_valid_viewing
from watchgrain.plans.catalog import QUERIES
from watchgrain.plans.keywords import RELATED_TITLES_SQL
from watchgrain.sources.merged_table import MergedTable
from watchgrain.sources.tables import Tables


@pytest.fixture
def plan(spark):
    return lambda name: get_physical_plan(
        QUERIES[name](spark, tables_folder("sf0.001"))
    )


@pytest.fixture
def hot_rows(spark, like_a_cluster, configure):
    """Build rows where a third share one keyword, and lower the AQE skew thresholds to match."""
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    keyword = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    return spark.range(30_000, numPartitions=8).select(
        keyword.alias("keyword"), F.xxhash64("id")
    )


@pytest.fixture
def correction_plan(spark, tmp_path, hot_rows, monkeypatch):
    """Provide a function that relabels the hot keyword in a stored trend and returns the plan."""
    keyword_exprs = "keyword AS most_searched_t6", "string(NULL) AS most_searched_t7"
    category_exprs = "'News' AS category_t6", "'News' AS category_t7"
    trend_exprs = "'Unchanged' AS trending_type", "'Unchanged' AS previous"
    users = hot_rows.toDF("keyword", "user")
    trend = StoredTrend(spark, str(tmp_path), ["202206", "202207"])
    trend.start(
        users.selectExpr(
            "string(user) AS user_id", *keyword_exprs, *category_exprs, *trend_exprs
        )
    )
    original_stage, staged_dfs = MergedTable.stage, []

    def spy_on_stage(table, rows):
        staged_dfs.append(rows)
        return original_stage(table, rows)

    def apply_correction() -> str:
        assert (
            trend.correct(make_dictionary_df(spark, {"hot": "Drama"})).count() == 10_000
        )
        assert len(staged_dfs[0].collect()) == 30_000
        return get_physical_plan(staged_dfs[0])

    monkeypatch.setattr(MergedTable, "stage", spy_on_stage)
    return apply_correction


def test_monthly_profiles_use_one_column_pruned_scan_and_one_shuffle(plan, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan_text = plan("content_profile_monthly")
    assert (plan_text.count("FileScan"), plan_text.count("Exchange")) == (1, 1)
    assert not re.search("device|record_id|Expand|Join|Sort", plan_text)


def test_top_keywords_use_partial_aggregation_before_each_shuffle(plan):
    plan_text = plan("search_top_keyword")
    assert plan_text.count("Exchange") == plan_text.count("functions=[partial_") == 2
    assert not re.search("Window|rangepartitioning", plan_text)


def test_date_range_profiles_use_one_shuffle(spark):
    viewing = Tables(spark, tables_folder("sf0.001")).viewing
    profiles = range_profiles(viewing, DayRange.parse("20220101", "20220630")).drop(
        "rows"
    )
    assert get_physical_plan(profiles).count("Exchange") == 1
    assert_rows_equal(profiles, contract_profiles(viewing).collect())


def test_trend_comparison_uses_two_shuffles(plan):
    assert plan("trend_classify").count("Exchange hashpartitioning") == 2


def test_association_rules_over_forty_codes_match_brute_force(spark):
    codes = [f"A{n:02}" for n in range(40)]
    rng = random.Random(4)
    baskets = [
        {c for n, c in enumerate(codes) if rng.random() < 2 / (n + 3)}
        for _ in range(99)
    ]
    baskets.append(set(codes))

    def count_support(*itemset: str) -> int:
        return sum(basket.issuperset(itemset) for basket in baskets)

    expected, itemsets = [], list(zip(codes))
    while itemsets := [
        (*s, c)
        for s in itemsets
        for c in codes
        if c > s[-1] and count_support(*s, c) >= 5
    ]:
        candidate_rules = (
            ([c for c in s if c != rhs], rhs) for s in itemsets for rhs in s
        )
        expected += [
            (",".join(lhs), rhs, count_support(*lhs, rhs))
            for lhs, rhs in candidate_rules
            if 2 * count_support(*lhs, rhs) >= count_support(*lhs)
        ]
    category = Category("everything", "Everything", tuple(codes))
    rows = [
        (str(n), code, 1, "2022-04-01")
        for n, basket in enumerate(baskets)
        for code in basket
    ]
    actual = mine_association_rules(
        make_viewing_df(spark, rows), rules=ProfileRules((category,), (category,))
    )
    assert_rows_equal(actual.select("antecedent", "consequent", "baskets"), expected)


def test_trend_comparison_pushes_down_month_filter(plan):
    assert re.search(
        r"PushedFilters: \[Or\(And\(GreaterThanOrEqual\(log_date",
        plan("trend_classify"),
    )


@pytest.mark.parametrize(
    "name", ["search_top_keywords_ranked", "search_rising_keywords"]
)
def test_top_n_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan(name))


def test_viewing_lines_are_parsed_once_without_python_udfs(spark):
    plan_text = get_physical_plan(
        get_valid_viewing(Tables(spark, tables_folder("sf0.001")).viewing_lines)
    )
    assert plan_text.count("from_json(StructField(_source") == 1
    assert "Python" not in plan_text


def test_replies_are_parsed_once_when_filtering_on_parsed_values(plan):
    assert plan("genre_reply_accuracy").count("from_json(MapType") == 1


def test_computed_lookup_uses_skew_join(hot_rows):
    joined = join_skewed_lookup(
        hot_rows, hot_rows.groupBy("keyword").count(), "keyword"
    )
    assert len(joined.collect()) == 30_000
    assert "skew=true" in get_physical_plan(joined)


def test_genre_lookup_uses_skew_join_when_dictionary_is_too_large_to_broadcast(
    spark, hot_rows
):
    joined = with_genre(hot_rows, Tables(spark, tables_folder("sf0.001")).dictionary)
    assert len(joined.collect()) == 30_000
    assert "skew=true" in get_physical_plan(joined)


def test_small_correction_set_avoids_shuffle(correction_plan, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    assert "ShuffleQueryStage" not in correction_plan()


def test_large_correction_set_is_shuffled_once_and_uses_skew_join(correction_plan):
    plan_text = correction_plan()
    assert (
        "skew=true" in plan_text
        and "ReusedExchange" in plan_text
        and "REBALANCE" not in plan_text
    )


def test_title_audiences_use_skew_join(spark, hot_rows):
    searches = hot_rows.toDF("keyword", "user_id")
    audiences = related.title_audiences(
        searches, make_dictionary_df(spark, {"hot": "Drama"})
    )
    assert len(audiences.collect()) == 10_000
    assert "skew=true" in get_physical_plan(audiences)


def test_related_titles_match_sql_when_split_into_many_blocks(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(related, "_COUNTERS_PER_TASK", 50)
    tables = Tables(spark, folder)
    audiences = related.title_audiences(tables.searches, tables.dictionary)
    actual = related.related_titles(audiences, rows_per_shard=60)
    assert_matches_sql(actual, RELATED_TITLES_SQL, folder)
