import pytest

from tests.support import (
    assert_rows_equal,
    make_dictionary_df,
    make_keyword_df,
    make_search_df,
)
from watchgrain.operators.search import trends
from watchgrain.operators.search.genres import match_genre_hints, with_genre
from watchgrain.operators.search.keywords import top_keywords


def make_interest_df(spark, genres_by_month: dict[str, dict]):
    rows = [
        (month, user, f"{user} in {month}", genre)
        for month, genres in genres_by_month.items()
        for user, genre in genres.items()
    ]
    schema = "year_month string, user_id string, most_search string, genre string"
    return spark.createDataFrame(rows, schema)


def test_top_keywords_breaks_ties_and_treats_null_as_a_value(spark):
    keywords_by_user = {
        "1": "aab",
        "2": "ba",
        "3": [None, None, "a"],
        "4": ["", None],
        None: "z",
        "5": "😀ｚ",
    }
    rows = [
        (user, keyword, "2022-06-01")
        for user, keywords in keywords_by_user.items()
        for keyword in keywords
    ]
    top_df = top_keywords(make_search_df(spark, rows)).select("user_id", "most_search")
    assert_rows_equal(
        top_df,
        [("1", "a"), ("2", "a"), ("3", None), ("4", None), (None, "z"), ("5", "ｚ")],
    )


def test_null_keyword_does_not_match_literal_none_string(spark):
    dictionary_df = make_dictionary_df(
        spark, {"x": "Drama", "None": "News", "open": None}
    )
    searches_df = make_keyword_df(spark, ["x", None, "None", "nan", "open"]).select(
        "keyword"
    )
    common_rows = [("x", "Drama"), (None, "Other"), ("None", "News"), ("nan", "Other")]
    assert_rows_equal(
        with_genre(searches_df, dictionary_df), [*common_rows, ("open", "Other")]
    )
    assert_rows_equal(
        with_genre(searches_df, dictionary_df, keep_null_genre=True),
        [*common_rows, ("open", None)],
    )


def test_first_listed_hint_takes_precedence_regardless_of_position_in_keyword(spark):
    expected = [
        ("love on VTV3", "vtv", "TV Channel"),
        ("SPOTTER", "potter", "Drama"),
        ("master  key", None, "Other"),
        ("lóve", None, "Other"),
    ]
    searches_df = make_keyword_df(spark, [keyword for keyword, _, _ in expected])
    assert_rows_equal(match_genre_hints(searches_df).drop("searches"), expected)


def test_compares_two_months_by_category_for_returning_users_only(spark):
    june = {
        "1": "Drama",
        "2": "Drama",
        "3": None,
        "4": "News",
        "5": None,
        None: "News",
        "6": "Music",
    }
    july = {
        "1": "Drama",
        "2": "Romance",
        "3": "News",
        "4": None,
        "5": None,
        None: "News",
        "7": None,
    }
    interests_df = make_interest_df(spark, {"202206": june, "202207": july})
    trend_df = trends.compare_months(interests_df, ["202206", "202207"])
    expected = [
        ("1", "Unchanged", "Unchanged"),
        ("2", "Changed", "Drama - Romance"),
        ("3", "Changed", "News"),
        ("4", "Changed", "News"),
        ("5", "Changed", ""),
    ]
    assert_rows_equal(trend_df.select("user_id", "trending_type", "previous"), expected)


def test_same_month_in_different_years_gets_separate_columns(spark):
    genres_by_month = {
        "202106": {"1": "News"},
        "202205": {"1": "Drama", "2": "Drama"},
        "202206": {"1": "Drama"},
    }
    trend_df = trends.compare_months(
        make_interest_df(spark, genres_by_month), list(genres_by_month)
    )
    categories_df = trend_df.select(
        "category_t202106", "category_t202206", "trending_type"
    )
    assert_rows_equal(categories_df, [("News", "Drama", "Unchanged")])


@pytest.mark.parametrize(
    "months", [["202206"], ["202207", "202206"], ["202206"] * 2, ["06", "07"]]
)
def test_compare_months_requires_distinct_valid_months_in_order(spark, months):
    with pytest.raises(ValueError):
        trends.compare_months(make_interest_df(spark, {}), months)


def test_genre_without_outgoing_transitions_retains_projected_share(spark):
    genres_by_month = {
        "202206": {"1": "Drama", "2": "Drama"},
        "202207": {"1": "Drama", "2": "News"},
    }
    shares_df = trends.project_shares(
        make_interest_df(spark, genres_by_month), months_ahead=2
    )
    drama_rows = [(step, "Drama", 0.5 ** (step + 1)) for step in range(3)]
    assert_rows_equal(
        shares_df,
        drama_rows + [(step, "News", 1 - share) for step, _, share in drama_rows],
    )
