"""Test queries against hand-computed results on small tables with ties, nulls and boundaries."""

import json
from datetime import date, datetime

import pytest

from tests.odd_tables import write_tables
from tests.support import assert_rows_equal
from watchgrain.plans.catalog import QUERIES

TELEVISION = "Truyền Hình"
MOVIES = "Phim Truyện"
SPORTS = "Thể Thao"
DICTIONARY = [
    ("a", "Action"),
    ("b", "Action"),
    ("d", "Drama"),
    ("n", "News"),
    ("void", None),
]


def make_viewing_row(
    contract, app_name="VOD", duration=1, day="04-01", device=None
) -> tuple:
    return 1, date.fromisoformat(f"2022-{day}"), (contract, app_name, duration, device)


def make_search_row(user_id, keyword, day, event_time=None) -> tuple:
    return (
        1,
        date.fromisoformat(f"2022-{day}"),
        parse_timestamp(event_time),
        user_id,
        keyword,
        None,
    )


def parse_timestamp(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(f"2022-{text}")


def make_june_july_searches(keywords_by_user: dict) -> list[tuple]:
    """Build search rows from a mapping of user ID to (June keywords, July keywords)."""
    return [
        make_search_row(user_id, keyword, day)
        for user_id, monthly_keywords in keywords_by_user.items()
        for keywords, day in zip(monthly_keywords, ("06-30", "07-01"))
        for keyword in keywords
    ]


@pytest.fixture
def query(spark, tmp_path):
    def run_query(name: str, **tables):
        return QUERIES[name](
            spark, write_tables(tmp_path, genre_dictionary=DICTIONARY, **tables)
        )

    return run_query


def test_unified_customer_profile(query):
    links = [
        *[
            ("mover", "left", parse_timestamp("01-01")),
            ("mover", "home", parse_timestamp("02-01")),
        ],
        *[
            ("tied", "other", parse_timestamp("01-01")),
            ("tied", "home", parse_timestamp("01-01")),
        ],
        *[("undated", "left", None), ("undated", "june", parse_timestamp("01-01"))],
        *[
            ("undated", None, parse_timestamp("03-01")),
            (None, "nobody", None),
            ("blank", "void", None),
        ],
    ]
    keywords_by_user = {
        "mover": ("dda", "n"),
        "tied": ("aa", "b"),
        "undated": ([None, "a"], ""),
        "blank": (["void"], "d"),
    }
    viewing_rows = [
        make_viewing_row("home"),
        make_viewing_row("alone", "RADIO"),
        make_viewing_row("may", day="05-01"),
        make_viewing_row(None),
    ]
    tables = {
        "content_log": viewing_rows,
        "account_links": links,
        "search_log": make_june_july_searches(keywords_by_user),
    }
    expected = [
        ("home", "Low", MOVIES, MOVIES, 2, "a", "Action", "b", "Action", "Unchanged"),
        ("alone", "Low", None, "", 0, None, None, None, None, None),
        ("june", None, None, None, 1, None, "Other", None, None, None),
        ("void", None, None, None, 1, "void", "Other", "d", "Drama", "Changed"),
    ]
    assert_rows_equal(query("unified_customer_profile", **tables), expected)


def test_activity_share(query):
    viewing_rows = [
        make_viewing_row(contract, "RADIO", None, f"04-{day:02}")
        for contract, active_days in [
            ("high", 15),
            ("low", 14),
            ("low", 14),
            ("", 1),
            (None, 20),
        ]
        for day in range(1, active_days + 1)
    ]
    shares_df = query(
        "kpi_activity_share",
        content_log=[*viewing_rows, make_viewing_row("low", day="05-01")],
    )
    expected_april = [("202204", "High", 1, 3, 1 / 3), ("202204", "Low", 2, 3, 2 / 3)]
    assert_rows_equal(shares_df, [*expected_april, ("202205", "Low", 1, 1, 1.0)])


def test_category_consumption(query):
    viewing_rows = [
        *[
            make_viewing_row("x", "VOD", 2),
            make_viewing_row("x", "VOD", 2),
            make_viewing_row(None, "SPORT", 4),
        ],
        *[
            make_viewing_row("x", "APP", 3),
            make_viewing_row("y", "KPlus", -1),
            make_viewing_row("z", "APP", None),
        ],
        *[make_viewing_row("x", "CHILD", None), make_viewing_row("x", "vod", 99)],
        *[
            make_viewing_row("x", "VOD", 5, "05-01"),
            make_viewing_row("x", "SPORT", -5, "05-01"),
        ],
    ]
    expected = [
        ("202204", MOVIES, 4, 1, 0.4, 1),
        ("202204", SPORTS, 4, 0, 0.4, 1),
        ("202204", TELEVISION, 2, 2, 0.2, 3),
        ("202205", MOVIES, 5, 1, None, 1),
        ("202205", SPORTS, -5, 1, None, 2),
    ]
    assert_rows_equal(
        query("kpi_category_consumption", content_log=viewing_rows), expected
    )


def test_profile_cube(query):
    viewing_rows = [
        make_viewing_row("x", "VOD", 2),
        make_viewing_row("x", "RADIO", 5, "04-02"),
        make_viewing_row("y", "VOD", None),
    ]
    cube_df = query(
        "kpi_profile_cube", content_log=[*viewing_rows, make_viewing_row(None)]
    ).drop("year_month")
    groups = [
        ("ALL", "ALL", 2, 7, 1.5),
        *(
            (*labels, 1, 7, 2.0)
            for labels in [(MOVIES, MOVIES), (MOVIES, "ALL"), ("ALL", MOVIES)]
        ),
        *(
            (*labels, 1, None, 1.0)
            for labels in [(None, ""), (None, "ALL"), ("ALL", "")]
        ),
    ]
    assert_rows_equal(
        cube_df,
        [
            (activity_level, *group)
            for activity_level in ("Low", "ALL")
            for group in groups
        ],
    )


TRANSITION_SEARCHES = make_june_july_searches(
    {
        "same genre": ("a", "b"),
        "tie in june": ("da", "d"),
        "majority": ("b", "add"),
        "both unknown": (["void"], ["void"]),
        "one unknown": (["void"], "n"),
        "null wins": ("n", ["a", None]),
        "june only": ("n", ""),
        None: ("n", "n"),
    }
)


def test_genre_ranking(query):
    expected_june = [
        ("Action", 3, 3 / 8, 1),
        ("News", 3, 3 / 8, 1),
        ("Other", 2, 2 / 8, 3),
    ]
    expected_july = [
        *((genre, 2, 2 / 7, 1) for genre in ("Drama", "News", "Other")),
        ("Action", 1, 1 / 7, 4),
    ]
    expected = [("202206", *row) for row in expected_june] + [
        ("202207", *row) for row in expected_july
    ]
    assert_rows_equal(
        query("kpi_genre_ranking", search_log=TRANSITION_SEARCHES), expected
    )


def test_changed_share(query):
    assert_rows_equal(
        query("kpi_changed_share", search_log=TRANSITION_SEARCHES), [(6, 5, 1, 5 / 6)]
    )


def test_top_transitions(query):
    expected = [(1, "Action - Drama", 2, 0.4), (2, "", 1, 0.2), (3, "News", 1, 0.2)]
    assert_rows_equal(
        query("kpi_top_transitions", search_log=TRANSITION_SEARCHES), expected
    )


def test_search_to_view_conversion(query):
    links = [
        ("u", "new", parse_timestamp("06-10 12:00")),
        ("u", "tie", parse_timestamp("06-10 12:00")),
    ]
    links += [
        ("u", "old", parse_timestamp("06-01")),
        ("u", "undated", None),
        ("u", None, parse_timestamp("06-11")),
    ]
    viewing_rows = [
        make_viewing_row("new", day="06-11"),
        make_viewing_row("old", duration=0, day="06-10"),
    ]
    search_rows = [
        make_search_row("u", "a", "06-10", "06-10 12:00"),
        make_search_row("u", "a", "06-10", "06-10 11:59:59.999999"),
        make_search_row("u", "a", "06-12", "06-12 00:00"),
        make_search_row("u", "d", "07-01", "06-11 23:59"),
        make_search_row("u", None, "06-01", "05-31 23:59"),
        make_search_row("u", "void", "06-11"),
        make_search_row(None, "unknown", "06-11", "06-11 10:00"),
    ]
    tables = {
        "account_links": links,
        "content_log": viewing_rows,
        "search_log": search_rows,
    }
    expected = [
        ("202206", "Action", 3, 3, 1, 1 / 3),
        ("202206", "Other", 3, 0, 0, None),
        ("202207", "Drama", 1, 1, 1, 1.0),
    ]
    assert_rows_equal(query("search_to_view_conversion", **tables), expected)


def test_household_identities(query):
    device_links = [
        ("b", "box"),
        ("c", "box"),
        ("c", "u2"),
        ("x", ""),
        ("y", ""),
        ("", "z1"),
        ("z", "z1"),
    ]
    user_links = [
        ("u1", "c"),
        ("u1", "B"),
        ("u1", "B"),
        ("u2", "x"),
        ("", "x"),
        ("", "z"),
        ("u2", None),
    ]
    households_df = query(
        "household_identities",
        content_log=[
            make_viewing_row(contract, device=device)
            for contract, device in device_links
        ],
        account_links=[(*link, None) for link in user_links],
    )
    singleton_households = [
        ("x", "x", 1, 0, 1),
        ("y", "y", 1, 0, 0),
        ("z", "z", 1, 1, 0),
    ]
    assert_rows_equal(
        households_df,
        [*((contract, "B", 3, 2, 1) for contract in "Bbc"), *singleton_households],
    )


def test_genre_mix_drift(query):
    keywords_by_user = {
        "equal": ("ad", "abdd"),
        "disjoint": ("a", [None, "void"]),
        "tie": ("aaa", "and"),
        "june only": ("a", ""),
        None: ("a", "d"),
    }
    expected = [("equal", 2, 4, 0.0, None), ("disjoint", 1, 2, 1.0, "Other")]
    drift_df = query(
        "genre_mix_drift", search_log=make_june_july_searches(keywords_by_user)
    )
    assert_rows_equal(drift_df, [*expected, ("tie", 3, 3, 2 / 3, "Drama")])


def test_genre_reply_accuracy(query):
    # Synthetic model replies.
    replies = [
        (1, "06-02", {"tie": "Drama", "odd": "Fantasy", "unlabelled": "News"}),
        (2, "06-02", {"tie": "Action", "wrong": "Action"}),
        (3, "06-01", {"tie": "News"}),
        (4, "06-03", {"wrong": None}),
    ]
    calls = [
        (request_id, parse_timestamp(ts), list(answers), json.dumps(answers))
        for request_id, ts, answers in replies
    ]
    labels = [
        ("tie", "Drama"),
        ("tie", "Action"),
        ("odd", "Other"),
        ("unasked", "News"),
    ]
    labels += [("wrong", "Drama"), ("wrong", "Fantasy"), ("wrong", "Fantasy")]
    label_rows = [
        (n, parse_timestamp("06-01"), *label) for n, label in enumerate(labels)
    ]
    result_df = query(
        "genre_reply_accuracy", classifier_replies=calls, keyword_labels=label_rows
    )
    expected = [("Action", 1, 2, 1, 0.5, 1.0), ("Drama", 1, 0, 0, None, 0.0)]
    assert_rows_equal(
        result_df.filter("labelled + predicted > 0"),
        [*expected, ("Other", 1, 1, 1, 1.0, 1.0)],
    )
    assert result_df.count() == 14


def test_search_user_turnover(query):
    months_by_user = {"stays": "4557", "pauses": "46", "joins": "67", None: "459"}
    search_rows = [
        make_search_row(user, None, f"0{month}-01")
        for user in months_by_user
        for month in months_by_user[user]
    ]
    expected = [
        ("202204", 2, 2, 0, 0, 0),
        ("202205", 1, 0, 1, 0, 1),
        ("202206", 2, 1, 0, 1, 1),
        ("202207", 2, 0, 1, 1, 1),
        ("202209", 0, 0, 0, 0, 0),
    ]
    assert_rows_equal(query("search_user_turnover", search_log=search_rows), expected)


def test_viewer_ranking(query):
    durations = [
        ("w", 3),
        ("w", 3),
        ("w", -9),
        ("x", 2),
        ("y", 2),
        ("z", 1),
        ("idle", 0),
        (None, 50),
    ]
    viewing_rows = [
        make_viewing_row(contract, "RADIO", duration)
        for contract, duration in durations
    ]
    ranking_df = query("content_viewer_ranking", content_log=viewing_rows).drop(
        "year_month"
    )
    tied_rows = [(contract, 2, 2, 3, 10 / 11) for contract in "xy"]
    assert_rows_equal(
        ranking_df, [("w", 6, 1, 1, 6 / 11), *tied_rows, ("z", 1, 4, 8, 1.0)]
    )


def test_association_rule_thresholds_are_inclusive(query):
    viewing_rows = [make_viewing_row(str(n), "APP") for n in range(16)]
    viewing_rows += [
        make_viewing_row("both"),
        make_viewing_row("both", "SPORT"),
        make_viewing_row("one"),
        make_viewing_row("one", "SPORT", None),
    ]
    viewing_rows += [
        make_viewing_row(contract, "SPORT", day="05-01") for contract in ("both", "one")
    ]
    viewing_rows += [make_viewing_row("empty", "RADIO"), make_viewing_row(None)]
    rules_df = query("taste_association_rules", content_log=viewing_rows)
    assert_rows_equal(rules_df, [("VOD", "SPORT", 1, 1 / 20, 1 / 2, 10 / 3)])
