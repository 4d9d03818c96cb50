import pytest

from tests.support import assert_rows_equal, make_viewing_df
from watchgrain.functions.categories import KIDS, MOVIES, Category, ProfileRules
from watchgrain.operators.viewing import habits, profile

TV = "Truyền Hình"
FILMS = "Phim Truyện"
SPORT = "Thể Thao"
CHILDREN = "Thiếu Nhi"
FUN = "Giải Trí"


def make_april_rows(contract, app_name, duration, *days):
    return [(contract, app_name, duration, f"2022-04-{day:02d}") for day in days]


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        *make_april_rows("tie", "VOD", 10, 1),
        *make_april_rows("tie", "CHANNEL", 10, 1),
        *make_april_rows("tie", "SPORT", 3, 2),
        *make_april_rows("low tie", "RELAX", 2, 1),
        *make_april_rows("low tie", "CHILD", 2, 1),
        *make_april_rows("unknown apps", "Kplus", 50, 1),
        *make_april_rows("unknown apps", None, 5, 2),
        *make_april_rows("zero", "RELAX", 0, 1),
        *make_april_rows("negative", "CHILD", None, 1),
        *make_april_rows("negative", "SPORT", -4, 1),
        *make_april_rows(None, "VOD", 7, 1),
        *make_april_rows("15 days", "KPLUS", 2**31, *range(1, 16)),
        *make_april_rows("14 days", "DANET", 1, 14, *range(1, 15)),
        *make_april_rows("15 with unknown", "zzz", 1, *range(1, 15)),
        *make_april_rows("15 with unknown", "BHD", 2, 15),
    ]
    return {
        row.contract: row
        for row in profile.contract_profiles(make_viewing_df(spark, rows)).collect()
    }


def test_tie_break_and_taste_use_separate_category_orders(profiles):
    tie = profiles["tie"]
    low_tie = profiles["low tie"]
    assert (tie.most_watch, tie.taste) == (TV, f"{FILMS}-{SPORT}-{TV}")
    assert (low_tie.most_watch, low_tie.taste) == (CHILDREN, f"{FUN}-{CHILDREN}")


def test_unmapped_apps_are_summed_but_excluded_from_preferences(profiles):
    row = profiles["unknown apps"]
    assert (row.unmapped, row.television, row.most_watch, row.taste) == (
        55,
        None,
        None,
        "",
    )


def test_zero_and_negative_durations_count_as_watched_but_null_does_not(profiles):
    assert (profiles["zero"].entertainment, profiles["zero"].taste) == (0, FUN)
    assert (profiles["negative"].most_watch, profiles["negative"].taste) == (
        SPORT,
        SPORT,
    )


def test_null_contracts_form_one_group_with_null_activity_level(profiles):
    assert (profiles[None].movies, profiles[None].active) == (7, None)


def test_fifteen_distinct_days_in_any_app_count_as_high_activity(profiles):
    labels = [
        profiles[name].active for name in ("15 days", "14 days", "15 with unknown")
    ]
    assert labels == ["High", "Low", "High"]
    assert profiles["15 days"].television == 15 * 2**31


def test_same_day_in_different_months_is_counted_separately(spark):
    days = ["2022-01-31", "2022-03-31", "2023-01-31"]
    viewing = make_viewing_df(spark, [("c", "VOD", 1, day) for day in days])
    assert profile.contract_profiles(viewing).first().active_days == 3


def test_applies_custom_profile_rules(spark):
    radio = Category("radio", "Radio", ("RADIO",))
    rules = ProfileRules(
        (radio, MOVIES), (MOVIES, radio), taste_separator="+", high_activity_days=2
    )
    rows = (
        make_april_rows("c", "RADIO", 1, 1)
        + make_april_rows("c", "VOD", 1, 2)
        + make_april_rows("c", "SPORT", 9, 2)
    )
    expected = ("c", 2, 1, 1, 9, "High", "Radio", f"{FILMS}+Radio")
    assert_rows_equal(
        profile.contract_profiles(make_viewing_df(spark, rows), rules), [expected]
    )


def test_taste_order_must_match_mapped_categories():
    with pytest.raises(ValueError, match="taste_order"):
        ProfileRules(mapped=(MOVIES, KIDS))


@pytest.mark.parametrize("window", [1, 2, 31, 32])
def test_viewing_day_counts_for_exactly_the_trailing_window(spark, window):
    rows = [("c", "VOD", 1, "1969-12-20"), (None, "VOD", 1, "1970-03-01")]
    activity = habits.rolling_activity(
        make_viewing_df(spark, rows), window, high_days=1
    )
    days = activity.orderBy("as_of").collect()
    assert [day.high_contracts for day in days] == [1] * window + [0] * (
        len(days) - window
    )
    assert [n for n, day in enumerate(days) if day.entered_high or day.left_high] == [
        0,
        window,
    ]
