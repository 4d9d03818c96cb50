"""Property-based tests comparing Spark operators with pure-Python references on generated logs."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import groupby

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_rows_equal, make_search_df, make_viewing_df
from watchgrain.functions.categories import ProfileRules
from watchgrain.operators.search.keywords import top_keywords
from watchgrain.operators.viewing.habits import activity_streaks
from watchgrain.operators.viewing.profile import contract_profiles

RULES = ProfileRules(high_activity_days=4)
HYPOTHESIS_SETTINGS = settings(
    max_examples=12, deadline=None, database=None, derandomize=True
)

# Dates cover a year boundary, a leap day and a multi-month gap.
days = st.builds(
    lambda start, offset: (start + timedelta(offset)).isoformat(),
    st.sampled_from([date(2023, 12, 29), date(2024, 2, 27), date(2024, 6, 1)]),
    st.integers(0, 5),
)
names = st.sampled_from([None, "", "a", "A"])
apps = st.sampled_from(
    [None, "vod", *(category.app_names[0] for category in RULES.mapped)]
)
viewing_logs = st.lists(
    st.tuples(names, apps, st.none() | st.integers(-1, 2), days), min_size=25
)
keywords = st.none() | st.text("aé😀ｚ", max_size=1)
search_logs = st.lists(st.tuples(names, keywords, days), min_size=25)
task_counts = st.integers(1, 4)


def reference_profile(contract: str | None, rows: list[tuple]) -> tuple:
    durations = {}
    for _, app_name, duration, _ in rows:
        category = next(
            (c for c in RULES.mapped if app_name in c.app_names), RULES.unmapped
        )
        if duration is not None:
            durations[category] = durations.get(category, 0) + duration
    active_days = len({row[3] for row in rows})
    activity_level = "High" if active_days >= RULES.high_activity_days else "Low"
    watched = [category for category in RULES.mapped if category in durations]
    return (
        contract,
        active_days,
        *map(durations.get, RULES.categories),
        None if contract is None else activity_level,
        max(watched, key=durations.get).label if watched else None,
        "-".join(
            category.label for category in RULES.taste_order if category in durations
        ),
    )


def reference_streaks(dates: set[date], log_end_date: date) -> tuple:
    calendar = (
        min(dates) + timedelta(n) for n in range((max(dates) - min(dates)).days + 1)
    )
    runs = [list(run) for _, run in groupby(calendar, dates.__contains__)]
    streak = max(runs[::2], key=len)
    gap = max(runs[1::2], key=len, default=[])
    return (
        len(dates),
        len(streak),
        streak[0],
        len(gap),
        (log_end_date - max(dates)).days,
    )


@HYPOTHESIS_SETTINGS
@given(rows=viewing_logs, tasks=task_counts)
def test_profiles_match_reference_for_any_partitioning(spark, rows, tasks):
    contracts = {row[0] for row in rows}
    expected = [
        reference_profile(c, [row for row in rows if row[0] == c]) for c in contracts
    ]
    assert_rows_equal(
        contract_profiles(make_viewing_df(spark, rows).coalesce(tasks), RULES), expected
    )


@HYPOTHESIS_SETTINGS
@given(rows=viewing_logs)
def test_streaks_across_months_and_years(spark, rows):
    dates = defaultdict(set)
    for contract, _, _, day in rows:
        dates[contract].add(date.fromisoformat(day))
    log_end_date = max(map(max, dates.values()))
    expected = [
        (c, *reference_streaks(dates[c], log_end_date)) for c in dates if c is not None
    ]
    assert_rows_equal(activity_streaks(make_viewing_df(spark, rows)), expected)


@HYPOTHESIS_SETTINGS
@given(rows=search_logs, tasks=task_counts)
def test_one_top_keyword_per_user_and_month_for_any_partitioning(spark, rows, tasks):
    counts_by_group = defaultdict(Counter)
    for user, keyword, day in rows:
        counts_by_group[day[:4] + day[5:7], user][keyword] += 1
    expected = [
        (
            *group,
            *min(
                counts.items(),
                key=lambda item: (-item[1], item[0] is not None, item[0]),
            ),
        )
        for group, counts in counts_by_group.items()
    ]
    assert_rows_equal(
        top_keywords(make_search_df(spark, rows).coalesce(tasks)), expected
    )
