"""Streaming tests that stop each query between file arrivals and once mid-batch.

Each file's modification time is set 30 days before the previous file's to simulate restored files.
"""

import json
import os
import time
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.odd_tables import SCHEMAS
from tests.support import assert_rows_equal, make_dictionary_df
from watchgrain import cli
from watchgrain.sources import daily_files
from watchgrain.streaming import event_time, searches, viewing


def june_timestamp(day_and_time: str) -> datetime:
    """Parse a day and time in June 2022, e.g. ``"03 10:15"`` as 2022-06-03 10:15."""
    return datetime.fromisoformat(f"2022-06-{day_and_time}")


def backdate_mtime(path) -> None:
    mtime = time.time() - len(os.listdir(path.parent)) * 30 * 24 * 3600
    os.utime(path, (mtime, mtime))


def write_rows(path, table_name: str, rows: list[dict]) -> None:
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name])), path)
    backdate_mtime(path)


class LandingFolder:
    """A landing directory for daily input files."""

    def __init__(self, spark, folder):
        folder.mkdir()
        self.spark, self.folder = spark, folder

    def land(self, day: str, *rows: tuple) -> None:
        fields = ("user_id", "keyword", "searched_at", "event_id")
        write_rows(
            self.folder / day, "search_log", [dict(zip(fields, row)) for row in rows]
        )

    def feed(self, job) -> None:
        job.run(daily_files.stream_searches(self.spark, str(self.folder)))


@pytest.fixture
def inbox(spark, tmp_path, configure):
    # The 45-minute offset exposes any dependency of window boundaries on the session time zone.
    configure(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )
    return LandingFolder(spark, tmp_path / "inbox")


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def dictionary(spark):
    return make_dictionary_df(spark, {"a": "Action", "n": "News"})


def test_profiles_ingest_out_of_order_files_and_skip_invalid_input(
    spark, inbox, out, stop_at_commit
):
    def write_viewing_file(name, duration):
        source = {"Contract": "c", "AppName": "VOD", "TotalDuration": duration}
        (inbox.folder / name).write_text(
            json.dumps({"_source": source}) + "\nnot json\n"
        )
        backdate_mtime(inbox.folder / name)

    def run_stream():
        cli.main(
            ["stream", "profiles", "--input", str(inbox.folder), "--output", out], spark
        )
        profiles_df = viewing.MonthlyProfiles(spark, out).read()
        return profiles_df.select("year_month", "active_days", "movies")

    write_viewing_file("20220502.json", 1)
    write_viewing_file("20220431.json", 100)
    # The malformed line above and this corrupt archive are synthetic test data.
    (inbox.folder / "20220503.json.gz").write_text("not an archive")
    assert_rows_equal(run_stream(), [("202205", 1, 1)])
    write_viewing_file("20220401.json", 2)
    write_viewing_file("20220501.json", 4)
    with stop_at_commit(1):
        run_stream()
    assert_rows_equal(run_stream(), [("202204", 1, 2), ("202205", 2, 5)])


def test_alert_fires_on_threshold_day_and_late_data_updates_its_date(
    spark, inbox, out, stop_at_commit
):
    job = viewing.HighActivityAlerts(spark, out)

    def ingest_days(*days):
        if days:
            rows = [
                {"log_date": date(2022, 4, day), "_source": {"contract": "c"}}
                for day in days
            ]
            write_rows(inbox.folder / f"from-{days[0]}", "content_log", rows)
        job.run(daily_files.stream_viewing_records(spark, str(inbox.folder)))
        return job.read()

    assert_rows_equal(ingest_days(*range(2, 16), 15), [])
    assert_rows_equal(ingest_days(20), [("202204", "c", date(2022, 4, 20))])
    with stop_at_commit(2):
        ingest_days(1)
    assert_rows_equal(ingest_days(), [("202204", "c", date(2022, 4, 15))])


def test_deduplicates_searches_regardless_of_lateness(spark, inbox, out, monkeypatch):
    job = searches.DistinctSearches(spark, out)
    # Simulate a partially written file.
    (inbox.folder / "20220602.tmp").write_text("not parquet")
    inbox.land(
        "20220601", ("1", "b", None, 1), ("1", "a", None, 1), (None, None, None, 2)
    )
    inbox.feed(job)
    inbox.land("20240101", ("1", "again", None, 1), ("1", "new", None, 3))

    original_write = searches.replace_partitions

    def write_then_fail(*args):
        original_write(*args)
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(searches, "replace_partitions", write_then_fail)
        inbox.feed(job)
    inbox.feed(job)
    result_df = job.read().selectExpr("event_id", "year(log_date)", "keyword")
    assert_rows_equal(result_df, [(1, 2022, "a"), (2, 2022, None), (3, 2024, "new")])


def test_late_data_updates_following_month_trend(
    spark, inbox, out, dictionary, stop_at_commit
):
    job = searches.InterestTrend(spark, out, dictionary)
    for day in ("20220501", "20220601", "20220701", "20220801"):
        inbox.land(day, ("1", "a"), (None, "a"))
    inbox.feed(job)
    inbox.land("20220602", ("1", "n"), ("1", "n"))
    with stop_at_commit(2):
        inbox.feed(job)
    inbox.feed(job)
    expected = [
        ("202205", "1", "a", 1, "Action", None, None),
        ("202206", "1", "n", 2, "News", "Action", "Changed"),
        ("202207", "1", "a", 1, "Action", "News", "Changed"),
        ("202208", "1", "a", 1, "Action", "Action", "Unchanged"),
    ]
    assert_rows_equal(job.read(), expected)


def test_batches_store_delta_counts_until_compaction_threshold(
    spark, inbox, out, dictionary, monkeypatch, tmp_path
):
    monkeypatch.setattr(searches, "_MOST_DELTAS", 3)
    job = searches.InterestTrend(spark, out, dictionary)
    batches = [
        [("1", "a"), ("1", "a"), ("2", "n")],
        [("1", None)],
        [("1", None)],
        [("1", "a")],
    ]
    expected_top_searches = [("a", 2), ("a", 2), (None, 2), ("a", 3)]
    for day, (rows, top_search) in enumerate(zip(batches, expected_top_searches), 1):
        inbox.land(f"2022060{day}", *rows)
        inbox.feed(job)
        result_df = job.read().select("user_id", "most_search", "total_search")
        assert_rows_equal(result_df, [("1", *top_search), ("2", "n", 1)])
    load_paths = sorted(tmp_path.glob("out/counts/load-*"))
    assert [pq.read_table(path).num_rows for path in load_paths] == [2, 1, 1, 3]


def test_hourly_genres_accept_max_allowed_lateness_despite_future_timestamp(
    spark, inbox, out, dictionary, stop_at_commit
):
    job = event_time.HourlyGenres(spark, out, dictionary)
    inbox.land(
        "20220601",
        ("1", "a", june_timestamp("01 00:30")),
        (None, "a", june_timestamp("01 00:40")),
    )
    inbox.land(
        "20220603",
        ("1", "n", june_timestamp("03 23:59:59.999999")),
        ("1", "ahead", june_timestamp("30 00:00")),
    )
    inbox.feed(job)
    assert job.read().count() == 2

    on_time_rows = [(user, "a", june_timestamp("01 00:00")) for user in "12"]
    inbox.land(
        "20220604",
        *on_time_rows,
        ("1", "late", datetime(2022, 5, 31, 23, 59)),
        ("1", "no clock"),
    )
    with stop_at_commit(1):
        inbox.feed(job)
    inbox.feed(job)
    assert_rows_equal(
        job.read(),
        [
            (june_timestamp("01 00:00"), "Action", 4, 2),
            (june_timestamp("03 23:00"), "News", 1, 1),
        ],
    )
    assert_rows_equal(
        job.read_untimely().select("keyword"), zip(["ahead", "late", "no clock"])
    )


def test_late_searches_can_promote_keyword_into_top_n(
    spark, inbox, out, stop_at_commit
):
    job = event_time.TrendingKeywords(spark, out, limit=2)
    inbox.land(
        "20220602", *((None, k, june_timestamp("02 18:00")) for k in [*"aaabbcc", None])
    )
    inbox.feed(job)
    inbox.land("20220605", *[("1", "c", june_timestamp("02 23:59"))] * 2)
    with stop_at_commit(1):
        inbox.feed(job)
    inbox.feed(job)
    window_starts = [
        june_timestamp(f"02 {hour}:00") for hour in ("00", "06", "12", "18")
    ]
    assert_rows_equal(
        job.read(),
        [
            (start, *row)
            for start in window_starts
            for row in [(1, "c", 4), (2, "a", 3)]
        ],
    )


def test_logs_dropped_rows_for_out_of_order_day(spark, inbox, out, caplog):
    job = event_time.TrendingKeywords(spark, out)
    for day in ("20", "21", "01"):
        assert "out of order" not in caplog.text
        inbox.land(f"202206{day}", ("1", "a", june_timestamp(f"{day} 12:00")))
        inbox.feed(job)
    assert "batch 2 lost rows" in caplog.text


def test_logs_dropped_rows_for_intermediate_micro_batch(spark, inbox, out, caplog):
    for index, day in enumerate(("20", "21", "01", "22")):
        inbox.land(f"202206{day}", ("1", "a", june_timestamp(f"{day} 12:00")))
        os.utime(inbox.folder / f"202206{day}", (index + 1, index + 1))
    stream_df = daily_files.stream_searches(
        spark, str(inbox.folder), maxFilesPerTrigger="1"
    )
    event_time.TrendingKeywords(spark, out).run(stream_df)
    assert caplog.text.count("lost rows") == caplog.text.count("batch 2 lost rows") == 1


@pytest.mark.parametrize("failing_commit", [1, 2])
def test_late_search_merges_sessions_across_midnight(
    spark, inbox, out, stop_at_commit, failing_commit
):
    job = event_time.SearchSessions(spark, out)
    next_session_start = june_timestamp("02 01:10:00.000001")
    inbox.land(
        "20220602",
        ("1", None, june_timestamp("01 23:40")),
        ("1", "a", june_timestamp("02 00:40")),
        ("1", "b", next_session_start),
    )
    inbox.feed(job)
    assert job.read().count() == 3

    inbox.land(
        "20220604",
        ("1", "a", june_timestamp("02 00:10")),
        (None, "a", june_timestamp("04 00:00")),
    )
    with stop_at_commit(failing_commit):
        inbox.feed(job)
    inbox.feed(job)
    merged_session = (
        "1",
        june_timestamp("01 23:40"),
        june_timestamp("02 00:40"),
        3,
        1,
        None,
        "a",
    )
    assert_rows_equal(
        job.read(),
        [merged_session, ("1", next_session_start, next_session_start, 1, 1, "b", "b")],
    )
