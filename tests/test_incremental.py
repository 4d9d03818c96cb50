"""Incremental loads produce the same tables when replayed, reordered or interrupted."""

from datetime import date, datetime

import pytest

from tests.support import (
    assert_rows_equal,
    list_data_files,
    get_physical_plan,
    count_scanned_rows,
    make_search_df,
    make_viewing_df,
)
from watchgrain.jobs import incremental
from watchgrain.operators.common.id_ranges import near_ids
from watchgrain.operators.viewing.profile import contract_profiles
from watchgrain.sources import schemas
from watchgrain.sources.merged_table import MergedTable
from watchgrain.sources.tables import flatten_viewing


@pytest.mark.parametrize("failing_commit", [1, 2, 3])
def test_reexported_day_overwrites_stored_day(
    spark, tmp_path, stop_at_commit, failing_commit
):
    unchanged = [("a", "VOD", 1, "2022-04-30"), ("a", "VOD", 2, "2022-05-02")]
    replaced = [("a", "SPORT", 50, "2022-05-01"), ("gone", "VOD", 1, "2022-05-01")]
    corrected = [("a", "CHILD", 4, "2022-05-01"), (None, "VOD", 1, "2022-05-03")]
    table = incremental.ProfileTable(spark, str(tmp_path))
    table.load("first", make_viewing_df(spark, unchanged + replaced))
    before = table.read().collect()

    with stop_at_commit(failing_commit):
        table.load("second", make_viewing_df(spark, corrected))
    assert_rows_equal(table.read(), before)

    table.load("second", make_viewing_df(spark, corrected))
    table.load("first", make_viewing_df(spark, unchanged + replaced))
    assert_rows_equal(
        table.read(),
        contract_profiles(make_viewing_df(spark, unchanged + corrected)).collect(),
    )


def make_records_df(spark, *rows):
    """Build viewing records from (record_id, day of April, total_duration) tuples."""
    nested = [
        (n, date(2022, 4, day), ("c", "VOD", duration, None))
        for n, day, duration in rows
    ]
    return flatten_viewing(spark.createDataFrame(nested, schemas.CONTENT_LOG))


@pytest.mark.parametrize("failing_commit", [1, 2])
def test_out_of_order_loads_merge_without_rewriting_partitions(
    spark, tmp_path, stop_at_commit, failing_commit
):
    table = incremental.RecordTable(spark, str(tmp_path))
    table.load(
        "later",
        make_records_df(spark, (1, 9, None), (1, 9, 5), (40, 9, 1), (-3, 20, 1)),
    )
    backfill = make_records_df(spark, (1, 2, 99), (2, 2, 1))
    with stop_at_commit(failing_commit):
        table.load("earlier", backfill)
    for _ in range(2):
        table.load("earlier", backfill)

    stored = table.read().selectExpr(
        "record_id", "total_duration", "day(first_day)", "deliveries"
    )
    assert_rows_equal(
        stored, [(1, 5, 2, 3), (2, 1, 2, 1), (40, 1, 9, 1), (-3, 1, 20, 1)]
    )
    written = {
        path.name[-2:]
        for path in tmp_path.glob("deliveries/load-00000002-*/partition=*")
    }
    assert written == {"02"}


def test_compaction_drops_superseded_versions_only(spark, tmp_path, stop_at_commit):
    table = incremental.RecordTable(spark, str(tmp_path))
    for day, redelivered in [(1, []), (2, []), (3, [(10, 3, 9)])]:
        table.load(str(day), make_records_df(spark, (10 * day, day, 1), *redelivered))
    before = table.read().collect()
    with stop_at_commit(2):
        table.settle()
    assert_rows_equal(table.read(), before)
    table.settle()
    deliveries = MergedTable.open(spark, f"{tmp_path}/deliveries")
    assert_rows_equal(deliveries.read(), before)
    assert "load-00000002" in deliveries.partitions()["2022-04-02"][0]
    assert MergedTable.open(spark, f"{tmp_path}/repeats").read().isEmpty()


def test_stored_records_are_scanned_and_shuffled_once(spark, tmp_path, like_a_cluster):
    table = incremental.RecordTable(spark, str(tmp_path))
    table.load("first", make_records_df(spark, (1, 1, 7), (1, 2, 3), (2, 2, 1)))
    stored = table.read()
    assert len(stored.collect()) == 2
    plan = get_physical_plan(stored)
    assert (plan.count("FileScan"), plan.count("ReusedExchange")) == (2, 2)


def test_load_reads_input_once(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)
    table = incremental.RecordTable(spark, str(tmp_path))
    for day in (1, 2):
        batch = make_records_df(spark, (1, day, 1), (10 * day, day, 1)).coalesce(1)
        counting_rdd = batch.rdd.map(lambda row: rows_read.add(1) or row)
        table.load(str(day), counting_rdd.toDF(batch.schema))
    assert rows_read.value == 4
    assert_rows_equal(
        table.read().select("record_id", "deliveries"), [(1, 2), (10, 1), (20, 1)]
    )


def test_initial_load_skips_id_range_lookup(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        incremental, "near_ids", lambda *_: pytest.fail("nothing is stored")
    )
    table = incremental.RecordTable(spark, str(tmp_path))
    table.load("first", make_records_df(spark, (1, 1, 7), (1, 2, 3)))
    assert_rows_equal(
        table.read().select("record_id", "total_duration", "deliveries"), [(1, 3, 2)]
    )


@pytest.mark.parametrize("broadcast_up_to", ["-1", "10m"])
def test_null_ids_are_not_deduplicated_and_empty_loads_are_noops(
    spark, tmp_path, configure, broadcast_up_to
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_up_to})
    table = incremental.RecordTable(spark, str(tmp_path))
    assert_rows_equal(table.read(), [])
    null_id_row = (None, 1, 4)
    loads = [
        [],
        [null_id_row],
        [(1, 1, 7), (1, 1, 7)],
        [null_id_row],
        [],
        [(1, 2, None), (0, 2, 1)],
    ]
    for load_id, rows in enumerate(loads):
        table.load(str(load_id), make_records_df(spark, *rows))
    stored = table.read().selectExpr(
        "record_id", "total_duration", "day(first_day)", "deliveries"
    )
    assert_rows_equal(
        stored, [(None, 4, 1, 1), (None, 4, 1, 1), (1, None, 1, 3), (0, 1, 2, 1)]
    )


def test_single_old_duplicate_does_not_scan_intervening_days(spark, tmp_path):
    stored_ids = spark.range(30_000, numPartitions=30)
    stored_ids.write.parquet(f"{tmp_path}/ids")
    batch = spark.range(30_000, 31_000).union(spark.range(5, 6))
    candidates = spark.read.parquet(f"{tmp_path}/ids").filter(near_ids(batch, "id"))
    assert_rows_equal(candidates, [(5,)])
    assert count_scanned_rows(candidates) <= 1000


@pytest.mark.parametrize("ids", ["xxhash64(id)", "id * id * id - 999", "7", "NULL"])
def test_id_range_filter_matches_every_non_null_batch_id(spark, ids):
    batch = spark.range(500).selectExpr(f"CAST({ids} AS bigint) AS id")
    assert_rows_equal(batch.filter(near_ids(batch, "id")), batch.dropna().collect())


def test_redelivered_record_moves_to_new_day_and_preserves_existing_rows(
    spark, tmp_path
):
    table = incremental.RecordTable(spark, str(tmp_path))
    table.load("first", make_records_df(spark, (1, 1, 7), (2, 5, 1)))
    table.load("second", make_records_df(spark, (1, 5, 3)))
    stored = table.read().selectExpr(
        "record_id", "day(log_date)", "total_duration", "deliveries"
    )
    assert_rows_equal(stored, [(1, 5, 3, 2), (2, 5, 1, 1)])


def test_history_extends_closes_and_opens_validity_intervals(spark, tmp_path):
    apps = {
        "steady": ["VOD", "VOD", "VOD"],
        "changes": ["VOD", "SPORT", "SPORT"],
        "pauses": ["RADIO", None, "RADIO"],
    }
    days = ["2021-12-01", "2022-01-01", "2022-02-01"]
    rows = [
        (name, app, 1, day)
        for name in apps
        for app, day in zip(apps[name], days)
        if app
    ]
    viewing = make_viewing_df(spark, [*rows, (None, "VOD", 1, "2022-04-01")])
    history = incremental.ProfileHistory(spark, str(tmp_path))
    for month in ("202112", "202201", "202202", "202202"):
        history.merge_month(month, viewing)

    expected = [
        ("steady", "202112", "202202", 3, True),
        ("changes", "202112", "202112", 1, False),
        ("changes", "202201", "202202", 2, True),
        ("pauses", "202112", "202112", 1, False),
        ("pauses", "202202", "202202", 1, True),
    ]
    assert_rows_equal(history.read().drop("active", "most_watch"), expected)
    history.merge_month("202204", viewing)
    assert_rows_equal(
        history.read().drop("active", "most_watch"),
        [(*row[:4], False) for row in expected],
    )
    with pytest.raises(ValueError, match="cannot be merged after"):
        history.merge_month("202203", viewing)


def test_failed_calls_and_late_loads_do_not_overwrite_latest_genre(
    spark, tmp_path, stop_at_commit
):
    def make_reply_df(request_id, month, reply):
        row = (request_id, datetime(2022, month, 1), ["a"], reply)
        return spark.createDataFrame([row], schemas.CLASSIFIER_REPLIES)

    cache = incremental.GenreCache(spark, str(tmp_path))
    cache.load("july", make_reply_df(1, 7, '{"a": "News"}'))
    cache.load("august", make_reply_df(2, 8, None))
    with stop_at_commit(2):
        cache.load("june", make_reply_df(3, 6, '{"a": "Drama"}'))
    cache.load("june", make_reply_df(3, 6, '{"a": "Drama"}'))
    assert_rows_equal(cache.read(), [("a", "News", 1, 2, 2)])


def test_refresh_does_not_rewrite_other_month_partitions(spark, tmp_path):
    early = [("1", "a", f"2022-{month}-01") for month in ("06", "07", "08")]
    late = [("1", "b", f"2022-{month}-20") for month in ("06", "07")] * 2
    table = incremental.TopKeywordTable(spark, str(tmp_path))
    table.refresh(1, make_search_df(spark, early))
    june_files = list_data_files(tmp_path / "year_month=202206")

    table.refresh(
        2, make_search_df(spark, early[:2] + late), months=["202207", "202208"]
    )
    assert_rows_equal(
        table.read(), [("202206", "1", "a", 1, 1), ("202207", "1", "b", 2, 2)]
    )
    assert list_data_files(tmp_path / "year_month=202206") == june_files
