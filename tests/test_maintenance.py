"""Compaction and commit expiry keep file counts and metadata bounded as loads accumulate."""

import json
import math

import pytest

from tests.support import assert_rows_equal, list_data_files
from watchgrain import cli
from watchgrain.jobs import maintenance
from watchgrain.sources import filesystem
from watchgrain.sources.merged_table import MergedTable

ROWS = [("pieces", 0), ("pieces", 1), ("pieces", 2), ("whole", 8)]


def rows(spark, *values: tuple):
    values_sql = ", ".join(map(repr, values))
    return spark.sql(f"SELECT * FROM VALUES {values_sql} AS t(day, value)").coalesce(1)


@pytest.fixture
def table(spark, tmp_path):
    """Build a table with a three-file partition, an overwritten one and an uncommitted load."""
    table = MergedTable(spark, str(tmp_path), "day string, value int", "day")
    table.append("first", rows(spark, ROWS[0], ("whole", 7)))
    for load_id, row in [("second", ROWS[1]), ("third", ROWS[2]), ("third", ROWS[2])]:
        table.append(load_id, rows(spark, row))
    table.commit("again", rows(spark, ROWS[3]))
    table.stage(rows(spark, ("whole", 9)))
    return table


def test_compacts_small_files_and_removes_unreferenced_data(spark, table, tmp_path):
    untouched_paths = table.partitions()["whole"]
    report = maintenance.run(table)
    assert_rows_equal(table.read(), ROWS)
    assert_rows_equal(spark.read.parquet(*map(str, list_data_files(tmp_path))), ROWS)
    assert (report.combined, report.obsolete) == (["pieces"], [])
    assert (
        report.after.files < report.before.files
        and report.after.bytes < report.before.bytes
    )
    assert (
        table.partitions()["whole"] == untouched_paths
        and len(list_data_files(tmp_path)) == 2
    )

    paths_before = set(tmp_path.rglob("*"))
    maintenance.run(table)
    table.append("second", rows(spark, ROWS[1]))
    assert set(tmp_path.rglob("*")) == paths_before


def test_compaction_uses_one_task_per_output_file(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), "day bigint, value bigint", "day")
    batch = spark.range(60_000, numPartitions=8).selectExpr(
        "id % 6 AS day", "xxhash64(id) AS value"
    )
    table.append("pieces", batch)
    day_bytes = max(
        filesystem.get_storage_usage(spark, paths).bytes
        for paths in table.partitions().values()
    )

    maintenance.run(table, target_file_bytes=math.ceil(day_bytes / 3))
    task_ids = sorted(
        int(file.name.split("-")[1]) for file in list_data_files(tmp_path)
    )
    assert task_ids == list(range(6 * 3))
    assert_rows_equal(table.read(), batch.collect())


def test_compacts_null_and_escaped_partitions(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), "day string, value int", "day")
    values = [(day, n) for n in range(3) for day in (None, "a/b", "12:30", "plain")]
    for load_id in ("first", "second"):
        table.append(load_id, spark.createDataFrame(values, table.schema))

    assert len(maintenance.run(table).combined) == len(list_data_files(tmp_path)) == 4
    assert_rows_equal(table.read(), values * 2)


def test_interrupted_compaction_preserves_rows(table, stop_at_commit):
    with stop_at_commit(1):
        maintenance.run(table)
    assert_rows_equal(table.read(), ROWS)


def test_staged_rows_are_readable_before_commit(spark, table):
    new_row = ("whole", 10)
    with table.appending("fourth", rows(spark, new_row)) as staged:
        assert_rows_equal(staged, [new_row])
        assert_rows_equal(table.read(), ROWS)
    with table.appending("fourth", rows(spark, new_row)) as staged:
        assert_rows_equal(staged, [])
    assert_rows_equal(table.read(), [*ROWS, new_row])
    assert table.loads().count("fourth") == 1


def test_obsolete_files_from_earlier_runs_are_listed_not_deleted(
    spark, table, tmp_path, capsys
):
    files_before = list_data_files(tmp_path)
    assert cli.main(["maintain", "--input", str(tmp_path), "--keep", "1"], spark) == 0
    obsolete = capsys.readouterr().out.splitlines()
    assert files_before < list_data_files(tmp_path)
    live_files = [
        str(f)
        for f in list_data_files(tmp_path)
        if not any(map(f.is_relative_to, obsolete))
    ]
    assert_rows_equal(spark.read.parquet(*live_files), ROWS)


def test_metadata_stays_bounded_across_many_batches(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), "id bigint")
    for batch_id in range(200):
        table.commit(batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1))
        if batch_id % 50 == 49:
            assert table.expire(keep=3) == []
    table.commit(120, spark.range(5))

    commits = sorted(tmp_path.glob("commits/*.json"))
    assert len(commits) == len(list(tmp_path.glob("load-*"))) == 3
    assert json.loads(commits[-1].read_text())["loads"] == []
    assert_rows_equal(MergedTable.open(spark, str(tmp_path)).read(), [(199,)])
