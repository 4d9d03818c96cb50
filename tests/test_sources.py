import random
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.odd_tables import EDGE_CASE_STRINGS
from tests.support import assert_rows_equal, list_data_files
from watchgrain.functions.dates import DayRange
from watchgrain.sources import csv_files, daily_files, filesystem, scratch
from watchgrain.sources.database import Database, RowCountError
from watchgrain.sources.filesystem import MissingInputError
from watchgrain.sources.merged_table import MergedTable

HEADER = {"user_id": "user_id", "keyword": "Most_Search"}


def make_monthly_df(spark, rows):
    return spark.createDataFrame(
        rows, "year_month string, user_id string, keyword string"
    )


@pytest.fixture
def inbox(tmp_path):
    """Create an input directory whose name looks like a date and requires URL escaping."""
    input_dir = tmp_path / "20200101 in%box"
    input_dir.mkdir()
    return input_dir


def test_reads_viewing_files_and_directories_within_date_range(spark, inbox):
    (inbox / "20220401.json").write_bytes(b"one\r\ntwo\n")
    (inbox / "20220402.json").mkdir()
    (inbox / "20220402.json" / "part-12345678.txt").write_text("three")
    (inbox / "20220403.json").write_text("later")
    (inbox / "20220401.json.tmp").write_text("stray")
    (inbox / "20220401 [copy].json").write_text("stray")
    lines_df = daily_files.read_viewing_lines(
        spark, f"{inbox}/", DayRange.parse("20220401", "20220402")
    )
    assert_rows_equal(
        lines_df,
        [
            ("20220401.json", "one"),
            ("20220401.json", "two"),
            ("20220402.json", "three"),
        ],
    )
    assert daily_files.read_viewing_lines(spark, str(inbox)).count() == 6


def test_missing_input_error_lists_all_missing_viewing_days(spark, inbox):
    (inbox / "20220402.json").write_text("")
    with pytest.raises(MissingInputError, match="20220401.json, 20220403.json"):
        daily_files.read_viewing_lines(
            spark, str(inbox), DayRange.parse("20220401", "20220403")
        )


def test_read_searches_resolves_columns_by_name_and_parses_date_from_entry_name(
    spark, inbox
):
    (inbox / "20220701").mkdir()
    pq.write_table(
        pa.table({"user_id": ["007"], "keyword": ["a"]}), inbox / "20220630.parquet"
    )
    pq.write_table(
        pa.table({"keyword": ["b"], "x": [1], "user_id": ["8"]}),
        inbox / "20220701" / "p",
    )
    for invalid_name in ("20220631", "20220702.tmp", "notes"):
        (inbox / invalid_name).write_text("not parquet")

    assert list(daily_files.list_search_entries_by_month(spark, str(inbox))) == [
        "202206",
        "202207",
    ]
    rows = [(date(2022, 6, 30), "007", "a"), (date(2022, 7, 1), "8", "b")]
    for months, expected in ((None, rows), (["202207"], rows[1:])):
        searches_df = daily_files.read_searches(spark, f"file://{inbox}", months)
        assert_rows_equal(
            searches_df.select("log_date", "user_id", "keyword"), expected
        )
    with pytest.raises(MissingInputError, match="202208"):
        daily_files.read_searches(spark, str(inbox), ["202207", "202208"])


def test_read_searches_handles_mixed_suffixes_and_id_types_and_logs_skipped_files(
    spark, inbox, caplog
):
    ids_by_file = {
        "20220602.snappy.parquet": pa.array(["007"]),
        "20220602_1 [a+b].parquet": pa.array([2**40]),
        "202206-03.parquet": pa.array([9], pa.int32()),
        "202206.parquet": pa.array([None], pa.int64()),
    }
    invalid_names = ["copy_20220602.parquet", "20220604.parquet.tmp"]
    for name, user_id in (
        ids_by_file | dict.fromkeys(invalid_names, ["stray"])
    ).items():
        pq.write_table(pa.table({"user_id": user_id, "keyword": ["a"]}), inbox / name)
    searches_df = daily_files.read_searches(spark, str(inbox)).selectExpr(
        "day(log_date)", "user_id"
    )
    assert_rows_equal(searches_df, [(2, "007"), (2, str(2**40)), (3, "9"), (1, None)])
    assert all(name in caplog.text for name in invalid_names)


@pytest.mark.parametrize("single_file", [False, True])
def test_monthly_csv_round_trips_arbitrary_text(spark, tmp_path, single_file):
    rng = random.Random(1)
    # Synthetic strings built from characters that CSV readers and writers often mishandle.
    special_chars = "a ,\"\\\n\r\t#'\x00\x1a\x85\u2028\ufeff"
    random_texts = [
        "".join(rng.choices(special_chars, k=rng.randint(1, 6))) for _ in range(8000)
    ]
    texts = [None, *EDGE_CASE_STRINGS, "đ" * 50_000, *random_texts]
    rows = [("202206", text, text) for text in texts] + [
        ("202207", None, text) for text in texts
    ]
    csv_files.write_monthly_csv(
        make_monthly_df(spark, rows), str(tmp_path), HEADER, single_file
    )
    assert_rows_equal(csv_files.read_monthly_csv(spark, str(tmp_path), HEADER), rows)
    assert (len(list_data_files(tmp_path)) == 2) == single_file


def test_reads_plain_monthly_csv_from_external_tools(spark, tmp_path):
    (tmp_path / "202206.csv").write_bytes(
        b'user_id,Most_Search\r\n007,"say ""hi"""\r\n8,\r\n'
    )
    df = csv_files.read_monthly_csv(spark, str(tmp_path), HEADER)
    assert_rows_equal(df, [("202206", "007", 'say "hi"'), ("202206", "8", None)])


def test_rejects_csv_with_mismatched_header(spark, tmp_path):
    (tmp_path / "202206.csv").write_text("Most_Search,user_id\na,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        csv_files.read_monthly_csv(spark, str(tmp_path), HEADER).collect()


def test_rejects_multiple_paths_for_same_month(spark, tmp_path):
    (tmp_path / "202206").mkdir()
    (tmp_path / "202206.csv").touch()
    with pytest.raises(ValueError, match="more than one"):
        csv_files.list_monthly_csv_paths(spark, str(tmp_path))


def test_database_write_overwrites_by_default(spark, database):
    rows = [(text, 2**40) for text in [None, *EDGE_CASE_STRINGS]]
    df = spark.createDataFrame(rows, "Contract string, `Giải Trí` bigint")
    database.write(df, "profiles")
    database.write(df, "profiles")
    assert database.read(spark, "profiles").columns == df.columns
    assert_rows_equal(database.read(spark, "profiles"), rows)
    database.write(df, "profiles", mode="append")
    assert_rows_equal(database.read(spark, "profiles"), rows * 2)


@pytest.mark.parametrize("faulty_writes", [1, 3])
def test_database_replace_detects_duplicates_from_task_retries(
    spark, database, monkeypatch, faulty_writes
):
    original_write = Database.write
    faults = iter(range(faulty_writes))

    def write_with_duplicates(self, df, table):
        original_write(
            self, df if next(faults, None) is None else df.union(df.limit(2)), table
        )

    monkeypatch.setattr(Database, "write", write_with_duplicates)
    if faulty_writes == 3:
        with pytest.raises(RowCountError, match="7 rows instead of 5"):
            database.replace(spark.range(5), "numbers", 5)
    else:
        database.replace(spark.range(5), "numbers", 5)
        assert_rows_equal(database.read(spark, "numbers"), zip(range(5)))


def test_database_repr_hides_credentials():
    # This is a dummy password.
    assert "hunter2" not in repr(
        Database("jdbc:x?password=hunter2", {"password": "hunter2"})
    )


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    materialized_df = scratch.materialize(spark.range(3), "numbers")
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    existing_df = scratch.materialize(spark.range(1), "before")
    with scratch.scratch_scope(spark):
        outer_df = scratch.materialize(spark.range(2), "outer")
        with pytest.raises(ZeroDivisionError), scratch.scratch_scope(spark):
            inner_df = scratch.materialize(spark.range(3), "inner")
            raise ZeroDivisionError
        assert outer_df.count() == 2
    assert not any(
        filesystem.exists(spark, df.inputFiles()[0]) for df in (inner_df, outer_df)
    )
    assert existing_df.count() == 1


def test_marker_file_is_never_overwritten(spark, tmp_path):
    filesystem.write_text(spark, f"{tmp_path}/marker", "đầu")
    with pytest.raises(FileExistsError):
        filesystem.write_text(spark, f"{tmp_path}/marker", "second")
    assert filesystem.read_text(spark, f"{tmp_path}/marker") == "đầu"


class TestMergedTable:
    SCHEMA = "month string, value int"

    @pytest.fixture
    def table(self, spark, tmp_path):
        table = MergedTable(spark, str(tmp_path), self.SCHEMA, "month")
        table.commit(
            "a/1", spark.createDataFrame([("04", 1), ("05", 2), ("06", 3)], self.SCHEMA)
        )
        return table

    def test_commit_replaces_only_written_and_cleared_partitions(self, spark, table):
        table.commit(
            "b", spark.createDataFrame([("05", 20)], self.SCHEMA), cleared=["06"]
        )
        assert_rows_equal(table.read(), [("04", 1), ("05", 20)])
        assert_rows_equal(table.read(["05", "06", "07"]), [("05", 20)])
        expired_paths = MergedTable.open(spark, table.folder).expire()
        names = [path.rpartition("/")[2] for path in expired_paths]
        assert names == ["00000001.json", "partition=05", "partition=06"]

    def test_commit_skips_duplicate_load_id(self, spark, table):
        replaced_partitions = table.commit(
            "a/1", spark.createDataFrame([("04", 99)], self.SCHEMA)
        )
        assert replaced_partitions == ["04", "05", "06"]
        assert_rows_equal(table.read(["04"]), [("04", 1)])
        assert table.loads() == ["a/1"]

    def test_failed_commit_is_not_visible_and_can_be_retried(
        self, spark, table, stop_at_commit
    ):
        updates_df = spark.createDataFrame([("04", 10)], self.SCHEMA)
        with stop_at_commit(1):
            table.commit("b", updates_df)
        assert_rows_equal(table.read(["04"]), [("04", 1)])
        table.commit("b", updates_df)
        assert_rows_equal(table.read(["04"]), [("04", 10)])

    def test_reader_opens_by_path_with_snapshot_isolation(self, spark, table):
        snapshot_df = MergedTable.open(spark, table.folder).read()
        table.commit("b", spark.createDataFrame([("04", 10)], self.SCHEMA))
        assert_rows_equal(snapshot_df, [("04", 1), ("05", 2), ("06", 3)])
        with pytest.raises(MissingInputError):
            MergedTable.open(spark, f"{table.folder}/elsewhere")
