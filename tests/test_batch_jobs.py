"""End-to-end tests for the file-based batch jobs, run through the CLI."""

import csv
import json
from datetime import date, datetime
from urllib.error import HTTPError

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.odd_tables import write_tables
from tests.support import (
    assert_rows_equal,
    list_data_files,
    make_dictionary_df,
    get_physical_plan,
    make_search_df,
    tables_folder,
)
from watchgrain import cli
from watchgrain.jobs import ingest, keyword_genre, search_ingest, search_to_trend
from watchgrain.jobs.incremental import GenreCache, ProfileTable
from watchgrain.jobs.trend_correction import StoredTrend
from watchgrain.learning.keyword_genre import KeywordGenreModel
from watchgrain.operators.search.classifiers import RemoteClassifier
from watchgrain.operators.search.replies import count_answers, get_latest_answers
from watchgrain.sources import schemas

TREND_HEADER = [
    "user_id",
    *("Most_Searched_t6", "Category_t6", "Most_Searched_t7", "Category_t7"),
    *("Trending_type", "Previous"),
]


def make_json_line(contract, app_name, duration):
    source = {"Contract": contract, "AppName": app_name, "TotalDuration": duration}
    return json.dumps({"_source": source}) + "\n"


def read_csv(folder) -> tuple[list[str], list[list[str]]]:
    """Return the header and sorted rows of a CSV directory, parsed with the csv module."""
    header, rows = [], []
    for part_path in list_data_files(folder):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            header, *part_rows = csv.reader(csv_file)
            rows += part_rows
    return header, sorted(rows)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@name`` to a path under ``tmp_path``."""
    return lambda command: cli.main(command.replace("@", f"{tmp_path}/").split(), spark)


@pytest.fixture
def viewing_files(tmp_path):
    input_dir = tmp_path / "viewing"
    input_dir.mkdir()
    # The malformed line is synthetic test data.
    (input_dir / "20220401.json").write_text(
        make_json_line("007", "VOD", 5) + '{"cut off\n'
    )
    (input_dir / "20220402.json").write_text(
        make_json_line("007", "SPORT", 9) + make_json_line("8", "RADIO", 1)
    )
    return input_dir


class TestContentProfile:
    COMMAND = "content-profile --input @viewing --output @out --start 20220401"

    def test_writes_csv_and_jdbc_outputs_idempotently(
        self, spark, run, viewing_files, tmp_path, database
    ):
        labels = [
            "Error",
            "Giải Trí",
            "Phim Truyện",
            "Thiếu Nhi",
            "Thể Thao",
            "Truyền Hình",
        ]
        expected = [
            (
                "007",
                None,
                None,
                5,
                None,
                9,
                None,
                "Low",
                "Thể Thao",
                "Phim Truyện-Thể Thao",
            ),
            ("8", 1, None, None, None, None, None, "Low", None, ""),
        ]
        command = (
            f"{self.COMMAND} --end 20220402 --single-file --jdbc-url {database.url}"
        )
        for _ in range(2):
            assert run(command) == 0
            assert read_csv(tmp_path / "out") == (
                ["Contract", *labels, "Active", "MostWatch", "Taste"],
                [
                    ["" if value is None else str(value) for value in row]
                    for row in expected
                ],
            )
            assert_rows_equal(
                database.read(spark, "customer_content_consumption_profile"), expected
            )
            assert len(list_data_files(tmp_path / "out")) == 1

    @pytest.mark.parametrize(
        ("end", "message"),
        [
            ("20220403", "lacks 20220403.json"),
            ("20220331", "before the start"),
            ("20220431", "not a valid"),
        ],
    )
    def test_invalid_date_range_fails_before_writing(
        self, run, viewing_files, tmp_path, capsys, end, message
    ):
        assert run(f"{self.COMMAND} --end {end}") == 2
        assert message in capsys.readouterr().err
        assert not (tmp_path / "out").exists()

    def test_logs_invalid_line_counts_by_reason(self, run, viewing_files, caplog):
        (viewing_files / "20220402.json").write_text(
            make_json_line("007", "VOD", "5") * 3
        )
        assert run(f"{self.COMMAND} --end 20220402") == 0
        assert (
            "3 lines: bad_duration" in caplog.text
            and "1 lines: malformed" in caplog.text
        )

    def test_coverage_reports_missing_day(self, run, viewing_files, capsys):
        assert run("coverage --input @viewing --start 20220402 --end 20220403") == 0
        stdout = capsys.readouterr().out.replace(" ", "")
        assert "20220402.json|2|true" in stdout and "20220403.json|0|false" in stdout

    def test_reloading_empty_file_removes_its_day_from_profiles(
        self, spark, run, viewing_files, tmp_path
    ):
        command = "load-profiles --input @viewing --output @out --end 20220402"
        assert run(f"{command} --start 20220401 --load-id first") == 0
        (viewing_files / "20220402.json").write_text("")
        assert run(f"{command} --start 20220402 --load-id second") == 0
        profiles_df = ProfileTable(spark, f"{tmp_path}/out").read()
        assert_rows_equal(
            profiles_df.select("contract", "active_days", "taste"),
            [("007", 1, "Phim Truyện")],
        )
        assert run("export --input @out/profiles --parquet @plain") == 0
        assert_rows_equal(
            spark.read.parquet(f"{tmp_path}/plain"), profiles_df.collect()
        )


def test_reingesting_day_overwrites_only_its_partition(
    spark, run, viewing_files, tmp_path
):
    output_dir = tmp_path / "out"
    (viewing_files / "copy.json").write_text("{}")
    unexpected_file_row = ("copy.json", None, "{}", "stray_file")
    second_day_rows = [
        (date(2022, 4, 2), "007", "SPORT", 9),
        (date(2022, 4, 2), "8", "RADIO", 1),
    ]

    assert run("ingest --input @viewing --output @out") == 0
    malformed_row = ("20220401.json", None, '{"cut off', "malformed")
    assert_rows_equal(
        ingest.read_quarantine(spark, str(output_dir)),
        [unexpected_file_row, malformed_row],
    )
    second_day_files = list_data_files(
        output_dir / "table=viewing" / "log_date=2022-04-02"
    )

    for text, first_day_rows in (
        (make_json_line("9", "VOD", 2), [(date(2022, 4, 1), "9", "VOD", 2)]),
        ("", []),
    ):
        (viewing_files / "20220401.json").write_text(text)
        assert (
            run("ingest --input @viewing --output @out --start 20220401 --end 20220401")
            == 0
        )
        assert_rows_equal(
            ingest.read_viewing(spark, str(output_dir)),
            first_day_rows + second_day_rows,
        )
        assert_rows_equal(
            ingest.read_quarantine(spark, str(output_dir)), [unexpected_file_row]
        )
    assert second_day_files and second_day_files <= list_data_files(output_dir)


def test_reingesting_fixed_file_clears_quarantine_without_date_range(
    spark, run, viewing_files, tmp_path
):
    assert run("ingest --input @viewing --output @out") == 0
    (viewing_files / "20220401.json").write_text(make_json_line("007", "VOD", 5))
    assert run("ingest --input @viewing --output @out") == 0
    assert_rows_equal(
        ingest.read_lines(spark, f"{tmp_path}/out").select("status"), [("ok",)] * 3
    )


def test_search_pipeline_publishes_trend_from_daily_logs(
    spark, run, tmp_path, database
):
    special_keyword = ' say "hi",\nplease '
    rows_by_day = {
        "20220601": [("007", special_keyword), ("007", "b"), ("7", "b"), (None, "b")],
        "20220630": [("007", special_keyword), ("8", "b")],
        "20220701": [("007", "b"), ("7", "c"), ("8", None), (None, "b")],
    }
    (tmp_path / "logs").mkdir()
    for day, rows in rows_by_day.items():
        pq.write_table(
            pa.table(list(zip(*rows)), ["user_id", "keyword"]), tmp_path / "logs" / day
        )
    write_tables(
        tmp_path,
        genre_dictionary=[(special_keyword, "Fantasy"), ("b", "News"), ("c", "News")],
    )
    expected_trend = [
        ("007", special_keyword, "Fantasy", "b", "News", "Changed", "Fantasy - News"),
        ("7", "b", "News", "c", "News", "Unchanged", "Unchanged"),
        ("8", "b", "News", None, "Other", "Changed", "News - Other"),
    ]

    classifier_args = "--dictionary @genre_dictionary.parquet"
    for month_args in ("", "--months 202207"):
        assert run(f"top-keywords --input @logs --output @top {month_args}") == 0
        assert (
            run(
                f"keyword-genres --input @top --output @genres {classifier_args} {month_args}"
            )
            == 0
        )
        assert (
            run(
                f"interest-trend --input @genres --output @trend --jdbc-url {database.url}"
            )
            == 0
        )

        expected_june = [["", "b"], ["007", special_keyword], ["7", "b"], ["8", "b"]]
        assert read_csv(tmp_path / "top/year_month=202206") == (
            ["user_id", "Most_Search"],
            expected_june,
        )
        assert read_csv(tmp_path / "genres")[0] == ["user_id", "Most_Search", "Genre"]
        expected_csv_rows = [[value or "" for value in row] for row in expected_trend]
        assert read_csv(tmp_path / "trend" / "202206_202207") == (
            TREND_HEADER,
            expected_csv_rows,
        )
        assert_rows_equal(
            database.read(spark, "user_behavior_trending"), expected_trend
        )


def test_reprocessing_empty_month_clears_stale_output(run, tmp_path):
    (tmp_path / "logs").mkdir()
    search_table = pa.table({"user_id": ["1"], "keyword": ["a"]})
    pq.write_table(search_table, tmp_path / "logs/20220601")
    for july_table, expected in (
        (search_table, [["1", "a"]]),
        (search_table.slice(0, 0), []),
    ):
        pq.write_table(july_table, tmp_path / "logs/20220701")
        assert run("top-keywords --input @logs --output @top") == 0
        assert read_csv(tmp_path / "top/year_month=202207")[1] == expected
        assert read_csv(tmp_path / "top/year_month=202206")[1] == [["1", "a"]]


def test_genre_job_reports_counts_and_checks_cache_first(spark, tmp_path):
    (tmp_path / "202206.csv").write_text("user_id,Most_Search\n1,a\n2,a\n3,b\n4,\n")
    paths = str(tmp_path), f"{tmp_path}/out"
    cache = GenreCache(spark, f"{tmp_path}/cache")

    first_run = keyword_genre.run(
        spark, *paths, RemoteClassifier(lambda _: '{"a": "Saga"}'), cache=cache
    )
    assert (first_run.rows, first_run.keywords, first_run.unanswered_keywords) == (
        4,
        2,
        1,
    )
    assert_rows_equal(
        first_run.output.select("genre"), zip(["Saga", "Saga", "Other", "Other"])
    )

    news_classifier = RemoteClassifier(
        lambda keywords: json.dumps(dict.fromkeys(keywords, "News"))
    )
    second_run = keyword_genre.run(
        spark, *paths, news_classifier, cache=cache, listed_genres_only=True
    )
    assert second_run.unanswered_keywords == 0
    assert_rows_equal(
        second_run.output.filter("genre <> 'Other'").select("user_id", "genre"),
        [("3", "News")],
    )
    assert_rows_equal(
        cache.read().select("keyword", "genre", "answers"),
        [("a", "Saga", 1), ("b", "News", 1)],
    )


@pytest.mark.parametrize("cached", [False, True])
def test_require_answers_preserves_existing_output_on_auth_failure(
    spark, tmp_path, cached
):
    def raise_unauthorized(keywords):
        raise HTTPError(
            "https://model.invalid", 401, "made up for the test", None, None
        )

    paths = str(tmp_path), f"{tmp_path}/out"
    cache = GenreCache(spark, f"{tmp_path}/cache") if cached else None
    options = {"cache": cache, "require_answers": True}
    (tmp_path / "202206.csv").write_text("user_id,Most_Search\n1,a\n2,b\n")
    keyword_genre.run(
        spark, *paths, RemoteClassifier(lambda _: '{"a": "Drama"}'), **options
    )
    with pytest.raises(keyword_genre.NoAnswersError):
        keyword_genre.run(
            spark, *paths, RemoteClassifier(raise_unauthorized), **options
        )
    assert read_csv(tmp_path / "out")[1] == [["1", "a", "Drama"], ["2", "b", "Other"]]


def test_reingesting_search_files_overwrites_their_month(spark, run, tmp_path):
    def write_search_file(folder: str, filename: str, *user_ids) -> None:
        (tmp_path / folder).mkdir(exist_ok=True)
        table = pa.table({"user_id": user_ids, "keyword": ["a"] * len(user_ids)})
        pq.write_table(table, tmp_path / folder / filename)

    write_search_file("first", "20220531.parquet", "05")
    write_search_file("first", "20220601.parquet", "withdrawn")
    assert run("ingest-searches --input @first --output @table") == 0
    write_search_file("second", "202206-02.parquet", 7, 7)
    write_search_file("second", "20220699 x.tmp", "007")
    write_search_file("second", "202213.parquet", "no month")
    expected = [
        ("202206-02.parquet", "loaded", "202206", "7", 2, 1),
        ("20220699 x.tmp", "loaded", "202206", "007", 1, 1),
        ("202213.parquet", "skipped", None, None, None, None),
    ]
    assert_rows_equal(
        search_ingest.run(spark, f"{tmp_path}/second", f"{tmp_path}/table"), expected
    )
    stored_df = search_ingest.read(spark, f"{tmp_path}/table").select("user_id")
    assert_rows_equal(stored_df, zip(["05", "7", "7", "007"]))


def test_trend_correction_is_restartable_and_idempotent(
    spark, run, tmp_path, stop_at_commit
):
    trend_rows = [
        ("1", "a", "Drama", "b", "News", "Changed", "Drama - News"),
        ("2", None, "Other", "b", "News", "Changed", "Other - News"),
    ]
    columns = [name.lower() for name in TREND_HEADER]
    spark.createDataFrame(trend_rows, columns).write.parquet(f"{tmp_path}/trend")
    labels = [("a", "Sports"), ("a", "News"), ("b", "Fantasy"), (None, "Drama")]
    write_tables(
        tmp_path, keyword_labels=[(1, datetime(2022, 8, 1), *label) for label in labels]
    )

    command = (
        "correct-trend --input @trend --labels @keyword_labels.parquet --output @out"
    )
    with stop_at_commit(3):
        run(f"{command} --months 202206 202207")
    for _ in range(2):
        assert run(f"{command} --months 202206 202207") == 0
        assert run("export --input @out/corrections --csv @csv") == 0
        expected_correction = [
            "1",
            "Drama",
            "News",
            "Changed",
            "News",
            "News",
            "Unchanged",
            "Unchanged",
        ]
        assert read_csv(tmp_path / "csv")[1] == [expected_correction]
    stored_df = StoredTrend(spark, f"{tmp_path}/out", ["202206", "202207"]).read()
    assert_rows_equal(
        stored_df,
        [("1", "a", "News", "b", "News", "Unchanged", "Unchanged"), trend_rows[1]],
    )


def test_duplicate_labels_are_counted_and_empty_labels_yield_no_corrections(
    spark, tmp_path
):
    trend_row = ("1", "a", "Drama", None, "Other", "Changed", "Drama - Other")
    trend = StoredTrend(spark, str(tmp_path), ["202206", "202207"])
    trend.start(
        spark.createDataFrame(
            [trend_row] * 2, ", ".join(f"{name} string" for name in TREND_HEADER)
        )
    )
    labels = [
        ("a", "Action"),
        ("a", "News"),
        ("a", "News"),
        ("a", None),
        (None, "Sports"),
    ]
    labels_df = spark.createDataFrame(labels, "keyword string, genre string")

    expected_correction = (
        "1",
        "Drama",
        "Other",
        "Changed",
        "News",
        "Other",
        "Changed",
        "News - Other",
    )
    assert_rows_equal(trend.correct(labels_df), [expected_correction] * 2)
    assert_rows_equal(trend.correct(labels_df.limit(0)), [])
    assert_rows_equal(trend.read(), [trend_row] * 2)


def test_interrupted_genre_job_reuses_cached_answers(
    spark, tmp_path, monkeypatch, stop_at_commit
):
    monkeypatch.setattr(keyword_genre, "CALLS_PER_WAVE", 1)
    (tmp_path / "202206.csv").write_text("user_id,Most_Search\n1,a\n2,b\n")
    paths = (str(tmp_path), f"{tmp_path}/out")
    cache = GenreCache(spark, f"{tmp_path}/cache")

    def classify_as(genre):
        classifier = RemoteClassifier(
            lambda keywords: json.dumps(dict.fromkeys(keywords, genre))
        )
        return keyword_genre.run(
            spark, *paths, classifier, batch_size=1, cache=cache
        ).output

    with stop_at_commit(3):
        classify_as("Drama")
    assert_rows_equal(
        classify_as("News").select("most_search", "genre"),
        [("a", "Drama"), ("b", "News")],
    )


def test_genre_job_uses_latest_committed_model(spark, run, tmp_path, stop_at_commit):
    def train_and_save(genre):
        training_df = make_dictionary_df(
            spark, {"haunted house": genre, "evening bulletin": "News"}
        )
        KeywordGenreModel.train(training_df, features=1024).save(f"{tmp_path}/model")

    train_and_save("Comedy")
    train_and_save("Horror")
    with stop_at_commit(1):
        train_and_save("Drama")
    # The misspelled keyword is synthetic test data.
    (tmp_path / "202206.csv").write_text("user_id,Most_Search\n1,HAUNTED huose\n2,\n")
    assert run("keyword-genres --input @ --output @out --trained-model @model") == 0
    assert read_csv(tmp_path / "out")[1] == [
        ["1", "HAUNTED huose", "Horror"],
        ["2", "", "Other"],
    ]


@pytest.mark.parametrize("failing_stage", [2, 3])
def test_interrupted_search_pipeline_publishes_nothing_and_resumes(
    spark, tmp_path, stop_at_commit, failing_stage
):
    searches_df = make_search_df(
        spark, [("1", "a", "2022-06-01"), ("1", "b", "2022-07-01")]
    )
    call_row = (1, datetime(2022, 8, 1), ["a", "b"], '{"a": "News"}')
    calls_df = spark.createDataFrame([call_row], schemas.CLASSIFIER_REPLIES)
    job_args = ["202206", "202207"], f"{tmp_path}/stages", f"{tmp_path}/out"

    with stop_at_commit(failing_stage):
        search_to_trend.run(searches_df, calls_df, *job_args)
    assert not (tmp_path / "out").exists()

    fail_on_read_df = searches_df.filter(
        F.raise_error("the finished stage ran again").isNull()
    )
    search_to_trend.run(fail_on_read_df, calls_df, *job_args)
    expected_row = ["1", "a", "News", "b", "Other", "Changed", "News - Other"]
    assert read_csv(tmp_path / "out" / "202206_202207") == (
        TREND_HEADER,
        [expected_row],
    )


@pytest.mark.parametrize(
    ("keyword", "shuffles"), [("id", 1), ("if(id % 3 = 0, 0, id)", 2), ("id % 100", 2)]
)
def test_answer_aggregation_uses_one_shuffle_unless_keywords_repeat(
    spark, tmp_path, monkeypatch, keyword, shuffles
):
    # Synthetic classifier calls.
    keywords_df = spark.range(3000, numPartitions=2).withColumn(
        "keyword", F.expr(keyword).cast("string")
    )
    calls_df = keywords_df.selectExpr(
        "id AS request_id",
        "TIMESTAMP_NTZ '2022-08-01' AS requested_at",
        "array(keyword) AS keywords",
        "to_json(map(keyword, 'News')) AS reply",
    )
    original_stage, plans = search_to_trend._stage, {}

    def capture_plan(df, folder):
        plans[folder.rpartition("/")[2]] = get_physical_plan(df)
        return original_stage(df, folder)

    monkeypatch.setattr(search_to_trend, "_stage", capture_plan)
    searches_df = make_search_df(
        spark, [("1", "0", "2022-06-01"), ("1", "b", "2022-07-01")]
    )
    job_args = ["202206", "202207"], f"{tmp_path}/stages", f"{tmp_path}/out"
    expected = [("1", "0", "News", "b", "Other", "Changed", "News - Other")]
    assert_rows_equal(search_to_trend.run(searches_df, calls_df, *job_args), expected)
    assert plans["genres"].count("Exchange") == shuffles

    fail_on_read_df = calls_df.filter(
        F.raise_error("the calls were read again").isNull()
    )
    assert_rows_equal(
        search_to_trend.run(searches_df, fail_on_read_df, *job_args), expected
    )


@pytest.mark.parametrize("by_keyword", [False, True])
def test_answer_aggregation_handles_edge_cases_with_either_shuffle_strategy(
    spark, by_keyword
):
    # Synthetic calls: a duplicate, a timestamp tie, a failed call and an empty batch.
    requested_at = datetime(2022, 8, 1)
    duplicate_call = (
        1,
        requested_at,
        ["a", "a", None, ""],
        '{"a": "News", "": "Unlisted"}',
    )
    rows = [
        duplicate_call,
        duplicate_call,
        (2, requested_at, ["a"], '{"a": "Drama"}'),
        (3, requested_at, ["a", "b"], None),
    ]
    calls_df = spark.createDataFrame(
        [*rows, (4, requested_at, [], "{}")], schemas.CLASSIFIER_REPLIES
    )
    answers_df = get_latest_answers(count_answers(calls_df, by_keyword=by_keyword))
    assert_rows_equal(answers_df, [("a", "Drama", 2, 3, 2), ("", "Unlisted", 1, 2, 1)])
    assert_rows_equal(
        get_latest_answers(count_answers(calls_df.limit(0), by_keyword=by_keyword)), []
    )


def test_catalog_query_accepts_cli_options(run, tmp_path):
    tables_dir = tables_folder("sf0.001")
    assert (
        run(
            f"query trend_classify --tables {tables_dir} --months 202205 202206 --csv @out"
        )
        == 0
    )
    header, rows = read_csv(tmp_path / "out")
    assert "category_t5" in header and rows


def test_missing_table_error_includes_table_name(run, capsys):
    assert run("query kpi_contracts --tables @nowhere") == 2
    assert "content_log.parquet" in capsys.readouterr().err


def test_hosted_model_requires_configuration(run, capsys):
    assert run("keyword-genres --input @top --output @out") == 2
    assert "--model-url" in capsys.readouterr().err
