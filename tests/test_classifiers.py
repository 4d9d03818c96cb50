"""Tests for batching, remote classifier calls and the chat client. No test uses the network."""

import json
import time
import uuid
from urllib.error import HTTPError, URLError

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, make_dictionary_df, tables_folder
from watchgrain.functions.genres import GENRE_EXAMPLES, GENRES
from watchgrain.operators.search.classifiers import (
    DictionaryClassifier,
    RemoteClassifier,
    classify_keywords,
)
from watchgrain.plans.genres import genre_unique_keywords, hosted_model_genres
from watchgrain.sources.hosted_model import ChatModel


def numbered_keywords(spark, count):
    return spark.range(count).select(F.format_string("k%03d", "id").alias("keyword"))


def recording_classifier(log_dir, seconds=0.0, **options):
    """Build a stub that returns Drama. Calls run in other processes, so each is logged to a file."""

    def classify_and_record(keywords):
        start_time = time.time()
        time.sleep(seconds)
        (log_dir / uuid.uuid4().hex).write_text(
            json.dumps([start_time, time.time(), keywords])
        )
        return json.dumps(dict.fromkeys(keywords, "Drama"))

    return RemoteClassifier(classify_and_record, **options)


def read_recorded_calls(log_dir):
    return [json.loads(path.read_text()) for path in log_dir.iterdir()]


def test_keywords_are_batched_and_sent_once_across_multiple_actions(spark, tmp_path):
    classifier = recording_classifier(tmp_path, calls_per_wave=2)
    classified_df = classify_keywords(numbered_keywords(spark, 120), classifier)
    assert (
        classified_df.count() == classified_df.filter("genre = 'Drama'").count() == 120
    )
    batches = [keywords for _, _, keywords in read_recorded_calls(tmp_path)]
    assert sorted(map(len, batches)) == [20, 50, 50]
    assert len(set().union(*batches)) == 120


def test_empty_input_makes_no_calls(spark, tmp_path):
    assert classify_keywords(
        numbered_keywords(spark, 0), recording_classifier(tmp_path)
    ).isEmpty()
    assert read_recorded_calls(tmp_path) == []


@pytest.mark.parametrize("limit", [3, 30])
def test_calls_run_concurrently_within_limit(spark, tmp_path, limit):
    classifier = recording_classifier(tmp_path, seconds=0.3)
    classify_keywords(numbered_keywords(spark, 4 * limit), classifier, 1, limit)
    calls = read_recorded_calls(tmp_path)
    peak_concurrency = max(
        sum(start <= ts < end for start, end, _ in calls) for ts, _, _ in calls
    )
    assert limit / 2 < peak_concurrency <= limit


def test_failed_call_affects_only_its_batch(spark):
    def fake_classify(keywords):
        if keywords == ["k000"]:
            raise TimeoutError
        return {"k001": None, "k002": "no idea", "k003": '{"k003": "News"} \ud800'}[
            keywords[0]
        ]

    classified_df = classify_keywords(
        numbered_keywords(spark, 4), RemoteClassifier(fake_classify), batch_size=1
    )
    expected = [("failed", "Other")] * 2 + [("invalid", "Other"), ("answered", "News")]
    assert_rows_equal(classified_df.select("status", "genre"), expected)


@pytest.mark.parametrize(
    ("fuzzy", "genres"), [(False, ["Horror"]), (True, ["Horror"] * 2 + ["Drama"])]
)
def test_dictionary_classifier_labels_only_matched_keywords(spark, fuzzy, genres):
    keywords_df = spark.createDataFrame(
        list(zip(["bigfoot", "bigfot", "NHAT KY", "?"])), ["keyword"]
    )
    classifier = DictionaryClassifier(make_dictionary_df(spark, GENRE_EXAMPLES), fuzzy)
    classified_df = classify_keywords(keywords_df, classifier, batch_size=1)
    assert_rows_equal(
        classified_df.filter("status <> 'unanswered'").select("genre"), zip(genres)
    )
    assert classified_df.count() == 4


def test_genre_examples_are_used_only_as_dictionary_fallback(spark):
    keywords_df = spark.createDataFrame(list(zip(["bigfoot", "Cặp đôi"])), ["keyword"])
    classifier = DictionaryClassifier(
        make_dictionary_df(spark, {"bigfoot": "Comedy"}), fuzzy=True
    )
    classified_df = classify_keywords(keywords_df, classifier).select(
        "keyword", "genre"
    )
    assert_rows_equal(classified_df, [("bigfoot", "Comedy"), ("Cặp đôi", "Romance")])


class TestChatModel:
    # The URL, API key and all completions are fake.
    URL, KEY = "https://model.invalid/v1/chat/completions", "made-up-key"

    def model(self, *outcomes):
        self.requests, remaining = [], list(outcomes)

        def fake_send(request, timeout_seconds):
            self.requests.append(request)
            if isinstance(outcome := remaining.pop(0), Exception):
                raise outcome
            return json.dumps({"choices": [{"message": {"content": outcome}}]}).encode()

        return ChatModel(
            self.URL,
            "small",
            self.KEY,
            attempts=3,
            first_pause_seconds=0,
            send=fake_send,
        )

    def refusal(self, status):
        return HTTPError(self.URL, status, "refused", {}, None)

    def test_request_includes_genres_keywords_and_api_key(self):
        model = self.model("{}")
        assert model(['say "hi"', "đảo"]) == "{}"
        body = json.loads(self.requests[0].data)
        instructions, keywords = (message["content"] for message in body["messages"])
        assert all(genre in instructions for genre in GENRES)
        assert (json.loads(keywords), body["temperature"]) == (['say "hi"', "đảo"], 0)
        assert self.requests[0].get_header("Authorization") == f"Bearer {self.KEY}"
        assert self.KEY not in repr(model)

    def test_retries_transient_errors_up_to_max_attempts(self):
        assert self.model(self.refusal(429), URLError("down"), "{}")(["a"]) == "{}"
        with pytest.raises(HTTPError):
            self.model(*[self.refusal(503)] * 3, "{}")(["a"])

    def test_does_not_retry_auth_failure(self):
        with pytest.raises(HTTPError):
            self.model(self.refusal(401), "{}")(["a"])
        assert len(self.requests) == 1

    def test_assigns_valid_genre_to_every_top_keyword(self, spark):
        def fake_send(request, timeout_seconds):
            keywords = json.loads(json.loads(request.data)["messages"][-1]["content"])
            answers = {
                keyword: "Drama" if "a" in keyword else "Fantasy"
                for keyword in keywords
            }
            return json.dumps(
                {"choices": [{"message": {"content": json.dumps(answers)}}]}
            ).encode()

        tables_dir = tables_folder("sf0.001")
        result_df = hosted_model_genres(
            spark, tables_dir, ChatModel(self.URL, "small", self.KEY, send=fake_send)
        )
        expected = [
            (keyword, "Drama" if "a" in keyword else "Other", "answered", "small")
            for (keyword,) in genre_unique_keywords(spark, tables_dir).collect()
        ]
        assert_rows_equal(result_df, expected)
