"""Evaluate the models on time-based holdouts and check for data leakage."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.brute_force import table, viewing_shares
from tests.support import assert_rows_equal, tables_folder, make_viewing_df
from watchgrain.functions.genres import GENRES
from watchgrain.learning import keyword_genre, next_month
from watchgrain.operators.search.keywords import vocabulary
from watchgrain.plans import predictions
from watchgrain.plans.sql_parts import INTERESTS, LISTED_GENRES, MONTHLY_PROFILES
from watchgrain.sources.tables import Tables

TITLE_SEARCHES_SQL = """SELECT DISTINCT user_id, keyword FROM search_log JOIN genre_dictionary
    USING (keyword) WHERE user_id NOT NULL AND log_date {} DATE '2022-07-01'"""


@pytest.fixture
def large_folder():
    return tables_folder("sf0.1")


def roc_auc(scores: list[float], labels: list[bool]) -> float:
    positives = sum(labels)
    u_statistic = (
        pd.Series(scores).rank()[labels].sum() - positives * (positives + 1) / 2
    )
    return u_statistic / (positives * (len(labels) - positives))


def titles_by_user(folder: str, date_operator: str) -> dict[str, set]:
    titles = defaultdict(set)
    for user, title in table(folder, TITLE_SEARCHES_SQL.format(date_operator)):
        titles[user].add(title)
    return titles


def test_keyword_genre_holdout_accuracy_and_model_round_trip(spark, tmp_path):
    folder = tables_folder("sf0.01")
    rows = predictions.learned_keyword_genre(
        spark, folder, output=str(tmp_path)
    ).collect()
    assert all(row.genre in GENRES and 0 < row.confidence <= 1 for row in rows)

    predicted = {row.keyword: row.genre for row in rows}
    holdout_sql = f"""WITH usable AS (
            FROM keyword_labels WHERE keyword NOT NULL AND genre IN {LISTED_GENRES}
        ), entries AS (FROM genre_dictionary WHERE genre IN {LISTED_GENRES})
        SELECT keyword, genre FROM usable WHERE keyword IN (SELECT keyword FROM search_log)
            AND keyword NOT IN (SELECT keyword FROM usable WHERE labelled_at < DATE '2022-07-16')
            AND keyword NOT IN (SELECT keyword FROM entries)"""
    holdout = table(folder, holdout_sql)
    accuracy = sum(predicted[keyword] == genre for keyword, genre in holdout) / len(
        holdout
    )
    baseline = max(Counter(genre for _, genre in holdout).values()) / len(holdout)
    assert len(holdout) >= 100 and accuracy >= baseline + 0.4
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/accuracy"), [(len(holdout), accuracy, baseline)]
    )

    model = keyword_genre.KeywordGenreModel.load(f"{tmp_path}/model")
    reloaded_predictions = model.classify(vocabulary(Tables(spark, folder).searches))
    assert_rows_equal(
        reloaded_predictions.select("keyword", "genre"), predicted.items()
    )


def test_training_excludes_labels_after_cutoff(spark, odd_folder):
    tables = Tables(spark, odd_folder)
    cutoff = date(2022, 7, 15)
    past_labels = tables.labels.where(F.col("labelled_at") < "2022-07-16")
    training, _ = keyword_genre.split_examples(tables.labels, tables.dictionary, cutoff)
    expected, _ = keyword_genre.split_examples(past_labels, tables.dictionary, date.max)
    assert_rows_equal(training, expected.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_have_low_inertia_and_centroids_are_written(spark, tmp_path, scale):
    folder = tables_folder(scale)
    rows = predictions.learned_viewer_segments(
        spark, folder, output=str(tmp_path)
    ).collect()
    shares = viewing_shares(folder)
    points = np.array([row[1:6] for row in rows])
    segments = np.array([row.segment for row in rows])
    assert len(rows) == len(shares) and np.allclose(
        points, [shares[row.contract] for row in rows]
    )

    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(6)]
    )
    nearest = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert np.mean(nearest == segments) >= 0.99
    assert (
        np.sum((points - centroids[segments]) ** 2)
        <= np.sum((points - points.mean(0)) ** 2) / 5
    )
    expected = [
        (n, int(np.sum(segments == n)), *centroids[n].tolist()) for n in range(6)
    ]
    assert_rows_equal(spark.read.parquet(str(tmp_path)), expected)


def test_activity_drop_model_meets_auc_threshold(spark, large_folder):
    rows = predictions.learned_activity_drop(spark, large_folder).collect()
    assert (
        roc_auc([r.drop_probability for r in rows], [r.dropped for r in rows]) >= 0.72
    )


def test_activity_drop_model_has_correct_labels_and_no_leakage(spark, folder):
    predicted = predictions.learned_activity_drop(spark, folder)
    labels_sql = f"""WITH {MONTHLY_PROFILES}, high AS (FROM profiles WHERE active = 'High')
        SELECT contract, active_days,
            contract NOT IN (SELECT contract FROM high WHERE year_month = '202206')
        FROM high WHERE year_month = '202205'"""
    assert_rows_equal(predicted.drop("drop_probability"), table(folder, labels_sql))
    history = Tables(spark, folder).viewing.where("log_date < '2022-06-01'")
    predicted_at_cutoff = next_month.predict_activity_drop(history, "202205")
    assert_rows_equal(
        predicted.drop("dropped"), predicted_at_cutoff.drop("dropped").collect()
    )


def test_probability_defaults_to_half_without_training_data(spark):
    viewing = make_viewing_df(spark, [("c", "VOD", 1, "2022-05-01")])
    assert_rows_equal(
        next_month.predict_activity_drop(viewing, "202205", 1), [("c", 1, 0.5, True)]
    )


def test_interest_change_model_meets_auc_threshold_and_is_calibrated(
    spark, large_folder
):
    rows = predictions.learned_interest_change(spark, large_folder).dropna().collect()
    scores = [row.change_probability for row in rows]
    labels = [row.changed for row in rows]
    assert len(rows) >= 2000 and roc_auc(scores, labels) >= 0.56
    assert np.mean(scores) == pytest.approx(np.mean(labels), abs=0.05)


def test_interest_change_model_has_correct_labels_and_no_leakage(spark, folder):
    predicted = predictions.learned_interest_change(spark, folder)
    labels_sql = f"""WITH {INTERESTS} SELECT a.user_id, a.genre, a.genre <> b.genre
        FROM interests a LEFT JOIN interests b ON a.user_id = b.user_id AND b.year_month = '202207'
        WHERE a.year_month = '202206' AND a.user_id NOT NULL"""
    assert_rows_equal(predicted.drop("change_probability"), table(folder, labels_sql))
    tables = Tables(spark, folder)
    history = tables.searches.where("log_date < '2022-07-01'")
    predicted_at_cutoff = next_month.predict_interest_change(
        history, tables.dictionary, "202206"
    )
    assert_rows_equal(
        predicted.drop("changed"), predicted_at_cutoff.drop("changed").collect()
    )


def test_recommendations_outperform_popularity_baseline(spark, large_folder):
    history = titles_by_user(large_folder, "<")
    holdout = titles_by_user(large_folder, ">=")
    counts = Counter(title for titles in history.values() for title in titles)
    popular = sorted(counts, key=lambda title: (-counts[title], title))
    baseline = sum(
        bool(
            holdout[user]
            & {*[t for t in popular[: len(seen) + 10] if t not in seen][:10]}
        )
        for user, seen in history.items()
    )
    rows = predictions.learned_title_recommendations(spark, large_folder).collect()
    assert (
        len({row.user_id for row in rows if row.title in holdout[row.user_id]})
        > 1.1 * baseline
    )


def test_recommendations_match_brute_force_scoring(spark, folder):
    history = titles_by_user(folder, "<")
    genres = dict(
        table(folder, "SELECT keyword, coalesce(genre, 'Other') FROM genre_dictionary")
    )
    counts = Counter(title for titles in history.values() for title in titles)
    genre_counts = Counter(genres[title] for title in counts.elements())
    expected = []
    for user, seen in history.items():
        seen_genres = Counter(genres[title] for title in seen)
        probs = {
            g: (seen_genres[g] + 4 * n / counts.total()) / (len(seen) + 4)
            for g, n in genre_counts.items()
        }
        scores = [
            probs[genres[t]] * counts[t] / genre_counts[genres[t]]
            for t in counts.keys() - seen
        ]
        expected += [
            (user, *ranked)
            for ranked in enumerate(sorted(scores, reverse=True)[:10], 1)
        ]

    recommended = predictions.learned_title_recommendations(spark, folder)
    assert_rows_equal(recommended.drop("title"), expected)
    user_title_pairs = {(row.user_id, row.title) for row in recommended.collect()}
    assert len(user_title_pairs) == len(expected)
    assert all(title not in history[user] for user, title in user_title_pairs)
