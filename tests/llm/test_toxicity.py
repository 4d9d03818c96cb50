"""Tests for toxicity scoring and sampling. The insults are made-up words."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_fixture_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, tables_folder
from watchgrain.llm import queries
from watchgrain.llm.sampling import sample_keys_per_label, in_fold, sample_texts
from watchgrain.llm.toxicity import fit_toxicity

INSULTS = ["zurquaxy", "twyvrust", "sqwurtz"]
LABELS = "doc_id long, toxic int"


def with_insult(seed: int, insult: str) -> str:
    return f"{generate_text(20, seed)} {insult} {generate_text(20, -seed)}"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, with_insult(n, INSULTS[n % 3]) if n % 4 == 0 else generate_text(41, n))
        for n in range(20, 420)
    ]
    labels = [(n, int(n % 4 == 0)) for n, _ in rows] * 2 + [
        (0, 1),
        (1, 0),
        (2, None),
        (None, 1),
        (5, 7),
    ]
    docs_df = documents(spark, rows + make_edge_case_rows())
    labels = spark.createDataFrame(labels, LABELS)
    return fit_toxicity(
        with_conflicting_columns(docs_df), with_conflicting_columns(labels)
    )


def predict_scores(spark, model, texts: list[str | None]) -> list[float]:
    return [
        row[0]
        for row in documents(spark, enumerate(texts)).select(model.score()).collect()
    ]


def test_flags_unseen_misspellings_but_not_clean_texts(spark, model):
    spellings = [*INSULTS, "zurquaxxy", "TWYVRUSTS!!", "*sqwurtzy*", "zzurquaxy"]
    assert (
        min(
            predict_scores(spark, model, [with_insult(999, word) for word in spellings])
        )
        >= 0.7
    )
    assert (
        max(
            predict_scores(
                spark, model, [generate_text(41, seed) for seed in range(1000, 1100)]
            )
        )
        < 0.3
    )


def test_detects_toxicity_at_end_of_long_text(spark, model):
    (score,) = predict_scores(
        spark, model, [generate_text(30_000, 1) + " zurquaxy" * 800]
    )
    assert score >= 0.7


def test_edge_case_texts_get_valid_probabilities(spark, model):
    null_score, empty_score, *other_scores = predict_scores(
        spark, model, [text for _, text in make_edge_case_rows()]
    )
    assert null_score == empty_score < 0.3 and all(
        0 <= score <= 1 for score in other_scores
    )


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.5), ([(3, 0)], 0.0), ([(3, 1)], 1.0)]
)
def test_scores_are_constant_with_fewer_than_two_classes(spark, labels, expected):
    model = fit_toxicity(
        documents(spark, make_edge_case_rows()), spark.createDataFrame(labels, LABELS)
    )
    assert predict_scores(spark, model, [None, "some text"]) == pytest.approx(
        [expected] * 2, abs=0.01
    )


def test_sample_is_bounded_deduplicated_and_independent_of_partitioning(spark):
    rows = [
        (n, "a copy" if n % 2 else generate_text(3, n), "en") for n in range(200)
    ] + [(0, "x", "de")] * 9
    sample_df = sample_texts(documents(spark, rows), "lang", 30)
    assert_rows_equal(sample_df.groupBy("lang").count(), [("en", 30), ("de", 1)])
    assert_rows_equal(
        sample_texts(documents(spark, rows[::-1]).coalesce(1), "lang", 30),
        sample_df.collect(),
    )


@pytest.mark.parametrize("limit", [1, 40])
def test_samples_smallest_hashes_for_common_and_rare_labels(spark, limit):
    df = spark.range(30_000).selectExpr("id", "id < 25 AS rare", "xxhash64(id) AS lot")
    sorted_by_hash = sorted(df.collect(), key=lambda row: row.lot)
    common_rows, rare_rows = (
        [(label, row.id) for row in sorted_by_hash if row.rare == label]
        for label in (False, True)
    )
    assert_rows_equal(
        sample_keys_per_label(df, "rare", "id", limit),
        common_rows[:limit] + rare_rows[:limit],
    )


def test_held_out_recall_and_precision_meet_thresholds(spark):
    labels_by_doc_id = {
        row["doc_id"]: row["toxic"] for row in read_fixture_rows("labels", "sf0.1")
    }
    held_out_rows = (
        queries.toxicity_scores(spark, tables_folder("sf0.1"))
        .filter("held_out")
        .collect()
    )
    outcomes = [
        (labels_by_doc_id[row.doc_id], row.predicted)
        for row in held_out_rows
        if row.doc_id in labels_by_doc_id
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives / (true_positives + outcomes.count((1, 0))) >= 0.9
    assert true_positives / (true_positives + outcomes.count((0, 1))) >= 0.95


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    folder = tables_folder("sf0.001")
    flipped_label = F.when(in_fold("doc_id", 3, 1), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df = spark.read.parquet(f"{folder}/labels.parquet").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = spark.read.parquet(f"{folder}/documents.parquet").repartition(5)
    docs_df.withColumns({"lang": F.lit("xx"), "source": F.lit("yy")}).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = queries.toxicity_scores(spark, folder).collect()
    assert_rows_equal(queries.toxicity_scores(spark, str(tmp_path)), expected)
