from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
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
from watchgrain.llm.arrays import lengths_to_offsets
from watchgrain.llm.language_id import fit_languages, viterbi
from watchgrain.llm.sampling import in_fold

# Alphabets for three synthetic languages.
LETTERS = {"aa": "abcdefghio", "bb": "aeiorstuvé", "ru": "абвгдежзик"}


def generate_language_text(lang: str, n_words: int, seed: int = 0) -> str:
    return generate_text(n_words, seed, LETTERS[lang])


@pytest.fixture(scope="module")
def model(spark):
    counts = {"aa": 20, "bb": 30, "ru": 10}
    rows = [
        (n, generate_language_text(lang, 200, n), lang)
        for lang in LETTERS
        for n in range(1, counts[lang])
    ]
    rows += [*make_edge_case_rows(), (1, None, "aa"), (2, "123 ...", "no letters")]
    return fit_languages(with_conflicting_columns(documents(spark, rows)))


def predict_languages(spark, model, texts: list[str | None]) -> list:
    return [
        row[0]
        for row in documents(spark, enumerate(texts)).select(model.identify()).collect()
    ]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 5), min_size=1, max_size=4),
    st.integers(0, 8),
    st.integers(0, 99),
)
def test_viterbi_finds_optimal_path_for_each_sequence(lengths, penalty, seed):
    scores = (
        np.random.default_rng(seed)
        .integers(-9, 0, (3, sum(lengths)))
        .astype(np.float32)
    )
    labels = viterbi(scores, lengths_to_offsets(lengths), penalty)

    def score_path(path, start: int) -> float:
        emission_score = sum(
            scores[label, word_index] for word_index, label in enumerate(path, start)
        )
        return emission_score - penalty * sum(a != b for a, b in pairwise(path))

    for start, end in pairwise(lengths_to_offsets(lengths)):
        best_score = max(
            score_path(path, start) for path in product(range(3), repeat=end - start)
        )
        assert score_path(labels[start:end], start) == best_score


def test_splits_multilingual_text_into_language_spans(spark, model):
    parts = [
        ("bb", generate_language_text("bb", 30)),
        ("ru", generate_language_text("ru", 1)),
        ("aa", generate_language_text("aa", 90).upper()),
    ]
    text = "  " + "\n".join(part for _, part in parts) + " "
    (prediction,) = predict_languages(spark, model, [text])
    assert [
        (span.lang, text[span.start : span.end]) for span in prediction.spans
    ] == parts
    assert prediction.lang == "aa" and prediction.score == pytest.approx(0.74, abs=0.05)


def test_switch_penalty_prevents_span_for_short_foreign_word(spark, model):
    (prediction,) = predict_languages(
        spark,
        model,
        [
            f"{generate_language_text('aa', 20)} rus 42 {generate_language_text('aa', 20, 1)}"
        ],
    )
    assert [span.lang for span in prediction.spans] == ["aa"]


def test_long_text_is_not_truncated(spark, model):
    (prediction,) = predict_languages(
        spark,
        model,
        [
            f"{generate_language_text('bb', 15_000)} {generate_language_text('aa', 20_000)}"
        ],
    )
    assert prediction.lang == "aa" and len(prediction.spans) == 2


def test_edge_case_texts_get_valid_predictions(spark, model):
    assert model.languages == ("bb", "aa", "ru")
    assert set(
        map(
            tuple,
            (p[:2] for p in predict_languages(spark, model, [None, "", " ", "12 😀"])),
        )
    ) == {("und", 0.0)}
    (unknown_script,) = predict_languages(spark, model, ["日本語"])
    assert unknown_script[:2] == ("bb", 0.0)
    for prediction in predict_languages(
        spark, model, [text for _, text in make_edge_case_rows()]
    ):
        assert 0 <= prediction.score <= 1 and (prediction.lang == "und") == (
            prediction.spans == []
        )


def test_language_is_undetermined_without_training_labels(spark):
    (prediction,) = predict_languages(
        spark, fit_languages(documents(spark, make_edge_case_rows())), ["some text"]
    )
    assert tuple(prediction) == ("und", 0.0, [])


def test_held_out_accuracy_is_at_least_97_percent(spark):
    lang_by_doc_id = {
        doc["doc_id"]: doc["lang"] for doc in read_fixture_rows("documents")
    }
    predictions = (
        queries.document_languages(spark, tables_folder("sf0.01"))
        .filter("held_out")
        .collect()
    )
    assert sum(
        row.lang_pred == lang_by_doc_id[row.doc_id] for row in predictions
    ) >= 0.97 * len(predictions)


def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path):
    folder = tables_folder("sf0.001")
    masked_lang = F.when(in_fold("doc_id", 5, 0), "xx").otherwise(F.col("lang"))
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn(
        "lang", masked_lang
    )
    docs.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    expected = queries.document_languages(spark, folder).collect()
    assert_rows_equal(queries.document_languages(spark, str(tmp_path)), expected)
