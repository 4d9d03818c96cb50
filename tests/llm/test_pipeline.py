import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    replace_words,
    reference_token_ids,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, tables_folder
from tests.test_lost_executors import losing_shuffle_output
from watchgrain.llm import queries, tables

QUERIES = [
    queries.url_verdicts,
    queries.similar_vectors,
    queries.secret_spans,
    queries.token_file_index,
    queries.jaccard_groups,
    queries.toxicity_scores,
    queries.bpe_round_trip,
    queries.packed_pieces,
    queries.document_languages,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty-corpus")
    schemas = {
        "documents": tables.DOCUMENTS_SCHEMA,
        "labels": tables.LABELS_SCHEMA,
        "pages": tables.PAGES_SCHEMA,
        "embeddings": "vec_id long, embedding array<float>",
    }
    for name, schema in schemas.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_no_rows(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []


def test_each_stage_removes_expected_content(spark, tmp_path):
    # The insult and the password are synthetic test data.
    clean_texts = {doc_id: generate_text(120, doc_id) for doc_id in range(100, 200)}
    toxic_texts = {
        doc_id: f"{generate_text(60, doc_id)} zurquaxy {generate_text(60, -doc_id)} zurquaxy"
        for doc_id in range(200, 230)
    }
    duplicate_texts = {
        300: clean_texts[100],
        301: replace_words(clean_texts[101], 1, 0),
    }
    unknown_language_texts = {310: None, 311: "12345 !!!", 312: "日本語のテキスト"}
    texts_with_secrets = {320: f"{generate_text(80, 320)} password=k3J9x0Qm27LpZ4"}
    texts = (
        clean_texts
        | toxic_texts
        | duplicate_texts
        | unknown_language_texts
        | texts_with_secrets
    )
    labels = [(doc_id, int(doc_id in toxic_texts)) for doc_id in range(110, 225)]
    spark.createDataFrame(labels, tables.LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    docs_df = with_conflicting_columns(
        documents(spark, [(*row, "en") for row in texts.items()])
    )
    for (name, stage), expected_removed in zip(
        corpus_pipeline.STAGES,
        [unknown_language_texts, toxic_texts, duplicate_texts, {}],
    ):
        result_df = stage(spark, docs_df, str(tmp_path))
        assert result_df.dtypes == docs_df.dtypes
        result_df.write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        texts = {
            doc_id: text
            for doc_id, text in texts.items()
            if doc_id not in expected_removed
        }
        assert_rows_equal(docs_df.select("doc_id"), zip(texts))

    texts[320] = f"{generate_text(80, 320)} password=<SECRET>"
    expected_token_bytes = [
        np.array([*reference_token_ids("word_bpe_49k.json", text), 1], "<u4").tobytes()
        for text in texts.values()
    ]
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    assert_rows_equal(
        packed_df.select("doc_id", "ids"), zip(texts, expected_token_bytes)
    )


@pytest.mark.parametrize(
    ("name", "rows_left"),
    [
        ("language_id", 9),
        ("toxicity", 13),
        ("near_duplicates", 12),
        ("secret_scan", 13),
    ],
)
def test_stages_handle_edge_case_rows_without_labels(
    spark, empty_folder, name, rows_left
):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    output_rows = dict(corpus_pipeline.STAGES)[name](
        spark, docs_df, empty_folder
    ).collect()
    assert len(output_rows) == rows_left and set(output_rows) <= set(docs_df.collect())


@pytest.mark.parametrize("query", [corpus_pipeline.run, queries.token_file_index])
def test_results_are_unchanged_after_shuffle_output_loss(spark, like_a_cluster, query):
    expected = query(spark, tables_folder("sf0.001")).collect()
    with losing_shuffle_output(spark) as injected_failures:
        assert_rows_equal(query(spark, tables_folder("sf0.001")), expected)
    assert injected_failures and expected
