"""Check that each CLI command writes its operator's actual output. The corpus password is fake."""

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    replace_words,
    reference_token_ids,
    generate_text,
)
from tests.support import assert_rows_equal
from watchgrain.llm import cli, tables
from watchgrain.llm.token_files import read_token_files
from watchgrain.llm.tokens import ID_TYPE, get_tokenizer_path

TEXTS = {
    1: generate_text(80, 1),
    2: replace_words(generate_text(80, 1), 1, 0),
    3: f"{generate_text(80, 3)} password=k3J9x0Qm27LpZ4",
    4: generate_text(80, 4, "абвгдежз"),
}
LANGUAGES = {1: "en", 2: "en", 3: "en", 4: "ru"}
TOKENIZER_FILENAME = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    urls = ["https://a.example.net/", "http://192.0.2.17/9f8e7d6c5b4a?a=1&b=2"]
    vectors = [[1.0, 0.0], [2.0, 1.0], [0.0, 3.0]]
    dataframes = {
        "documents": documents(
            spark, [(doc_id, text, LANGUAGES[doc_id]) for doc_id, text in TEXTS.items()]
        ),
        "labels": spark.createDataFrame(
            [(doc_id, 0) for doc_id in TEXTS], tables.LABELS_SCHEMA
        ),
        "pages": spark.createDataFrame(enumerate(urls), tables.PAGES_SCHEMA),
        "embeddings": spark.createDataFrame(
            enumerate(vectors), ["vec_id", "embedding"]
        ),
    }
    for name, df in dataframes.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture
def run(spark, corpus, tmp_path):
    def run_command(*args: str) -> str:
        cli.main([*args, "--tables", corpus, "--output", f"{tmp_path}/output"], spark)
        return f"{tmp_path}/output"

    return run_command


def test_url_filter_trains_on_manually_labelled_urls(spark, run, tmp_path):
    allowed_rows = [(f"https://{name}.example.net/", 0) for name in "bcdefghijklm"]
    blocked_rows = [
        (f"http://192.0.2.{n}/1a2b3c4d5e6f?x={n}&y=0", 1) for n in range(12)
    ]
    spark.createDataFrame(
        allowed_rows + blocked_rows, ["url", "blocked"]
    ).write.parquet(f"{tmp_path}/labelled")
    verdicts_df = spark.read.parquet(run("urls", "--labelled", f"{tmp_path}/labelled"))
    assert_rows_equal(
        verdicts_df.select("page_id", "verdict"), [(0, "allow"), (1, "block")]
    )


@pytest.mark.parametrize(
    ("command", "shown", "expected"),
    [
        ("languages", "spans[0].lang", LANGUAGES.values()),
        ("toxicity", "score < 0.1", [True] * 4),
        ("near-duplicates", "component_id", [1, 1, 3, 4]),
        ("fingerprints --scale 1", "size(sketch)", [76, 76, 77, 76]),
        ("secrets", "secrets.verdict", [[], [], ["live"], []]),
        ("secrets --mask", "endswith(text, '=<SECRET>')", [False, False, True, False]),
    ],
)
def test_command_writes_one_result_per_document(spark, run, command, shown, expected):
    result_df = spark.read.parquet(run(*command.split()))
    assert_rows_equal(result_df.selectExpr("doc_id", shown), zip(TEXTS, expected))


def test_finds_neighbours_for_selected_queries(spark, run):
    neighbours_df = spark.read.parquet(
        run("neighbours", "--queries", "vec_id < 2", "--count", "1")
    )
    assert_rows_equal(neighbours_df, [(0, 1, 1, 2.0), (1, 1, 2, 3.0)])


def test_encode_matches_reference_token_ids(spark, run):
    output_path = run(
        "encode", "--vocabulary", get_tokenizer_path("byte_bpe_50k.tiktoken")
    )
    expected_ids = [
        np.array(reference_token_ids(TOKENIZER_FILENAME, text), ID_TYPE).tobytes()
        for text in TEXTS.values()
    ]
    assert_rows_equal(spark.read.parquet(output_path), zip(TEXTS, expected_ids))


def test_token_files_are_readable_after_command_exits(spark, run):
    output_path = run(
        "token-files",
        "--vocabulary",
        get_tokenizer_path(TOKENIZER_FILENAME),
        "--end-id",
        "7",
    )
    expected_ids = [
        [*reference_token_ids(TOKENIZER_FILENAME, text), 7] for text in TEXTS.values()
    ]
    assert_rows_equal(
        read_token_files(spark, output_path).select("doc_id", "ids"),
        zip(TEXTS, expected_ids),
    )


def test_pack_preserves_all_token_ids(spark, run):
    options = (
        "--vocabulary",
        get_tokenizer_path(TOKENIZER_FILENAME),
        "--end-id",
        "7",
        "--length",
        "64",
    )
    rows = spark.read.parquet(run("pack", *options)).collect()
    sequences = [np.frombuffer(row.ids, ID_TYPE) for row in rows]
    expected = [
        token_id
        for text in TEXTS.values()
        for token_id in [*reference_token_ids(TOKENIZER_FILENAME, text), 7]
    ]
    assert max(map(len, sequences)) == 64
    assert sorted(np.concatenate(sequences)) == sorted(expected)


def test_pipeline_writes_sequences_for_retained_documents(spark, corpus, tmp_path):
    corpus_pipeline.main(["--tables", corpus, "--output", f"{tmp_path}/output"], spark)
    (sequence,) = spark.read.parquet(f"{tmp_path}/output").collect()
    assert sorted(segment.doc_id for segment in sequence.segments) == [1, 3, 4]


@pytest.mark.parametrize(
    ("main", "words"), [(cli.main, ["secrets"]), (corpus_pipeline.main, [])]
)
def test_rejects_existing_output_directory(spark, corpus, main, words):
    with pytest.raises(SystemExit, match="2"):
        main([*words, "--tables", corpus, "--output", corpus], spark)
