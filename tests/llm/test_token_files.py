import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, models

from tests.llm.corpus import (
    documents,
    reference_token_ids,
    make_edge_case_rows,
    generate_text,
    read_fixture_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, tables_folder
from watchgrain.llm import queries, tokens
from watchgrain.llm.token_files import read_token_files, write_token_files
from watchgrain.llm.tokens import TextEncoder, get_tokenizer_path

BYTE_BPE_FILENAME = "byte_bpe_50k.json"
ENCODERS = {
    name: TextEncoder.of_definition(Path(get_tokenizer_path(name)).read_text("utf-8"))
    for name in (BYTE_BPE_FILENAME, "word_bpe_49k.json")
}
FRAGMENTS = [
    *"ae's 1.,!\n\n\t  Σé\u0301\u00a0\u2003\x1c\x85日😀",
    "<|endoftext|>",
    "'ll",
]


def encode_to_lists(
    encoder: TextEncoder, texts: list[str], end_id: int | None = None
) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts), end_id)
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", ENCODERS)
@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), min_size=1)
)
def test_per_word_encoding_matches_reference_tokenizer(name, texts):
    assert encode_to_lists(ENCODERS[name], texts, 2) == [
        [*reference_token_ids(name, text), 2] for text in texts
    ]


def test_encoding_is_correct_after_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokens, "_CACHED_IDS", 50)
    for seed in (1, 2, 1):
        assert encode_to_lists(
            ENCODERS[BYTE_BPE_FILENAME], [generate_text(40, seed)]
        ) == [reference_token_ids(BYTE_BPE_FILENAME, generate_text(40, seed))]


def test_encodes_full_text_when_tokenizer_merges_across_spaces():
    vocabulary = {"a": 0, " ": 1, "a ": 2, "a a": 3}
    tokenizer = Tokenizer(models.BPE(vocabulary, [("a", " "), ("a ", "a")]))
    assert encode_to_lists(TextEncoder.of_definition(tokenizer.to_str()), ["a a"]) == [
        [3]
    ]


def test_edge_case_rows_round_trip_sorted_with_contiguous_offsets(
    spark, like_a_cluster, tmp_path
):
    rows = make_edge_case_rows() + [(5, "a row that is repeated often")] * 60
    docs_df = with_conflicting_columns(documents(spark, rows))
    write_token_files(
        docs_df, str(tmp_path), get_tokenizer_path(BYTE_BPE_FILENAME), end_id=2
    )
    tokens_df = read_token_files(spark, str(tmp_path))
    assert_rows_equal(
        tokens_df.select("doc_id", "ids"),
        [
            (doc_id, [*reference_token_ids(BYTE_BPE_FILENAME, text), 2])
            for doc_id, text in rows
        ],
    )

    sorted_rows = tokens_df.orderBy("start").collect()
    assert [row.doc_id for row in sorted_rows] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in sorted_rows] == [
        0,
        *accumulate(len(row.ids) for row in sorted_rows),
    ][:-1]
    ids_per_file = [
        orc.read_table(file)["ids"] for file in sorted(tmp_path.glob("tokens/*.orc"))
    ]
    assert [ids for ids_column in ids_per_file for ids in ids_column.to_pylist()] == [
        row.ids for row in sorted_rows
    ]
    assert max(map(len, ids_per_file)) < 30


def test_orc_stripes_support_parallel_reads_and_predicate_pushdown(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.files.maxPartitionBytes": "128k",
        }
    )
    docs_df = documents(spark, [(2 * n, generate_text(60, n)) for n in range(4000)])
    write_token_files(
        docs_df, str(tmp_path), get_tokenizer_path(BYTE_BPE_FILENAME), 2, 64 << 10, 1000
    )
    (orc_file,) = map(orc.ORCFile, tmp_path.glob("tokens/*.orc"))
    assert orc_file.nstripes > 2 and orc_file.row_index_stride == 1000
    tokens_df = read_token_files(spark, str(tmp_path))
    assert tokens_df.selectExpr("spark_partition_id()").distinct().count() > 2

    def count_rows_scanned_by_lookup(doc_id: int) -> int:
        lookup_df = spark.read.orc(f"{tmp_path}/tokens").filter(f"doc_id = {doc_id}")
        lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_rows_scanned_by_lookup(4000) <= 1000
    # This ID is absent but within a row group's min/max range, so only a Bloom filter can skip the group.
    assert count_rows_scanned_by_lookup(4001) == 0


def test_write_fails_if_output_exists(spark, tmp_path):
    (tmp_path / "tokens").mkdir()
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            documents(spark, []),
            str(tmp_path),
            get_tokenizer_path(BYTE_BPE_FILENAME),
            2,
        )


def test_token_file_index_matches_reference_tokenizer(spark):
    expected, offset = [], 0
    for doc in sorted(read_fixture_rows("documents"), key=lambda doc: doc["doc_id"]):
        ids = np.array([*reference_token_ids(BYTE_BPE_FILENAME, doc["text"]), 2], "<u4")
        expected.append((doc["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert_rows_equal(
        queries.token_file_index(spark, tables_folder("sf0.01")), expected
    )
