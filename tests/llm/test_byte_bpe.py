import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    read_fixture_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, tables_folder
from watchgrain.llm import queries
from watchgrain.llm.byte_bpe import GPT2_PATTERN, ByteBpe, TreeCodec
from watchgrain.llm.tokens import TextEncoder, get_tokenizer_path

BPE = ByteBpe.read(get_tokenizer_path("byte_bpe_50k.tiktoken"))
CODEC = TreeCodec(BPE)
EDGE_CASE_TEXT_STRATEGY = st.text("ae's l1.\n\t é\u00a0\u2003\x1c\x85日😀", max_size=40)
MERGEABLE_BYTES_STRATEGY = st.text("aeth0-=", max_size=50).map(str.encode)


def build_reference_encoding(bpe: ByteBpe) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=GPT2_PATTERN, mergeable_ranks=bpe.ranks, special_tokens={}
    )


expected_ids = build_reference_encoding(BPE).encode_ordinary


def expected_bytes(text: str | None) -> bytes:
    return np.array(expected_ids(text or ""), "<u4").tobytes()


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        EDGE_CASE_TEXT_STRATEGY
        | st.text(st.characters(exclude_categories=["Cs", "Cn"])),
        min_size=1,
    )
)
def test_encoding_matches_tiktoken(texts):
    ids, offsets = TextEncoder(CODEC.encode_all).encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(expected_ids, texts)
    )
    assert CODEC.decode(ids) == "".join(texts).encode()


@given(MERGEABLE_BYTES_STRATEGY, MERGEABLE_BYTES_STRATEGY, MERGEABLE_BYTES_STRATEGY)
def test_join_satisfies_monoid_laws_and_matches_concatenation(first, second, third):
    a, b, c = map(CODEC.reduce, (first, second, third))
    expected = CODEC.reduce(first + second + third)
    assert (
        CODEC.join(CODEC.join(a, b), c) == CODEC.join(a, CODEC.join(b, c)) == expected
    )
    assert CODEC.join((), a) == CODEC.join(a, ()) == a


@pytest.mark.parametrize("unit", ["a", "-", "ab", "0", "\n", "thethe", "é"])
def test_handles_cascading_merges_in_repeated_text(unit):
    for repeats in (63, 64, 65, 1001):
        assert list(CODEC.encode(unit * repeats)) == expected_ids(unit * repeats)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_mixed_length_batch_matches_individual_encoding(name):
    bpe = ByteBpe.read(get_tokenizer_path(name))
    rng = random.Random(0)
    alphabets = ["a", "ab", "aeth", "etaoinshr", "-=", "01", " \n", "éоста", "日本語"]
    texts = [
        "".join(rng.choices(alphabet, k=n))
        for alphabet in alphabets * 4
        for n in range(80)
    ]
    ids, counts = TreeCodec(bpe).encode_all(texts)
    encoded = [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
    assert encoded == list(map(build_reference_encoding(bpe).encode_ordinary, texts))


def test_empty_input_returns_no_token_ids():
    assert [part.tolist() for part in CODEC.encode_all([])] == [[], []]
    assert CODEC.encode("") == ()


def test_multilingual_vocabulary_matches_tiktoken():
    bpe = ByteBpe.read(get_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    text = "Größenordnung достопримечательность 日本語のテキストです"
    assert list(TreeCodec(bpe).encode(text)) == build_reference_encoding(
        bpe
    ).encode_ordinary(text)


def test_decode_rejects_unknown_token_id():
    with pytest.raises(IndexError):
        CODEC.decode(np.array([len(BPE.ranks)]))


def test_edge_case_rows_round_trip(spark):
    encoded_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows())
    ).withColumn("ids", BPE.encode())
    result_df = encoded_df.select(
        "doc_id", "ids", BPE.decode("ids"), BPE.decode(F.lit(None).cast("binary"))
    )
    assert_rows_equal(
        result_df,
        [
            (doc_id, expected_bytes(text), (text or "").encode(), b"")
            for doc_id, text in make_edge_case_rows()
        ],
    )


def test_round_trip_query_matches_tiktoken(spark):
    def expected_count_and_digests(text: str) -> tuple:
        id_bytes = expected_bytes(text)
        return (
            len(id_bytes) // 4,
            sha256(id_bytes).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    expected = [
        (doc["doc_id"], *expected_count_and_digests(doc["text"]))
        for doc in read_fixture_rows("documents")
    ]
    assert_rows_equal(queries.bpe_round_trip(spark, tables_folder("sf0.01")), expected)
