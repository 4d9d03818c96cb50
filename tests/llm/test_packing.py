import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Row

from tests.llm.corpus import (
    documents,
    reference_token_ids,
    make_edge_case_rows,
    read_fixture_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, tables_folder
from watchgrain.llm import queries
from watchgrain.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    find_best_fit_combination,
    plan_minimum_slack,
    pack,
)
from watchgrain.llm.tokens import get_tokenizer_path

WORD_BPE_FILENAME = "word_bpe_49k.json"
LENGTH_COUNTS_STRATEGY = st.dictionaries(
    st.integers(1, 40), st.integers(0, 9), max_size=7
)


def total(combination: Counter) -> int:
    return sum(combination.elements())


def expected_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    pieces = []
    for doc_id, text in rows:
        ids = np.array([*reference_token_ids(WORD_BPE_FILENAME, text), 1], "<u4")
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            pieces.append(
                (doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes())
            )
    return pieces


def check_contiguous_sequences(
    packed_rows: list[Row], capacity: int
) -> dict[int, list[Row]]:
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sum(
            previous.length for previous in sequences[row.sequence_id]
        )
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


@given(LENGTH_COUNTS_STRATEGY, st.integers(0, 90))
def test_best_fit_combination_is_optimal(length_counts, capacity):
    subset_sums = {0}
    for length in Counter(length_counts).elements():
        subset_sums |= {
            subtotal + length
            for subtotal in subset_sums
            if subtotal + length <= capacity
        }
    combination = find_best_fit_combination(length_counts, capacity)
    assert total(combination) == max(subset_sums)
    assert combination <= Counter(length_counts)


@given(LENGTH_COUNTS_STRATEGY)
def test_plan_uses_each_piece_exactly_once(length_counts):
    used_counts = Counter()
    for combination, repeats in plan_minimum_slack(length_counts, 40):
        assert total(combination) <= 40
        used_counts.update(
            {length: count * repeats for length, count in combination.items()}
        )
    assert used_counts == Counter(length_counts)


def test_minimum_slack_packs_tighter_than_first_fit_decreasing():
    plan = list(plan_minimum_slack({5: 1, 4: 1, 3: 3, 2: 1}, 10))
    assert plan == [(Counter([5, 3, 2]), 1), (Counter([4, 3, 3]), 1)]


def test_plan_size_does_not_grow_with_corpus_size():
    length_counts = {length: 10**12 // length for length in range(1, 257)}
    plan = list(plan_minimum_slack(length_counts, 256))
    assert len(plan) < 4 * 256
    total_tokens = sum(length * count for length, count in length_counts.items())
    assert sum(repeats for _, repeats in plan) <= 1.0001 * total_tokens / 256


def test_edge_case_rows_are_split_packed_and_assembled(spark, like_a_cluster):
    rows = (
        make_edge_case_rows()
        + [(50, "a " * 63), (51, "a " * 64)]
        + [(doc_id, "a b c") for doc_id in range(60, 160)]
    )
    docs = with_conflicting_columns(documents(spark, rows))
    pieces_df = tokenize_and_split(
        docs, get_tokenizer_path(WORD_BPE_FILENAME), end_id=1, capacity=64
    )
    packed_df = pack(
        pieces_df.selectExpr("*", "'extra' AS row", "'stale' AS offset"), 64
    )
    assert packed_df.columns == [*pieces_df.columns, "row", "sequence_id", "offset"]
    assert_rows_equal(packed_df.select(pieces_df.columns), expected_pieces(rows, 64))

    sequences = check_contiguous_sequences(packed_df.collect(), 64)
    expected = [
        (sequence_id, b"".join(row.ids for row in segments), len(segments))
        for sequence_id, segments in sequences.items()
    ]
    assert_rows_equal(
        assemble_sequences(packed_df).selectExpr(
            "sequence_id", "ids", "size(segments)"
        ),
        expected,
    )


def test_pack_rejects_oversized_or_null_length_pieces(spark):
    pieces_df = spark.createDataFrame(
        [(1, 0, 65), (2, 0, None)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack(pieces_df, 64)


def test_packed_pieces_query_uses_near_optimal_sequence_count(spark):
    result_df = queries.packed_pieces(spark, tables_folder("sf0.01"))
    pieces = expected_pieces(
        [(doc["doc_id"], doc["text"]) for doc in read_fixture_rows("documents")], 4096
    )
    assert_rows_equal(
        result_df.drop("sequence_id", "offset"),
        [(*p[:4], zlib.crc32(p[4])) for p in pieces],
    )
    min_sequences = math.ceil(sum(piece[3] for piece in pieces) / 4096)
    assert (
        len(check_contiguous_sequences(result_df.collect(), 4096)) <= min_sequences + 1
    )
