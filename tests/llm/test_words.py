import re
from itertools import pairwise

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from watchgrain.llm.arrays import chunk_slices
from watchgrain.llm.words import character_ngrams, code_points, split_words

TEXTS_STRATEGY = st.lists(st.text("ab é😀\t\n\x0b\x1c\u00a0", max_size=12), max_size=6)


@given(TEXTS_STRATEGY)
def test_splits_words_on_ascii_whitespace(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    decoded_words = words.distinct.take(words.ids).to_pylist()
    actual = [decoded_words[start:end] for start, end in pairwise(words.offsets)]
    assert actual == [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]


@given(TEXTS_STRATEGY, st.integers(1, 20))
def test_chunks_contain_each_text_once_in_order(texts, chunk_bytes):
    array = pa.array(texts, pa.string())
    chunks = [
        array[row_slice].to_pylist() for row_slice in chunk_slices(array, chunk_bytes)
    ]
    assert all(chunks) and sum(chunks, []) == texts


@given(st.lists(st.text("abé😀", max_size=7), max_size=5))
def test_ngrams_hash_consistently_without_collisions(words):
    word_indices, buckets = character_ngrams(
        *code_points(pa.array(words, pa.string())), range(2, 5), 30
    )
    expected = [
        (word_index, f" {word} "[start : start + size])
        for size in range(2, 5)
        for word_index, word in enumerate(words)
        for start in range(len(word) + 3 - size)
    ]
    assert word_indices.tolist() == [word_index for word_index, _ in expected]
    ngrams = [ngram for _, ngram in expected]
    assert len(set(zip(ngrams, buckets))) == len(set(ngrams)) == len(set(buckets))
