"""Word tokenization and character n-grams for batches of texts.

Most words in a batch are duplicates, so expensive work is done once per distinct word.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from watchgrain.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    string_array,
    to_utf8_buffers,
)

# Regular expression for the whitespace that separates words.
WORD_BREAK = r"[\x20\x09-\x0D]+"

_GOLDEN_RATIO = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch, in order. ``offsets`` delimits each text's words."""

    distinct: pa.Array
    ids: np.ndarray
    offsets: np.ndarray
    byte_starts: np.ndarray
    byte_ends: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts on :data:`WORD_BREAK`. Byte positions are relative to the start of the first text."""
    data, text_offsets = to_utf8_buffers(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    encoded = string_array(
        data[in_word], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    offsets = np.searchsorted(starts, text_offsets)
    return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets, starts, ends)


def code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the words' Unicode code points as a flat array, with per-word offsets."""
    utf32_bytes = to_utf8_buffers(words)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), lengths_to_offsets(
        pc.utf8_length(words).to_numpy()
    )


def character_ngrams(
    characters: np.ndarray, offsets: np.ndarray, sizes: range, bucket_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash bucket of every n-gram. Words are space-padded on both ends."""
    word_boundaries = np.concatenate([offsets[:-1], offsets[1:]])
    padded = np.insert(characters.astype(np.uint64), word_boundaries, ord(" "))
    word_ids = offsets_to_parent_indices(offsets + 2 * np.arange(len(offsets))).astype(
        np.int32
    )

    ngram_word_ids, buckets = [], []
    hashes = np.zeros(len(padded) + 1, np.uint64)
    for size in range(1, sizes.stop):
        hashes = (hashes[:-1] ^ padded[size - 1 :]) * _GOLDEN_RATIO
        if size in sizes:
            within_word = word_ids[: len(hashes)] == word_ids[size - 1 :]
            ngram_word_ids.append(word_ids[size - 1 :][within_word])
            buckets.append((hashes[within_word] >> (64 - bucket_bits)).astype(np.int32))
    return np.concatenate(ngram_word_ids), np.concatenate(buckets)
