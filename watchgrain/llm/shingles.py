"""Represent each text as a set of 64-bit word shingle hashes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from xxhash import xxh3_64_intdigest

from watchgrain.llm.arrays import (
    list_array,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)
from watchgrain.llm.words import split_words

_HASH_MULTIPLIER = 0xD1342543DE82EF95


def shingle_set(
    text: Column | str, words_per_shingle: int, sample_fraction: float = 1.0
) -> Column:
    """Return ``struct<size, shingles>``: the distinct shingle count and the sampled hashes.

    Only hashes in the lowest ``sample_fraction`` of the hash range are included. ASCII letters are
    lowercased. A text with fewer than ``words_per_shingle`` words produces a single shingle. A text
    that is null or has no words produces an empty set.
    """
    max_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))

    def build_shingle_sets(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in chunks:
            hashes, offsets = _deduplicate_hashes(
                *_hash_shingles(texts, words_per_shingle)
            )
            is_sampled = hashes <= max_hash
            shingles = list_array(
                hashes[is_sampled].view(np.int64),
                lengths_to_offsets(is_sampled)[offsets],
            )
            yield pa.StructArray.from_arrays(
                [np.diff(offsets), shingles], ["size", "shingles"]
            )

    return map_texts(
        text, "struct<size bigint, shingles array<bigint>>", build_shingle_sets
    )


def _hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    word_bytes = words.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64)[words.ids]

    # Zero-pad each text so that a short text still fills one complete shingle.
    padded = np.insert(word_hashes, np.repeat(words.offsets[1:], shingle_size - 1), 0)
    rolling_hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for shift in range(shingle_size):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]

    n_words = np.diff(words.offsets)
    counts = np.maximum(n_words - shingle_size + 1, np.minimum(n_words, 1))
    starts = words.offsets[:-1] + (shingle_size - 1) * np.arange(len(texts))
    return splitmix64(
        rolling_hashes[concat_ranges(starts, counts)]
    ), lengths_to_offsets(counts)


def _deduplicate_hashes(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]
