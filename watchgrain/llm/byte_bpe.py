"""Byte-level BPE as a monoid: encodings of adjacent spans are combined by binary tree reduction.

A token sequence is the encoding of its bytes if and only if each adjacent pair in it is the
encoding of that pair's bytes (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
Two encodings can therefore be joined by re-encoding a window around their boundary. The window
grows until its outermost tokens are unchanged. At that point every adjacent pair in the result
comes from a valid encoding, which proves that no token outside the window can change.

The short pieces in a chunk are reduced as one batch (:mod:`bpe_forest`). Long pieces are reduced
individually, since their windows may grow wide enough to need a heap. Both paths give the same ids.
"""

import base64
import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import chain, pairwise, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from watchgrain.llm.arrays import map_texts, lengths_to_offsets, to_utf8_buffers
from watchgrain.llm.bpe_forest import LEAF_BYTES, NO_TOKEN, MergeTable
from watchgrain.llm.tokens import (
    ID_TYPE,
    TextEncoder,
    cache_per_worker,
    pack_ids,
    unpack_ids,
)

# GPT-2's pre-tokenization pattern. Each match is a piece that is encoded separately.
GPT2_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

Tokens = tuple[int, ...]

_MAX_VECTORISED_BYTES = 64
_LEAF_IDS = 2048
_MAX_CACHED_LENGTH = 64
_CACHE_SIZE = 1 << 17


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE vocabulary. A token's rank is both its id and its merge priority."""

    ranks: dict[bytes, int]
    pattern: str = GPT2_PATTERN

    @classmethod
    def read(cls, path: str, pattern: str = GPT2_PATTERN) -> "ByteBpe":
        """Load a ``.tiktoken`` file. Ranks are serialised with the tasks, so executors need no file."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, text: Column | str = "text") -> Column:
        """Encode the full text as packed binary ids, with no special tokens. Null is treated as empty."""
        get_encoder = self._encoder()

        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (pack_ids(*get_encoder().encode(texts)) for texts in batches)

        return map_texts(text, "binary", encode_batches)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Null decodes to empty bytes; an unknown id raises an error."""

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(TreeCodec(self).decode_all, batches)

        return F.arrow_udf(decode_batches, "binary")(ids)

    def round_trip(self, text: Column | str = "text") -> Column:
        """Encode and decode in one Python worker instead of two, returning ``struct<ids, decoded>``."""
        get_encoder = self._encoder()

        def round_trip_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = TreeCodec(self)
            for texts in batches:
                ids = pack_ids(*get_encoder().encode(texts))
                yield pa.StructArray.from_arrays(
                    [ids, codec.decode_all(ids)], ["ids", "decoded"]
                )

        return map_texts(text, "struct<ids binary, decoded binary>", round_trip_batches)

    def _encoder(self) -> Callable[[], TextEncoder]:
        by_word = self.pattern == GPT2_PATTERN
        return cache_per_worker(
            lambda: TextEncoder(TreeCodec(self).encode_all, by_word)
        )


class TreeCodec:
    """Encodes and decodes by tree reduction, within one task."""

    def __init__(self, vocabulary: ByteBpe):
        self._ranks = vocabulary.ranks
        self._pieces = regex.compile(vocabulary.pattern).findall
        tokens_by_rank = {rank: token for token, rank in self._ranks.items()}
        self._bytes_of = tokens_by_rank.__getitem__
        self._table = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.large_binary()
        )
        self._merge_remembered = lru_cache(_CACHE_SIZE)(self._merge)

    @cached_property
    def _forest(self) -> MergeTable:
        return MergeTable(self._ranks)

    def encode_all(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        matches = list(map(self._pieces, texts))
        pieces = list(map(str.encode, chain.from_iterable(matches)))
        data = np.frombuffer(b"".join(pieces), np.uint8)
        bounds = _offsets(pieces)
        starts, ends = bounds[:-1], bounds[1:]
        ranks = np.fromiter(map(self._ranks.get, pieces, repeat(NO_TOKEN)), np.int32)
        is_token = ranks != NO_TOKEN
        is_long = ends - starts > _MAX_VECTORISED_BYTES

        token_buffer = np.full(len(data), NO_TOKEN, np.int32)
        token_buffer[starts[is_token]] = ranks[is_token]
        is_short = ~is_token & ~is_long & (starts < ends)
        self._forest.reduce(data, token_buffer, starts[is_short], ends[is_short])
        for piece_index in np.flatnonzero(~is_token & is_long):
            ids = self.reduce(pieces[piece_index])
            token_buffer[starts[piece_index] : starts[piece_index] + len(ids)] = ids

        has_id = token_buffer != NO_TOKEN
        return token_buffer[has_id].astype(ID_TYPE), np.diff(
            lengths_to_offsets(has_id)[bounds[_offsets(matches)]]
        )

    def encode(self, text: str) -> Tokens:
        """Encode each pattern match separately. A match found in the vocabulary becomes one token."""
        return tuple(self.encode_all([text])[0].tolist())

    def reduce(self, data: bytes) -> Tokens:
        """Encode ``data`` by recursively encoding each half and joining the results."""
        if len(data) <= LEAF_BYTES:
            return self._merge_remembered(data)
        middle = len(data) // 2
        return self.join(self.reduce(data[:middle]), self.reduce(data[middle:]))

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine two encodings into the encoding of their concatenated bytes.

        The operation is associative, with ``()`` as its identity.
        """
        left_width = right_width = 1
        while True:
            window = left[-left_width:] + right[:right_width]
            data = b"".join(map(self._bytes_of, window))
            merge = (
                self._merge
                if len(data) > _MAX_CACHED_LENGTH
                else self._merge_remembered
            )
            merged = merge(data)
            left_changed = left_width < len(left) and merged[0] != window[0]
            right_changed = right_width < len(right) and merged[-1] != window[-1]
            if not (left_changed or right_changed):
                return left[:-left_width] + merged + right[right_width:]
            if left_changed:
                left_width *= 2
            if right_changed:
                right_width *= 2

    def decode_all(self, packed_ids: pa.Array) -> pa.Array:
        ids, offsets = unpack_ids(packed_ids)
        return pa.array(
            [self.decode(ids[start:end]) for start, end in pairwise(offsets)],
            pa.binary(),
        )

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids to bytes, recursively splitting long inputs in half."""
        if len(ids) > _LEAF_IDS:
            middle = len(ids) // 2
            return self.decode(ids[:middle]) + self.decode(ids[middle:])
        tokens = self._table.take(ids)
        if tokens.null_count:
            raise IndexError("an id is not in the vocabulary")
        return to_utf8_buffers(tokens)[0].tobytes()

    def _merge(self, data: bytes) -> Tokens:
        """Run standard BPE on a leaf or window, merging the lowest-rank pair first (leftmost on ties)."""
        ranks, size = self._ranks, len(data)
        # Tokens form a linked list over byte offsets. An end of 0 marks an offset inside a token.
        token_ends = [*range(1, size + 1), 0]
        prev_starts = list(range(-1, size))
        heap = [
            (rank, start, start + 1, start + 2)
            for start in range(size - 1)
            if (rank := ranks.get(data[start : start + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if token_ends[start] != middle or token_ends[middle] != end:
                continue
            token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
            if (
                start
                and (rank := ranks.get(data[prev_starts[start] : end])) is not None
            ):
                heapq.heappush(heap, (rank, prev_starts[start], start, end))
            if (
                end < size
                and (rank := ranks.get(data[start : token_ends[end]])) is not None
            ):
                heapq.heappush(heap, (rank, start, end, token_ends[end]))
        return tuple(
            [ranks[data[start:end]] for start, end in enumerate(token_ends) if end]
        )


def _offsets(parts: list) -> np.ndarray:
    return lengths_to_offsets(np.fromiter(map(len, parts), np.int64))
