"""Batch tokenization that encodes each distinct word only once.

Operators exchange a text's token ids as one binary value of little-endian unsigned 32-bit integers.
Spark can transfer and hash it as a single block, and a trainer reads it with ``numpy.frombuffer``.
"""

import os
import re
import string
from array import array
from collections.abc import Callable, Iterable
from functools import partial
from itertools import count, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from watchgrain.llm.arrays import string_array, take_lists, to_utf8_buffers

ID_TYPE = np.dtype("<u4")

# Maps a list of words to their concatenated token ids and the token count per word.
WordEncoder = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]

# Cache limits, about 50 MB in total per Python worker.
_CACHED_WORDS = 320_000
_CACHED_IDS = 2_000_000

_PLAIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD = re.compile(f" ?[{_PLAIN_LETTERS}]+")


def _build_suffix_lookup(characters: Iterable[str]) -> np.ndarray:
    """Build a lookup table of the two-byte UTF-8 suffixes that may end in one of ``characters``."""
    table = np.zeros((256, 256), bool)
    for *leading_bytes, last_byte in map(str.encode, characters):
        table[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return table


# Limited to letters of up to two UTF-8 bytes, for which the lookup is exact.
_LETTER = _build_suffix_lookup(filter(str.isalpha, map(chr, range(0x800))))
_WHITE_SPACE = _build_suffix_lookup(filter(str.isspace, map(chr, range(0x3001))))
_BREAK = _build_suffix_lookup(" \n")
_PUNCTUATION = _build_suffix_lookup(string.punctuation)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Batch text encoder with a bounded cache of token ids per word.

    Texts are split only where GPT-2 and CLIP-style pre-tokenizers always split, regardless of
    context, so the token ids are unaffected. If ``by_word`` is False, texts are encoded unsplit.
    """

    def __init__(self, encode_words: WordEncoder, by_word: bool = True):
        self._encode_words = encode_words
        self._by_word = by_word
        self._forget()

    @classmethod
    def of_definition(cls, tokenizer_json: str) -> "TextEncoder":
        """Create an encoder from ``tokenizers`` JSON. Special-token strings are treated as text."""
        tokenizer = _HuggingFaceTokenizer(tokenizer_json)
        return cls(tokenizer.encode_words, tokenizer.may_be_cut_into_words())

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and offsets, appending ``end_id`` to each text if given."""
        data, text_offsets = to_utf8_buffers(texts)
        boundaries = (
            _find_word_boundaries(data, text_offsets)
            if self._by_word
            else np.unique(text_offsets)
        )
        words = string_array(data, boundaries).dictionary_encode()
        cache_indices = self._entries(words.dictionary.to_numpy(zero_copy_only=False))
        distinct_word_tokens = take_lists(self._ids, self._offsets, cache_indices)
        ids, word_offsets = take_lists(*distinct_word_tokens, words.indices.to_numpy())
        offsets = word_offsets[np.searchsorted(boundaries, text_offsets)]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _entries(self, words: np.ndarray) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        if len(self._entry_of) > _CACHED_WORDS or len(self._ids) > _CACHED_IDS:
            self._forget()
        indices = np.fromiter(
            map(self._entry_of.get, words, repeat(-1)), np.int64, len(words)
        )
        if new_words := words[indices < 0].tolist():
            ids, lengths = self._encode_words(new_words)
            indices[indices < 0] = len(self._entry_of) + np.arange(len(new_words))
            self._entry_of.update(zip(new_words, count(len(self._entry_of))))
            self._offsets = np.concatenate(
                [self._offsets, len(self._ids) + np.cumsum(lengths)]
            )
            self._ids = np.concatenate([self._ids, ids])
        return indices

    def _forget(self) -> None:
        self._entry_of: dict[str, int] = {}
        self._ids, self._offsets = np.empty(0, ID_TYPE), np.zeros(1, np.int64)


def cache_per_worker[T](build: Callable[[], T]) -> Callable[[], T]:
    """Return a getter that calls ``build`` once per Python worker and caches it across tasks.

    The result is cached in a broadcast value, which a worker retains as long as its tasks use it.
    """
    cache = SparkSession.active().sparkContext.broadcast(
        {"build": cloudpickle.dumps(build)}
    )

    def get_or_build() -> T:
        if "built" not in cache.value:
            cache.value["built"] = cloudpickle.loads(cache.value["build"])()
        return cache.value["built"]

    return get_or_build


def make_encoder_factory(path: str) -> Callable[[], TextEncoder]:
    """Return a per-worker encoder factory. Only the driver needs the ``tokenizers`` file."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    return cache_per_worker(partial(TextEncoder.of_definition, tokenizer_json))


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each list of token ids into one binary value."""
    byte_offsets = pa.array(offsets * ID_TYPE.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(ids.astype(ID_TYPE, copy=False))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of :func:`pack_ids` into ids and offsets, treating nulls as empty."""
    data, offsets = to_utf8_buffers(packed.fill_null(b""))
    return data.view(ID_TYPE), offsets // ID_TYPE.itemsize


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split texts into words.

    Split before a space or newline that follows non-whitespace, and before punctuation that
    follows a letter. Also split after such a newline if the next character is a letter.
    """
    positions = np.flatnonzero(data[2:-1] < ord("A")) + 2
    prev = (data[positions - 2], data[positions - 1])
    curr = (0, data[positions])
    positions = positions[
        _BREAK[curr] & ~_WHITE_SPACE[prev] | _PUNCTUATION[curr] & _LETTER[prev]
    ]
    line_starts = positions[data[positions] == ord("\n")] + 1
    is_split = np.zeros(len(data) + 1, bool)
    is_split[text_offsets] = is_split[positions] = is_split[
        line_starts[_LETTER[0, data[line_starts]]]
    ] = True
    return np.flatnonzero(is_split)


class _HuggingFaceTokenizer:
    """A ``tokenizers`` wrapper that enables fast paths after validating them on probe strings."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._is_regular = bool(tokenizer.pre_tokenizer) and all(
            token.special for token in added_tokens
        )
        self._spelling = self._spelling_of_plain_words() if self._is_regular else None

    def may_be_cut_into_words(self) -> bool:
        probe = "\nIt's 12 345  of, (the \n\tÉnd\nof it.\nNo!\n\nSo.com "
        data, text_offsets = to_utf8_buffers(pa.array([probe]))
        words = string_array(
            data, _find_word_boundaries(data, text_offsets)
        ).to_pylist()
        return self._is_regular and self._pieces(probe) == sum(
            map(self._pieces, words), []
        )

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and the token count per word.

        A word matching ``_PLAIN_WORD`` is a single pre-token, so it can be passed directly to the
        model at a third of the cost.
        """
        tokenize = self._tokenizer.model.tokenize
        char_map = self._spelling
        ids, offsets = array("I"), [0]
        for word in words:
            if char_map and _PLAIN_WORD.fullmatch(word):
                ids.extend([token.id for token in tokenize(word.translate(char_map))])
            else:
                ids.extend(self._tokenizer.encode(word, add_special_tokens=False).ids)
            offsets.append(len(ids))
        return np.array(ids, ID_TYPE), np.diff(offsets)

    def _spelling_of_plain_words(self) -> dict[int, str] | None:
        """Build a translation table equivalent to normalizing and pre-tokenizing a plain word.

        Return None if the table does not reproduce that output on the probe strings.
        """
        char_map = {
            ord(letter): "".join(self._pieces(letter)) for letter in _PLAIN_LETTERS
        }
        char_map[ord(" ")] = "".join(self._pieces(" a"))[:-1]
        probes = (f" {_PLAIN_LETTERS}", _PLAIN_LETTERS[::-1])
        return (
            char_map
            if all(self._pieces(p) == [p.translate(char_map)] for p in probes)
            else None
        )

    def _pieces(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = normalizer.normalize_str(text) if normalizer else text
        return [piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)]
