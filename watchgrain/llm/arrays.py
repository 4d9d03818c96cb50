"""NumPy and Arrow helpers for vectorized text processing within a task.

A list of lists is stored as flat ``values`` and ``offsets`` arrays: list ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Bounds per-task memory, since intermediate arrays are tens of times larger than the input text.
CHUNK_BYTES = 2 << 20


def sanitise_text(text: Column | str) -> Column:
    """Sanitise text for all operators: null becomes empty, and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_texts(
    text: Column | str,
    result_type: str,
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to a task's texts in chunks; it yields one array per chunk."""

    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_iter = _iter_with_memory_release(batches)
        return func(
            texts[rows]
            for texts in batch_iter
            for rows in chunk_slices(texts, chunk_bytes)
        )

    return F.arrow_udf(map_chunks, result_type)(sanitise_text(text))


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return row slices with about ``chunk_bytes`` of text each. A single text is never split."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    chunk_starts = np.flatnonzero(np.diff(byte_offsets // chunk_bytes, prepend=-1))
    return [slice(*bounds) for bounds in pairwise([*chunk_starts.tolist(), len(texts)])]


def split_batches(batches: Iterator[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES):
    """Split record batches into chunks by the byte size of their ``text`` column."""
    batch_iter = _iter_with_memory_release(batches)
    return (
        batch[rows]
        for batch in batch_iter
        for rows in chunk_slices(batch["text"], chunk_bytes)
    )


def _iter_with_memory_release(batches: Iterator) -> Iterator:
    """Yield batches, releasing unused memory to the OS after each one is processed.

    Python workers are reused across tasks and would otherwise stay at their peak memory usage.
    """
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes (zero-copy) and offsets of ``texts``, which must contain no nulls."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. Inverse of :func:`to_utf8_buffers`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return values and offsets, treating null lists as empty. Inverse of :func:`list_array`."""
    lengths = pc.list_value_length(lists).fill_null(0)
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(lengths.to_numpy())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def take_lists(
    values: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lists at ``indices`` as new values and offsets."""
    starts = offsets[indices]
    lengths = offsets[indices + 1] - starts
    return values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)


def splitmix64(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a uint64 bijection in which every bit affects all others."""
    hashes = (hashes ^ (hashes >> 30)) * 0xBF58476D1CE4E5B9
    hashes = (hashes ^ (hashes >> 27)) * 0x94D049BB133111EB
    return hashes ^ (hashes >> 31)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
