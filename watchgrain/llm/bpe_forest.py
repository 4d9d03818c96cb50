"""Vectorised, level-by-level version of the :mod:`byte_bpe` tree reduction for many short pieces.

The pieces share one byte array. Their encodings are written to a parallel array, ``token_buffer``,
which holds each token's id at the offset of its first byte and :data:`NO_TOKEN` everywhere else.
A window can therefore be re-encoded in place without shifting other tokens.
"""

import numpy as np
import pandas as pd

NO_TOKEN = np.iinfo(np.int32).max
LEAF_BYTES = 8


class MergeTable:
    """A lookup table of BPE merges that maps each pair of token ids to the merged token's id."""

    def __init__(self, ranks: dict[bytes, int]):
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(np.fromiter(merges, np.int64))
        # A missing pair gets index -1, which selects the trailing NO_TOKEN.
        self._merged = np.array([*merges.values(), NO_TOKEN], np.int32)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._byte_pairs = self._ranks_of(self._byte_ids[:, None], self._byte_ids)

    def reduce(
        self,
        data: np.ndarray,
        token_buffer: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> None:
        """Encode the pieces into ``token_buffer``. They must be non-empty and must not overlap."""
        is_leaf = ends - starts <= LEAF_BYTES
        self._merge(data, token_buffer, starts[is_leaf], ends[is_leaf])
        starts, ends = starts[~is_leaf], ends[~is_leaf]
        if len(starts):
            midpoints = (starts + ends) // 2
            self.reduce(
                data,
                token_buffer,
                np.append(starts, midpoints),
                np.append(midpoints, ends),
            )
            self._join(data, token_buffer, np.stack([starts, midpoints, ends]))

    def _join(
        self, data: np.ndarray, token_buffer: np.ndarray, bounds: np.ndarray
    ) -> None:
        """Join encoded halves, doubling the window on each side whose outermost token changed."""
        offsets = np.flatnonzero(token_buffer != NO_TOKEN)
        ids = token_buffer[offsets]
        offsets = np.append(offsets, len(token_buffer))
        first, boundary, last = np.searchsorted(offsets, bounds)
        windows = np.stack(
            [first, boundary - 1, boundary, boundary + 1, last, bounds[2]]
        )
        while windows.size:
            first, low, boundary, high, last, end = windows
            self._merge(
                data, token_buffer, offsets[low], np.minimum(offsets[high], end)
            )
            left_changed = (low > first) & (token_buffer[offsets[low]] != ids[low])
            right_changed = (high < last) & (
                token_buffer[offsets[high - 1]] != ids[high - 1]
            )
            low = np.maximum(low - (boundary - low) * left_changed, first)
            high = np.minimum(high + (high - boundary) * right_changed, last)
            windows = np.stack([first, low, boundary, high, last, end])[
                :, left_changed | right_changed
            ]

    def _merge(
        self,
        data: np.ndarray,
        token_buffer: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> None:
        """Run standard BPE on leaves or windows, with one row per span that has ``width`` tokens left.

        Each step applies the best merge in every row, then batches those rows with the spans that
        start at the next smaller width.
        """
        sizes = ends - starts
        max_width = sizes.max(initial=1)
        offsets = np.empty((0, max_width), np.int64)
        ranks = np.empty((0, max_width - 1), np.int32)
        for width in range(max_width, 0, -1):
            new_offsets = starts[sizes == width, None] + np.arange(width)
            span_bytes = data[new_offsets]
            token_buffer[new_offsets] = self._byte_ids[span_bytes]
            offsets = np.concatenate([offsets, new_offsets])
            ranks = np.concatenate(
                [ranks, self._byte_pairs[span_bytes[:, :-1], span_bytes[:, 1:]]]
            )
            if width > 1:
                offsets, ranks = self._merge_best(token_buffer, offsets, ranks)

    def _merge_best(
        self, token_buffer: np.ndarray, offsets: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each row's lowest-rank pair (leftmost on ties) and drop rows with nothing to merge."""
        n_pairs = ranks.shape[1]
        best = ranks.argmin(axis=1)
        rows = np.flatnonzero(ranks[np.arange(len(best)), best] != NO_TOKEN)
        best = best[rows]
        token_buffer[offsets[rows, best]], token_buffer[offsets[rows, best + 1]] = (
            ranks[rows, best],
            NO_TOKEN,
        )

        keep_mask = np.arange(n_pairs + 1) != best[:, None] + 1
        offsets = offsets[rows][keep_mask].reshape(len(rows), n_pairs)
        ranks = ranks[rows][keep_mask[:, 1:]].reshape(len(rows), n_pairs - 1)
        for neighbour in (best - 1, best):
            if len(row := np.flatnonzero((neighbour >= 0) & (neighbour < n_pairs - 1))):
                pair = neighbour[row]
                left = token_buffer[offsets[row, pair]]
                right = token_buffer[offsets[row, pair + 1]]
                ranks[row, pair] = self._ranks_of(left, right)
        return offsets, ranks

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) << 32 | right
        return self._merged[self._pairs.get_indexer(pair_keys.ravel())].reshape(
            pair_keys.shape
        )
