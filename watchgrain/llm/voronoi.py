"""Voronoi partitioning and similarity joins under Jaccard distance, for the sets within one task.

Two sets match if their distance, one minus their Jaccard similarity, is at most a radius. Pivots
partition a region into Voronoi cells, and each set's home cell is that of its nearest pivot. A set
that may match across a boundary is also replicated to the lower-numbered of the two cells: by the
triangle inequality, its distance to that pivot exceeds the distance to its own by at most two radii
(Jacox and Samet, "Metric Space Similarity Joins", 2008).

Replicas have the bit for that level set in ``replica_masks``, and sets whose masks overlap are not
compared. Every pair is therefore compared in exactly one cell, regardless of recursion depth.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from watchgrain.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    take_lists,
)

PIVOT_SAMPLE_SIZE = 128
# A cell with more than this fraction of its region is not worth splitting again.
MAX_CELL_FRACTION = 0.9
MAX_LEVEL = 56

# The last cell has a virtual pivot at this distance from every set. Distances are at most 1, so the
# triangle inequality still holds. It collects the outliers far from every pivot, which would
# otherwise be replicated to every cell.
_OUTER_DISTANCE = 0.5
_EPSILON = 1e-9
_MIN_SPLIT_SIZE = 4
_BATCH_ROWS = 256
_COMMON_SHARE = 1 / 16


@dataclass(frozen=True)
class Sets:
    """Non-empty sets of integers, stored as a flat array of values with offsets."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, sets: list[np.ndarray]) -> "Sets":
        return cls(
            np.concatenate(sets), lengths_to_offsets([len(values) for values in sets])
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def take(self, rows: np.ndarray) -> "Sets":
        return Sets(*take_lists(self.values, self.offsets, rows))


class CellAssignment(NamedTuple):
    """One entry per (set, cell). ``visiting`` flags replicas; a cell's ``central`` sets all match each other."""

    row: np.ndarray
    cell: np.ndarray
    visiting: np.ndarray
    central: np.ndarray


def choose_pivots(sample: Sets, radius: float) -> Sets:
    """Choose pivots for the region that ``sample`` was drawn from.

    Each cluster in the sample yields a candidate made of the shingles in at least half of its sets,
    which is more central than any member. A candidate is kept if it reduces the pairs to compare.
    """
    is_near = _jaccard_distances(sample, sample) <= min(2 * radius, _OUTER_DISTANCE)
    unassigned = np.ones(len(sample), bool)
    centroids = []
    while unassigned.any():
        cluster = (
            is_near[np.argmax((is_near & unassigned).sum(axis=1) * unassigned)]
            & unassigned
        )
        values, counts = np.unique(
            sample.take(np.flatnonzero(cluster)).values, return_counts=True
        )
        centroids.append(values[2 * counts >= cluster.sum()])
        unassigned &= ~cluster

    candidates = Sets.of(centroids)
    distances = _jaccard_distances(sample, candidates)
    selected, min_pairs = [], np.inf
    for candidate in range(len(candidates)):
        num_pairs = (
            np.bincount(
                _assign_by_distance(distances[:, [*selected, candidate]], radius).cell
            )
            ** 2
        ).sum()
        if num_pairs < min_pairs:
            selected = [*selected, candidate]
            min_pairs = num_pairs
    return candidates.take(np.array(selected))


def assign_cells(sets: Sets, pivots: Sets, radius: float) -> CellAssignment:
    """Assign each set to its home cell and to the lower-numbered cells where it may have a match."""
    return _assign_by_distance(_jaccard_distances(sets, pivots), radius)


def join_region(
    sets: Sets,
    copy_counts: np.ndarray,
    replica_masks: np.ndarray,
    level: int,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's component root (lowest index) and the sum of its matches' ``copy_counts``.

    The sets should be in random order, since pivots come from the first rows. Pairs are not stored.
    """
    roots = np.arange(len(sets))
    match_counts = np.zeros(len(sets), np.int64)
    for rows, cell_masks in _iter_leaf_cells(
        sets, roots.copy(), replica_masks, level, float(1 - threshold)
    ):
        for start in range(0, len(rows) - 1, _BATCH_ROWS):
            batch = slice(start, start + _BATCH_ROWS)
            following = slice(start + 1, None)
            should_compare = np.triu(
                cell_masks[batch, None] & cell_masks[following] == 0
            )
            candidates = np.flatnonzero(should_compare.any(axis=0))
            intersection, union = _intersection_union_sizes(
                sets.take(rows[batch]), sets.take(rows[following][candidates])
            )
            is_similar = (
                intersection * threshold.denominator >= union * threshold.numerator
            )
            a, b = np.nonzero(is_similar & should_compare[:, candidates])
            a = rows[batch][a]
            b = rows[following][candidates[b]]
            np.add.at(match_counts, a, copy_counts[b])
            np.add.at(match_counts, b, copy_counts[a])
            roots = _merge_components(roots, a, b)
    return roots, match_counts


def _iter_leaf_cells(
    sets: Sets, rows: np.ndarray, replica_masks: np.ndarray, level: int, radius: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Partition recursively, yielding the rows and replica masks of cells that cannot be split further."""
    if len(rows) < _MIN_SPLIT_SIZE or level == MAX_LEVEL:
        yield rows, replica_masks
        return
    assignment = assign_cells(
        sets.take(rows),
        choose_pivots(sets.take(rows[:PIVOT_SAMPLE_SIZE]), radius),
        radius,
    )
    child_masks = replica_masks[assignment.row] | assignment.visiting << level
    for cell in np.unique(assignment.cell):
        in_cell = assignment.cell == cell
        is_leaf = in_cell.sum() > MAX_CELL_FRACTION * len(rows)
        next_level = MAX_LEVEL if is_leaf else level + 1
        yield from _iter_leaf_cells(
            sets,
            rows[assignment.row[in_cell]],
            child_masks[in_cell],
            next_level,
            radius,
        )


def _assign_by_distance(pivot_distances: np.ndarray, radius: float) -> CellAssignment:
    distances = np.column_stack(
        [pivot_distances, np.full(len(pivot_distances), _OUTER_DISTANCE)]
    )
    home_cell = distances.argmin(axis=1)
    home_distance = distances.min(axis=1)
    # A set is never further from its home pivot than from the virtual one, which caps the bound.
    max_distance = (
        np.minimum(home_distance + radius, _OUTER_DISTANCE) + radius + _EPSILON
    )
    is_eligible = np.arange(distances.shape[1]) <= home_cell[:, None]
    row, cell = np.nonzero(is_eligible & (distances <= max_distance[:, None]))
    is_replica = cell != home_cell[row]
    return CellAssignment(
        row,
        cell,
        is_replica,
        ~is_replica & (home_distance[row] <= radius / 2 - _EPSILON),
    )


def _jaccard_distances(left: Sets, right: Sets) -> np.ndarray:
    intersection, union = _intersection_union_sizes(left, right)
    return 1 - intersection / union


def _intersection_union_sizes(left: Sets, right: Sets) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection and union sizes for every pair of a left set and a right set.

    Values common in the right sets are counted by a matrix product, the rest by an inverted index.
    """
    order = np.argsort(right.values)
    sorted_values = right.values[order]
    right_rows = offsets_to_parent_indices(right.offsets)[order]
    starts = np.searchsorted(sorted_values, left.values)
    counts = np.searchsorted(sorted_values, left.values, side="right") - starts

    is_common = counts > _COMMON_SHARE * len(right)
    common_starts, first_indices, column = np.unique(
        starts[is_common], return_index=True, return_inverse=True
    )
    common_counts = counts[is_common][first_indices]
    exact_dtype = np.float32 if len(common_starts) < 2**24 else np.float64
    a, b = (
        np.zeros((len(side), len(common_starts)), exact_dtype) for side in (left, right)
    )
    a[offsets_to_parent_indices(left.offsets)[is_common], column] = 1
    b[
        right_rows[concat_ranges(common_starts, common_counts)],
        offsets_to_parent_indices(lengths_to_offsets(common_counts)),
    ] = 1
    intersection = (a @ b.T).astype(np.int64)

    counts[is_common] = 0
    for row in np.unique(offsets_to_parent_indices(left.offsets)[counts > 0]):
        span = slice(*left.offsets[row : row + 2])
        intersection[row] += np.bincount(
            right_rows[concat_ranges(starts[span], counts[span])], minlength=len(right)
        )
    return (
        intersection,
        np.diff(left.offsets)[:, None] + np.diff(right.offsets) - intersection,
    )


def _merge_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the components joined by edges ``(a, b)`` and return each node's root (lowest index)."""
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots
