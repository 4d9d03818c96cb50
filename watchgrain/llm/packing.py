"""Pack documents into training sequences by minimum bin slack, splitting only oversized documents.

Each sequence starts with the longest remaining piece. A bitset subset-sum over the remaining
lengths finds the combination that best fills the rest of the sequence, and those pieces are removed
(Gupta and Ho, 1999; Fleszar and Hindi, 2002).

Pieces of equal length are interchangeable, so the search needs only a histogram of piece lengths,
and each combination is reused as often as the counts allow. A single plan therefore covers the
whole corpus, and its size depends only on the sequence length. Spark then indexes the pieces within
each length and uses that index to look up each piece's position in the plan.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchgrain.llm.arrays import (
    split_batches,
    lengths_to_offsets,
    offsets_to_parent_indices,
    sanitise_text,
)
from watchgrain.llm.tables import store
from watchgrain.llm.tokens import make_encoder_factory, pack_ids
from watchgrain.operators.common.ranking import with_row_index

_RUN_COLUMNS = [
    "length",
    "first",
    "pieces",
    "per_sequence",
    "first_sequence",
    "first_offset",
]


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text), append ``end_id``, and split every ``capacity`` tokens.

    Returns doc_id, piece, start (within the document), length and ids. Null text is treated as
    empty and yields one piece of length 1. Rows with null or duplicate ids are kept.
    """
    get_encoder = make_encoder_factory(tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            ids, offsets = get_encoder().encode(batch["text"], end_id)
            first_piece_idx = lengths_to_offsets(
                (np.diff(offsets) + capacity - 1) // capacity
            )
            doc_idx = offsets_to_parent_indices(first_piece_idx)
            piece_idx = np.arange(len(doc_idx)) - first_piece_idx[doc_idx]
            bounds = np.append(offsets[doc_idx] + piece_idx * capacity, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": np.diff(bounds),
                    "ids": pack_ids(ids, bounds),
                }
            )

    texts = docs.select(
        F.col("doc_id").cast("bigint"), sanitise_text("text").alias("text")
    )
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return texts.mapInArrow(tokenize_batches, schema)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign a 0-based ``sequence_id`` and ``offset`` to each row of :func:`tokenize_and_split`.

    Only doc_id, piece and length are required; other columns are passed through. Pieces of equal
    length are assigned in (doc_id, piece) order.
    """
    payload_cols = [
        name for name in pieces.columns if name not in ("sequence_id", "offset")
    ]
    keyed = pieces.select(
        F.monotonically_increasing_id().alias("row"),
        F.struct(*payload_cols).alias("of"),
    )
    stored = store(keyed, "pieces")
    lengths = stored.select("row", "of.doc_id", "of.piece", "of.length")
    is_invalid = ~F.coalesce(F.col("length").between(1, capacity), F.lit(False))
    length_counts = dict(
        lengths.groupBy(F.when(~is_invalid, F.col("length"))).count().collect()
    )
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length between 1 and {capacity}"
        )

    runs = np.array(list(_plan_runs(length_counts, capacity)), np.int64).reshape(
        -1, len(_RUN_COLUMNS)
    )
    plan = pieces.sparkSession.createDataFrame(pa.table(list(runs.T), _RUN_COLUMNS))
    indexed = with_row_index(
        lengths, ["doc_id", "piece", "row"], "number", keys=["length"]
    )
    index_in_run = F.col("number") - F.col("first")
    joined = indexed.join(F.broadcast(plan), "length").withColumn(
        "in_run", index_in_run
    )
    assignments = joined.filter("in_run >= 0 AND in_run < pieces").selectExpr(
        "row",
        "first_sequence + in_run DIV per_sequence AS sequence_id",
        "first_offset + in_run % per_sequence * length AS offset",
    )
    return stored.join(assignments.hint("shuffle_hash"), "row").select(
        "of.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with sequence_id, ids, and ``segments`` for attention masks."""
    parts = F.array_sort(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    segments = F.transform("parts", lambda part: part.dropFields("ids"))
    ids = F.aggregate("parts", F.lit(b""), lambda acc, part: F.concat(acc, part["ids"]))
    sequences = packed_df.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select("sequence_id", ids.alias("ids"), segments.alias("segments"))


def plan_minimum_slack(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield (length combination, repeat count) pairs that pack all pieces in ``length_counts``."""
    remaining = {
        length: length_counts[length]
        for length in sorted(length_counts, reverse=True)
        if length_counts[length]
    }
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        combination = find_best_fit_combination(remaining, capacity - longest)
        remaining[longest] += 1
        combination[longest] += 1
        repeats = min(
            remaining[length] // count for length, count in combination.items()
        )
        for length, count in combination.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                del remaining[length]
        yield combination, repeats


def find_best_fit_combination(
    length_counts: Mapping[int, int], capacity: int
) -> Counter:
    """Return the combination of available lengths with the largest sum not exceeding ``capacity``.

    Lengths are tried in ``length_counts`` order, and later ones are used only when needed. Passing
    the longest first reserves short pieces for gaps that nothing else can fill.
    """
    sums = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, available in length_counts.items():
        # Binary decomposition: groups of 1, 2, 4, ... pieces can form any count.
        remaining = min(available, capacity // length)
        group_size = 1
        while remaining and not sums >> capacity:
            group_size = min(group_size, remaining)
            steps.append((length, group_size, sums))
            sums |= sums << length * group_size & capacity_mask
            remaining = remaining - group_size
            group_size = 2 * group_size
        if sums >> capacity:
            break

    total = sums.bit_length() - 1
    combination = Counter()
    for length, group_size, prev_sums in reversed(steps):
        if not prev_sums >> total & 1:
            combination[length] += group_size
            total -= length * group_size
    return combination


def _plan_runs(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield the packing plan as :data:`_RUN_COLUMNS` rows, one per run of equal-length pieces."""
    assigned_counts, first_sequence = Counter(), 0
    for combination, repeats in plan_minimum_slack(length_counts, capacity):
        offset = 0
        for length, count in sorted(combination.items(), reverse=True):
            yield length, assigned_counts[
                length
            ], count * repeats, count, first_sequence, offset
            assigned_counts[length] += count * repeats
            offset += count * length
        first_sequence += repeats
