"""Deterministic, hash-based fold assignment and bounded sampling of training data."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchgrain.operators.common.ranking import top_per_group

# The largest top-k limit that Spark applies in each task before the shuffle by default.
_MAX_SAMPLE_SIZE = 1000
# For very small limits, 2x oversampling alone could leave too few candidates.
_OVERSAMPLE_MARGIN = 32


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the id's decimal string modulo ``folds`` equals ``fold``.

    Null ids evaluate to false.
    """
    checksum = F.crc32(F.col(id_col).cast("string"))
    return (checksum % folds).eqNullSafe(fold)


def sample_keys_per_label(
    df: DataFrame, label_col: str, key_col: str, limit: int
) -> DataFrame:
    """Sample at most ``limit`` distinct keys per non-null label, taking the smallest hashes.

    Hashes are uniform, so a label's key count gives the expected hash cutoff of its sample. Only
    keys within twice that range are ranked, so each label sends few rows to its task regardless of
    size. The caller must bound the number of labels, which determines the broadcast size.
    """
    n_slices = math.ceil(limit / _MAX_SAMPLE_SIZE)
    key_hash = F.xxhash64(key_col)
    keys = df.select(label_col, key_col).distinct()
    with_counts = keys.join(F.broadcast(keys.groupBy(label_col).count()), label_col)
    expected_rank = (key_hash / 2.0**64 + 0.5) * F.col("count")
    candidates = with_counts.filter(expected_rank <= 2 * limit + _OVERSAMPLE_MARGIN)
    sliced = candidates.withColumn("slice", F.pmod(key_hash, F.lit(n_slices)))
    sampled = top_per_group(
        sliced, [label_col, "slice"], [key_hash, key_col], limit // n_slices, "place"
    )
    return sampled.select(label_col, key_col)


def sample_texts(examples: DataFrame, label_col: str, max_per_label: int) -> DataFrame:
    """Sample at most ``max_per_label`` distinct, untruncated texts per label.

    Returns ``label_col`` and ``text``. Duplicates count once. Sampling uses text hashes, so only
    the sampled texts are shuffled. The caller must bound the number of labels, which determines
    the broadcast size.
    """
    hashed = (
        examples.select(label_col, "text")
        .dropna()
        .withColumn("hash", F.xxhash64("text"))
    )
    sampled_hashes = F.broadcast(
        sample_keys_per_label(hashed, label_col, "hash", max_per_label)
    )
    return (
        hashed.join(sampled_hashes, [label_col, "hash"], "left_semi")
        .select(label_col, "text")
        .distinct()
    )
