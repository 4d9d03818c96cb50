"""FracMinHash sketches, which keep every shingle hash below a fixed fraction of the hash range.

All texts sample the same part of the hash range, so the sketch of a union is the union of the
sketches. The fraction of one sketch found in another is an unbiased estimate of containment,
regardless of the texts' relative sizes (Irber et al., "Lightweight compositional analysis of
metagenomes with FracMinHash", 2022). This module uses only built-in Spark expressions.

A sketch is a sorted ``array<bigint>`` with about one hash per ``scale`` words. Very short texts may
have no hash in the sampled range, which would make them indistinguishable. Each sketch therefore
also includes the text's :data:`MIN_HASH_COUNT` smallest hashes, and two sketches are compared only
over the range where both are complete. Always pass the ``scale`` used to build the sketches.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchgrain.llm.expressions import let
from watchgrain.llm.words import WORD_BREAK
from watchgrain.operators.common.skew import join_skewed_lookup

SCALE = 4
MIN_HASH_COUNT = 8
_MAX_HASH_VALUE = 2**63 - 1


def sketch(
    text: Column | str = "text", scale: int = SCALE, words_per_shingle: int = 5
) -> Column:
    """Compute the sketch of the full text, keeping about one in ``scale`` hashes.

    Case and whitespace are normalised. A text shorter than ``words_per_shingle`` words forms a
    single shingle. A text that is null or has no words produces an empty sketch.
    """
    if scale < 1 or words_per_shingle < 1:
        raise ValueError("scale and words_per_shingle must be positive")

    def build_sketch(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - words_per_shingle + 1, F.lit(1))
        )
        hashes = F.transform(
            starts,
            lambda start: F.shiftrightunsigned(
                F.xxhash64(F.slice(words, start, words_per_shingle)), 1
            ),
        )
        return F.when(F.size(words) > 0, downsample_sketch(hashes, scale)).otherwise(
            F.array()
        )

    lowercase_text = F.lower(F.coalesce(text, F.lit("")))
    return let(F.array_remove(F.split(lowercase_text, WORD_BREAK), ""), build_sketch)


def merge(a: Column | str, b: Column | str, scale: int = SCALE) -> Column:
    """Merge two sketches into a sketch of the union of their shingle sets."""
    return downsample_sketch(F.concat(a, b), scale)


def downsample_sketch(hashes: Column | str, scale: int) -> Column:
    """Build a sketch at ``scale`` from a finer sketch or from all hashes in any order."""

    def sample_hashes(all_hashes: Column) -> Column:
        smallest = F.slice(
            F.sort_array(F.array_distinct(all_hashes)), 1, MIN_HASH_COUNT
        )
        in_range = F.sort_array(
            F.array_distinct(_filter_hashes_up_to(all_hashes, _hash_threshold(scale)))
        )
        return let(
            in_range,
            lambda sample: F.when(F.size(sample) >= MIN_HASH_COUNT, sample).otherwise(
                smallest
            ),
        )

    return let(hashes, sample_hashes)


def containment(
    query: Column | str, reference: Column | str, scale: int = SCALE
) -> Column:
    """Estimate the fraction of the shingles in ``query`` that also occur in ``reference``.

    An empty sketch is contained only in another empty sketch. The result is also 0 if ``query``
    has no hash in the range where the ``reference`` sketch is complete.
    """
    comparable = _filter_hashes_up_to(query, _effective_threshold(reference, scale))
    overlap_ratio = F.try_divide(
        F.size(F.array_intersect(query, reference)), F.size(comparable)
    )
    return F.coalesce(overlap_ratio, (F.size(reference) == 0).cast("double"))


def jaccard(a: Column | str, b: Column | str, scale: int = SCALE) -> Column:
    """Estimate Jaccard similarity from two sketches. Identical sketches score 1."""
    comparable = _filter_hashes_up_to(
        F.array_union(a, b),
        F.least(_effective_threshold(a, scale), _effective_threshold(b, scale)),
    )
    similarity = F.try_divide(F.size(F.array_intersect(a, b)), F.size(comparable))
    return F.coalesce(similarity, F.lit(1.0))


def serialise_sketch(hashes: Column | str) -> Column:
    """Serialise a sketch as comma-separated hexadecimal hashes."""
    return F.array_join(F.transform(hashes, lambda value: F.hex(value)), ",")


def deserialise_sketch(fingerprint: Column | str) -> Column:
    """Parse a sketch from the output of :func:`serialise_sketch`."""
    hashes = F.array_remove(F.split(fingerprint, ","), "")
    return F.transform(hashes, lambda value: F.conv(value, 16, 10).cast("bigint"))


def containment_in_collection(
    sketches_df: DataFrame, collection_df: DataFrame, scale: int = SCALE
) -> DataFrame:
    """Return n_hashes and the ``containment`` of each doc_id's ``sketch`` in a whole collection.

    This measures, for example, how much of a benchmark item occurs anywhere in a corpus. The
    collection's merged sketch is kept as a DataFrame of hashes, so it can be arbitrarily large.
    Rows with the same id are merged. Only hashes within the sampling threshold are counted, and a
    sketch with none has containment 0.
    """
    sampled_hashes = _filter_hashes_up_to("sketch", _hash_threshold(scale))
    reference_df = collection_df.select(
        F.explode(sampled_hashes).alias("hash")
    ).distinct()
    doc_hashes_df = sketches_df.select(
        "doc_id", F.explode_outer(sampled_hashes).alias("hash")
    ).distinct()
    joined_df = join_skewed_lookup(
        doc_hashes_df, reference_df.withColumn("found", F.lit(1)), "hash"
    )
    return joined_df.groupBy("doc_id").agg(
        F.count("hash").alias("n_hashes"),
        F.avg(F.coalesce("found", F.lit(0))).alias("containment"),
    )


def _hash_threshold(scale: int) -> Column:
    return F.lit(_MAX_HASH_VALUE // scale)


def _effective_threshold(hashes: Column | str, scale: int) -> Column:
    """Return the upper bound of the range in which a sketch contains every hash of its text."""
    upper_bound = F.greatest(F.array_max(hashes), _hash_threshold(scale))
    return F.when(F.size(hashes) < MIN_HASH_COUNT, _MAX_HASH_VALUE).otherwise(
        upper_bound
    )


def _filter_hashes_up_to(hashes: Column | str, max_hash: Column) -> Column:
    return let(max_hash, lambda bound: F.filter(hashes, lambda value: value <= bound))
