"""Exact Levenshtein distance joins, implemented as equi-joins on substrings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchgrain.operators.common.skew import repartition_evenly, with_group_totals

_LONG_TEXT_THRESHOLD = 100
_DIGEST_LENGTH = 64


def edit_distance_join(
    texts: DataFrame, targets: DataFrame, max_distance: int
) -> DataFrame:
    """Join each row's ``text`` to every ``target`` within ``max_distance``, adding ``distance``.

    If a target is split into ``max_distance + 1`` segments, the edits leave at least one intact and
    near its original position, so each text only has to look up a fixed number of substrings
    (Li, Deng, Wang and Feng, "Pass-Join", 2011). A pair is returned once per matching segment.
    """
    num_segments = max_distance + 1
    length = F.length("target")
    segments = (
        _segment(F.col("target"), length, F.lit(n), num_segments)
        for n in range(num_segments)
    )
    segment_index = targets.select("target", F.inline(F.array(*segments)))

    # At least one intact segment has no more edits than segments on each side of it.
    alignments = [
        F.struct(
            F.lit(length_diff).alias("surplus"),
            F.lit(n).alias("n"),
            F.lit(shift).alias("shift"),
        )
        for length_diff in range(-max_distance, max_distance + 1)
        for n in range(num_segments)
        for shift in range(-n, n + 1)
        if abs(length_diff - shift) <= max_distance - n
    ]
    aligned = repartition_evenly(texts).select("*", F.inline(F.array(*alignments)))
    target_length = F.length("text") - F.col("surplus")
    probe = _segment(
        F.col("text"), target_length, F.col("n"), num_segments, F.col("shift")
    )
    probes = aligned.withColumn("probe", probe).select(*texts.columns, "probe.*")

    distance = F.levenshtein("text", "target", max_distance).alias("distance")
    candidates = probes.join(segment_index, ["length", "number", "segment"])
    return candidates.select(*texts.columns, "target", distance).filter(
        F.col("distance") >= 0
    )


def find_one_edit_links(texts: DataFrame) -> DataFrame:
    """Return signature edges ``(a, b)`` with the same connected components as all pairs at distance 1.

    ``texts`` must have a unique ``text`` column. Two texts are one edit apart if and only if
    deleting a character from one gives the other, or deleting the same position from both gives
    the same deletion variant. Texts that share a variant are linked to one representative rather
    than pairwise, and their number per position is bounded by the alphabet size. Each text is
    shuffled once per character, so its :func:`signature` is used to limit the shuffle size.
    """
    text, position = F.col("text"), F.col("gap")
    keyed_texts = texts.select(signature(text).alias("a"), text)
    # Texts exactly at the threshold take both paths, since their neighbours may be shorter or longer.
    short_texts = repartition_evenly(
        keyed_texts.filter(F.length(text) <= _LONG_TEXT_THRESHOLD)
    )
    short_positions = short_texts.withColumn(
        "gap", F.explode(F.sequence(F.lit(0), F.length(text)))
    )
    positions = short_positions.unionByName(
        _find_candidate_edit_positions(
            keyed_texts.filter(F.length(text) >= _LONG_TEXT_THRESHOLD)
        )
    )

    # Position 0 precedes the text and deletes nothing, so its variant is the text itself.
    variant = F.concat(F.left(text, position - 1), F.substr(text, position + 1))
    variants = positions.select("a", signature(variant).alias("rest"), position)
    substitution_match = F.min("a").over(Window.partitionBy("rest", "gap"))
    deletion_match = F.max(F.when(position == 0, F.col("a"))).over(
        Window.partitionBy("rest")
    )
    matches = variants.repartition("rest").withColumn("b", substitution_match)
    links = matches.select("a", F.coalesce(deletion_match, "b").alias("b"))
    return links.filter(F.col("a") != F.col("b"))


def signature(text: Column) -> Column:
    """Return the text if it is shorter than its SHA-256 hex digest, otherwise the digest."""
    is_short = F.octet_length(text) < _DIGEST_LENGTH
    return F.when(is_short, text).otherwise(F.sha2(text, 256))


def _find_candidate_edit_positions(keyed_texts: DataFrame) -> DataFrame:
    """Return each long text with only the positions where it may differ from a neighbour.

    Trying every position is quadratic in the text length. A single edit only affects one block, so
    a block is tried only if another text has the same context (the prefix and suffix around it).
    """
    length = F.length("text")
    min_length = F.col("shorter")
    start = F.col("start")
    width = F.ceil(F.sqrt(min_length)).cast("int")
    context_hash = F.xxhash64(
        min_length, F.left("text", start), F.right("text", min_length - start - width)
    )
    blocks = (
        repartition_evenly(keyed_texts)
        # Block boundaries depend on the length of a pair's shorter text, which may be either one.
        .withColumn("shorter", F.explode(F.array(length, length - 1)))
        .withColumn("start", F.explode(F.sequence(F.lit(0), min_length - 1, width)))
        .select(
            "a", start, (start + width + 1).alias("end"), context_hash.alias("outside")
        )
    )
    block_counts = with_group_totals(
        blocks, ["outside"], "a", holders=(F.sum, F.lit(1))
    )
    block_positions = F.array_prepend(
        F.sequence(start + 1, F.least("end", length)), F.lit(0)
    )
    candidate_blocks = block_counts.filter(F.col("holders") > 1).join(keyed_texts, "a")
    return candidate_blocks.select("a", "text", F.explode(block_positions).alias("gap"))


def _segment(
    text: Column,
    length: Column,
    index: Column,
    num_segments: int,
    shift: Column | int = 0,
) -> Column:
    """Build the join key for the substring of ``text`` at segment ``index`` of a target of ``length``."""
    start = F.floor(length * index / num_segments).cast("int")
    end = F.floor(length * (index + 1) / num_segments).cast("int")
    substring = F.substr(text, start + shift + 1, end - start)
    return F.struct(
        length.alias("length"), index.alias("number"), substring.alias("segment")
    )
