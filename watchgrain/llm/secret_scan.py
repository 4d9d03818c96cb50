"""Detect credentials and distinguish widely copied examples from likely live secrets.

Regex patterns extract candidates. Distinct repositories and owners are then counted per candidate
hash across the corpus: a value shared by many unrelated owners comes from documentation, while a
high-entropy value confined to its owner is probably live. The aggregation shuffles hashes rather
than raw values, and findings never include the credential itself.
"""

import hashlib
import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchgrain.llm.arrays import map_texts
from watchgrain.llm.tables import store
from watchgrain.operators.common.skew import join_skewed_lookup


@dataclass(frozen=True)
class _SecretPattern:
    """A regex whose last group captures the value. Values shorter than ``shortest`` are dropped."""

    name: str
    pattern: str
    shortest: int


# A bare random string is reported only if its verdict is "live". Other kinds are always reported.
BARE = "bare"
_SECRET_PATTERNS = (
    _SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    _SecretPattern("access", r"(AKIA[A-Z0-9]+)", 18),
    _SecretPattern("hex", r"([0-9a-f]{16,})", 16),
    _SecretPattern(BARE, r"([A-Za-z0-9+/_-]{24,}={0,2})", 24),
)
_CANDIDATE_ARROW_TYPE = pa.struct(
    {
        "value_start": pa.int64(),
        "precedence": pa.int32(),
        "end": pa.int64(),
        "hash": pa.binary(),
        "random": pa.bool_(),
        "match_start": pa.int64(),
    }
)
_CANDIDATES_SCHEMA = (
    "array<struct<value_start bigint, precedence int, end bigint, "
    "hash binary, random boolean, match_start bigint>>"
)
SECRETS_SCHEMA = (
    "array<struct<kind string, start bigint, end bigint, "
    "repositories bigint, owners bigint, verdict string>>"
)


@dataclass(frozen=True)
class ExampleThresholds:
    """Minimum owner and repository counts, both required to classify a value as an example."""

    example_owners: int = 3
    example_repositories: int = 5


def find_secrets(
    docs: DataFrame, ownership: ExampleThresholds = ExampleThresholds()
) -> DataFrame:
    """Return doc_id and secrets (:data:`SECRETS_SCHEMA`) per row of ``docs`` (doc_id, text, source).

    ``source`` identifies the repository as ``owner/name``. Without a slash, the whole string is
    the owner; nulls count as a single repository. Secrets are sorted by start, then kind. Offsets
    are in code points with an exclusive end, and spans of different kinds may overlap. The verdict
    is ``example`` for a widely copied value, otherwise ``live`` if it has high entropy, otherwise
    ``weak``. Null or empty text has no secrets. Duplicate rows each get their own result but do
    not increase the owner count.

    A span covers the full match, so an assignment's span starts at its key, such as ``token``.
    Ownership counts and the verdict depend only on the value.
    """
    clean_df, flagged_df = _scan(docs, F.col("doc_id"), ownership, start="match_start")
    result_df = flagged_df.unionByName(
        clean_df.withColumn("secrets", F.array().cast(SECRETS_SCHEMA))
    )
    return result_df.select(F.col("carried").alias("doc_id"), "secrets")


def mask_secrets(
    docs: DataFrame,
    ownership: ExampleThresholds = ExampleThresholds(),
    mask: str = "<SECRET>",
    example_mask: str | None = "<EXAMPLE_KEY>",
) -> DataFrame:
    """Mask the secrets that :func:`find_secrets` detects in ``text``, preserving all rows.

    Overlapping secrets share one mask. Copied examples are replaced with ``example_mask``, or left
    unchanged if it is None. For assignments, only the value is masked. If ``n_chars`` exists, it
    is recomputed for modified texts.
    """

    def mask_batch(texts: pa.Array, secrets: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), secrets.to_pylist())
        return pa.array(
            [_mask_secrets(*row, mask, example_mask) for row in rows], pa.string()
        )

    clean_df, flagged_df = _scan(docs, F.struct("*"), ownership, start="value_start")
    masked_text = F.arrow_udf(mask_batch, "string")(
        F.make_valid_utf8("carried.text"), "secrets"
    )
    updated = F.col("carried").withField("text", masked_text)
    if "n_chars" in docs.columns:
        updated = updated.withField(
            "n_chars", F.length(masked_text).cast(docs.schema["n_chars"].dataType)
        )
    return clean_df.unionByName(flagged_df.select(updated.alias("carried"))).select(
        "carried.*"
    )


def _scan(
    docs: DataFrame, passthrough_col: Column, ownership: ExampleThresholds, start: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows without candidates (never shuffled) and rows with candidates.

    Both results include ``passthrough_col`` as ``carried``; the second also includes ``secrets``.
    ``start`` names the candidate field to use as the span's start offset.
    """
    scanned_df = docs.select(
        F.monotonically_increasing_id().alias("row"),
        passthrough_col.alias("carried"),
        F.coalesce("source", F.lit("")).alias("repository"),
        map_texts(
            "text", _CANDIDATES_SCHEMA, lambda chunks: map(_find_candidates, chunks)
        ).alias("found"),
    )
    scanned_df = store(scanned_df.withColumn("n_found", F.size("found")), "candidates")
    candidates_df = scanned_df.select("row", "repository", F.inline("found"))

    # Partial aggregation emits one row per key and task at each step, so even a value that appears
    # in every document does not become a hot key.
    hash_repos_df = candidates_df.select("hash", "repository").distinct()
    repo_counts_df = hash_repos_df.groupBy(
        "hash", F.substring_index("repository", "/", 1)
    ).count()
    ownership_df = repo_counts_df.groupBy("hash").agg(
        F.sum("count").alias("repositories"), F.count("*").alias("owners")
    )
    is_example = (F.col("owners") >= ownership.example_owners) & (
        F.col("repositories") >= ownership.example_repositories
    )
    classified_df = join_skewed_lookup(candidates_df, ownership_df, "hash").withColumns(
        {
            "start": F.col(start),
            "kind": F.lit([pattern.name for pattern in _SECRET_PATTERNS])[
                F.col("precedence")
            ],
            "verdict": F.when(is_example, "example")
            .when(F.col("random"), "live")
            .otherwise("weak"),
        }
    )
    secret = F.struct(
        "kind", "start", "end", "repositories", "owners", "verdict"
    ).alias("secret")
    sorted_secrets = F.array_sort(
        F.collect_list(F.struct("start", "precedence", secret))
    )["secret"]
    confirmed_df = classified_df.filter(
        (F.col("kind") != BARE) | (F.col("verdict") == "live")
    )
    secrets_df = confirmed_df.groupBy("row").agg(sorted_secrets.alias("secrets"))

    flagged_df = scanned_df.filter("n_found > 0").join(secrets_df, "row", "left")
    secrets = F.coalesce("secrets", F.array().cast(SECRETS_SCHEMA)).alias("secrets")
    return scanned_df.filter("n_found = 0").select("carried"), flagged_df.select(
        "carried", secrets
    )


def _find_candidates(texts: pa.Array) -> pa.Array:
    candidates: list[list[tuple]] = [[] for _ in range(len(texts))]
    for precedence, pattern in enumerate(_SECRET_PATTERNS):
        regex = re.compile(pattern.pattern, re.ASCII)
        # Prefilter with Arrow: its regex engine is much faster than Python's but cannot list matches.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern.pattern)
        ).to_pylist():
            text = texts[row].as_py()
            match_starts = {
                m.span(regex.groups): m.start() for m in regex.finditer(text)
            }
            spans = [
                (start, end)
                for start, end in match_starts
                if end - start >= pattern.shortest
            ]
            if pattern.name == BARE:
                spans = _find_bare_keys(text, spans, candidates[row])
            for start, end in spans:
                value = text[start:end]
                digest = hashlib.sha256(value.encode()).digest()
                is_random = _has_high_entropy(value)
                candidates[row].append(
                    (
                        start,
                        precedence,
                        end,
                        digest,
                        is_random,
                        match_starts[start, end],
                    )
                )
    return pa.array(candidates, pa.list_(_CANDIDATE_ARROW_TYPE))


def _find_bare_keys(
    text: str, spans: list[tuple[int, int]], other_candidates: list[tuple]
) -> list[tuple[int, int]]:
    """Return the spans that look like generated keys and do not overlap another candidate."""
    other_spans = sorted((start, end) for start, _, end, *_ in other_candidates)
    running_max_ends = list(accumulate((end for _, end in other_spans), max))

    def is_disjoint(start: int, end: int) -> bool:
        next_idx = bisect_right(running_max_ends, start)
        return next_idx == len(other_spans) or other_spans[next_idx][0] >= end

    return [
        span
        for span in spans
        if _has_mixed_char_classes(text[slice(*span)]) and is_disjoint(*span)
    ]


def _has_mixed_char_classes(value: str) -> bool:
    """Check whether digits and both cases alternate as in a generated key, not a name or path."""
    has_all_classes = all(
        re.search(chars, value) for chars in ("[0-9]", "[A-Z]", "[a-z]")
    )
    segments = re.findall("[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+", value)
    return has_all_classes and 3 * len(segments) > len(value)


def _has_high_entropy(value: str) -> bool:
    """Check whether the Shannon entropy is at least 2.5 bits per character.

    Nearly all random 16-digit hex strings meet this threshold.
    """
    probabilities = [count / len(value) for count in Counter(value).values()]
    return -sum(p * math.log2(p) for p in probabilities) >= 2.5


def _mask_secrets(
    text: str, secrets: list[dict], mask: str, example_mask: str | None
) -> str:
    parts, cursor = [], 0
    for secret in secrets:
        replacement = example_mask if secret["verdict"] == "example" else mask
        if replacement is None:
            continue
        if secret["start"] >= cursor:
            parts += [text[cursor : secret["start"]], replacement]
        elif replacement == mask:
            parts[-1] = mask
        cursor = max(cursor, secret["end"])
    return "".join([*parts, text[cursor:]])
