"""Allow or block pages based on their URL, using only built-in Spark expressions.

Handwritten rules label some URLs. These, plus any manually labelled URLs, are used to train boosted
trees on lexical features, which classify the remaining URLs.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchgrain.llm.boosting import BoostedTrees, BoostingConfig, fit_trees
from watchgrain.llm.expressions import let
from watchgrain.llm.tables import store

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_SUFFIX_TYPES = ("top_level", "extension")
# Pseudo-count that smooths each suffix's block rate toward the global rate, so that a rare suffix
# does not leak its own label.
_SMOOTHING_WEIGHT = 20


@dataclass(frozen=True)
class UrlRule:
    """A rule matching URLs on ``host`` or any subdomain whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


def extract_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def match_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return ``struct<rule, verdict>`` for the longest matching rule, or null if none matches.

    Ties go to the earliest rule in ``rules``.
    """

    def build_match_expr(rule: UrlRule) -> Column:
        host_matches = (host == rule.host) | host.endswith(f".{rule.host}")
        result = F.struct(
            F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict")
        )
        return F.when(host_matches & path.startswith(rule.path), result)

    sorted_rules = sorted(rules, key=lambda rule: -len(str(rule)))
    no_match = F.lit(None).cast("struct<rule: string, verdict: string>")
    return F.coalesce(*map(build_match_expr, sorted_rules), no_match)


def lexical_features(url: Column | str) -> dict[str, Column]:
    """Return lexical features of the URL, each quantized to at most a few hundred integer bins."""
    full_url = F.coalesce(url, F.lit(""))
    host = extract_host(url)
    path = extract_path(url)
    query = _extract_url_part(url, 3)
    counts = {
        "length": F.length(full_url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "query_length": F.length(query),
        "host_depth": F.regexp_count(host, F.lit(r"[^.]+")),
        "path_depth": F.regexp_count(path, F.lit(r"[^/]+")),
        "parameters": F.regexp_count(query, F.lit(r"[^&;]+")),
        "hyphens": F.regexp_count(full_url, F.lit("-")),
    }
    scaled = {name: 16 * F.log1p(count) for name, count in counts.items()} | {
        "digit_ratio": 64 * _digit_ratio(full_url),
        "host_digit_ratio": 64 * _digit_ratio(host),
        "entropy": 16 * entropy(full_url),
        "host_entropy": 16 * entropy(host),
        "path_entropy": 16 * entropy(path),
    }
    return {name: F.floor(value).cast("int") for name, value in scaled.items()}


def entropy(text: Column) -> Column:
    """Compute character-level Shannon entropy in bits from run lengths of the sorted characters."""

    def find_run_ends(chars: Column) -> Column:
        positions = F.sequence(F.lit(1), F.size(chars))
        return F.filter(
            positions, lambda i: ~F.get(chars, i - 1).eqNullSafe(F.get(chars, i))
        )

    def compute_entropy(ends: Column) -> Column:
        run_lengths = F.transform(
            ends, lambda end, i: end - F.coalesce(F.get(ends, i - 1), F.lit(0))
        )
        probabilities = F.transform(
            run_lengths, lambda length: length / F.element_at(ends, -1)
        )
        return F.aggregate(
            probabilities, F.lit(0.0), lambda acc, p: acc - p * F.log2(p)
        )

    return let(let(F.sort_array(F.split(text, "")), find_run_ends), compute_entropy)


@dataclass(frozen=True)
class UrlModel:
    """A boosted-tree URL classifier with a table of total and blocked counts per suffix type."""

    trees: BoostedTrees
    suffix_counts: dict[str, DataFrame]
    block_rate: float

    def with_score(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add or replace a column with the block probability of ``url``, treating null as empty."""
        features_df = _build_features(
            df, F.struct("*"), self.suffix_counts, self.block_rate
        )
        scored_row = F.col("carried").withField(output_col, self.trees.probability())
        return features_df.select(scored_row.alias("carried")).select("carried.*")


def fit_url_model(
    labelled: DataFrame, config: BoostingConfig = BoostingConfig()
) -> UrlModel:
    """Train a URL classifier on all rows of ``labelled`` (url, blocked) with a non-null label."""
    train_df = labelled.select("url", "blocked").filter(F.col("blocked").isNotNull())
    suffix_cols = [
        value.alias(name) for name, value in _extract_suffixes("url").items()
    ]
    counts_df = train_df.groupBy(*suffix_cols).agg(
        F.count("*").alias("seen"), F.count_if("blocked").alias("blocks")
    )
    counts_df = store(counts_df, "suffixes")
    sums = F.sum("seen").alias("seen"), F.sum("blocks").alias("blocks")
    suffix_counts = {
        name: store(counts_df.groupBy(name).agg(*sums), name) for name in _SUFFIX_TYPES
    }
    n_total, n_blocked = counts_df.agg(*sums).fillna(0).first()
    block_rate = (n_blocked + 1) / (n_total + 2)

    features_df = _build_features(train_df, F.col("blocked"), suffix_counts, block_rate)
    feature_cols = features_df.drop("carried").columns
    return UrlModel(
        fit_trees(features_df, feature_cols, "carried", config),
        suffix_counts,
        block_rate,
    )


def classify_pages(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    config: BoostingConfig = BoostingConfig(),
    labelled: DataFrame | None = None,
) -> DataFrame:
    """Return page_id, host, path, rule, verdict and score for each row of ``pages`` (page_id, url).

    A matching rule determines the verdict. Otherwise, a page is blocked if its model score exceeds
    0.5. The model is trained on the rule verdicts and on ``labelled`` (url, blocked), so it blocks
    nothing if neither provides examples. A URL that is null or lacks ``://`` has an empty host and
    path. Duplicate rows each get a verdict, and each counts as a training example.
    """
    parsed_df = pages.select(
        "page_id",
        "url",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
    )
    with_rule_df = parsed_df.withColumn(
        "fit", match_rule(F.col("host"), F.col("path"), rules)
    )
    train_df = with_rule_df.select(
        "url", (F.col("fit.verdict") == BLOCK).alias("blocked")
    )
    if labelled is not None:
        train_df = train_df.union(
            labelled.select("url", F.col("blocked").cast("boolean"))
        )
    model = fit_url_model(train_df, config)
    verdict = F.coalesce(
        "fit.verdict", F.when(F.col("score") > 0.5, BLOCK).otherwise(ALLOW)
    )
    return model.with_score(with_rule_df).select(
        "page_id", "host", "path", "fit.rule", verdict.alias("verdict"), "score"
    )


def _build_features(
    df: DataFrame,
    passthrough_col: Column,
    suffix_counts: dict[str, DataFrame],
    block_rate: float,
) -> DataFrame:
    """Return ``passthrough_col`` as ``carried``, along with all feature columns.

    Spark broadcasts the materialized suffix counts only when they are small enough.
    """
    columns = lexical_features("url") | _extract_suffixes("url")
    features_df = df.select(
        passthrough_col.alias("carried"),
        *(value.alias(name) for name, value in columns.items()),
    )
    n_total = F.coalesce("seen", F.lit(0))
    n_blocked = F.coalesce("blocks", F.lit(0))
    smoothed_rate = (n_blocked + _SMOOTHING_WEIGHT * block_rate) / (
        n_total + _SMOOTHING_WEIGHT
    )
    for name, counts_df in suffix_counts.items():
        suffix_features = {
            f"{name}_block_rate": F.floor(64 * smoothed_rate).cast("int"),
            f"{name}_frequency": F.floor(F.log1p(n_total)).cast("int"),
        }
        features_df = features_df.join(counts_df, name, "left").withColumns(
            suffix_features
        )
        features_df = features_df.drop(name, "seen", "blocks")
    return features_df


def _extract_suffixes(url: Column | str) -> dict[str, Column]:
    tld_with_port = F.substring_index(extract_host(url), ".", -1)
    extension = F.regexp_extract(extract_path(url), r"\.([A-Za-z0-9]+)\z", 1)
    return dict(
        zip(
            _SUFFIX_TYPES,
            [F.substring_index(tld_with_port, ":", 1), F.lower(extension)],
        )
    )


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group)


def _digit_ratio(text: Column) -> Column:
    n_digits = F.length(text) - F.length(F.translate(text, string.digits, ""))
    return n_digits / F.greatest(F.length(text), F.lit(1))
