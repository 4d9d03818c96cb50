"""Gradient-boosted trees for binary classification, built only from DataFrame operations.

Each tree level takes one aggregation, which sums gradients and Hessians by node, feature and
value. Only that histogram is collected to the driver for split selection. The model is a sum of
CASE expressions, so scoring runs in generated code.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from watchgrain.llm.tables import store

_ROOT = 1


@dataclass(frozen=True)
class BoostingConfig:
    """Training hyperparameters. A split must reduce log loss by more than ``least_gain``."""

    trees: int = 12
    depth: int = 3
    learning_rate: float = 0.5
    ridge: float = 1.0
    least_gain: float = 1.0


@dataclass
class Tree:
    """A decision tree. Node ``n`` routes values <= its threshold to ``2n``, others to ``2n + 1``."""

    splits: dict[int, tuple[str, int]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def value_sql(self) -> str:
        return self._sql(_ROOT, lambda node: f"{self.values[node]!r}D")

    def leaf_sql(self) -> str:
        return self._sql(_ROOT, str)

    def _sql(self, node: int, render_leaf) -> str:
        if node not in self.splits:
            return render_leaf(node)
        feature, threshold = self.splits[node]
        left_sql = self._sql(2 * node, render_leaf)
        right_sql = self._sql(2 * node + 1, render_leaf)
        return (
            f"CASE WHEN `{feature}` <= {threshold} THEN {left_sql} ELSE {right_sql} END"
        )


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose predicted log odds are ``prior`` plus the sum of the tree outputs."""

    prior: float
    trees: tuple[Tree, ...] = ()

    def probability(self) -> Column:
        """Return the positive-class probability, computed from the feature columns used in training."""
        log_odds = " + ".join(
            [f"{self.prior!r}D", *(tree.value_sql() for tree in self.trees)]
        )
        return F.expr(f"1 / (1 + exp(-({log_odds})))")


class _Split(NamedTuple):
    gain: float
    feature: int
    threshold: int
    low: float
    high: float


def fit_trees(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    config: BoostingConfig = BoostingConfig(),
) -> BoostedTrees:
    """Fit a model on rows with a non-null boolean ``label_col``. With no such rows it predicts 0.5.

    Features must be non-null, coarsely binned integers. This bounds the histogram size and lets
    rows with identical features be pre-aggregated once, before training. Boosting stops early if
    no split exceeds the minimum gain.
    """
    labelled_df = train_df.filter(F.col(label_col).isNotNull())
    aggregated_df = labelled_df.groupBy(F.struct(*feature_cols).alias("x")).agg(
        F.count("*").alias("n"), F.count_if(label_col).alias("positive")
    )
    counts_df = store(aggregated_df, "examples")
    n_rows, n_positive = counts_df.agg(F.sum("n"), F.sum("positive")).fillna(0).first()
    model = BoostedTrees(math.log((n_positive + 1) / (n_rows - n_positive + 1)))
    for _ in range(config.trees):
        tree = _grow_tree(counts_df, feature_cols, model, config)
        if not tree.splits:
            break
        model = BoostedTrees(model.prior, (*model.trees, tree))
    return model


def _grow_tree(
    counts_df: DataFrame,
    feature_cols: Sequence[str],
    model: BoostedTrees,
    config: BoostingConfig,
) -> Tree:
    features_df = counts_df.select(F.struct("n", "positive").alias("_counts"), "x.*")
    tree, active_nodes = Tree(), [_ROOT]
    for _ in range(config.depth):
        assigned_df = features_df.select(
            "_counts.*",
            F.expr(tree.leaf_sql()).alias("node"),
            model.probability().alias("p"),
            F.array(*feature_cols).alias("x"),
        ).filter(F.col("node").isin(active_nodes))
        exploded_df = assigned_df.select(
            "*", F.posexplode("x").alias("feature", "value")
        )
        histogram_df = exploded_df.groupBy("node", "feature", "value").agg(
            F.expr("sum(n * p - positive) AS gradient"),
            F.expr("sum(n * p * (1 - p)) AS curvature"),
        )
        active_nodes = []
        for node, split in _find_best_splits(histogram_df.collect(), config).items():
            tree.splits[node] = feature_cols[split.feature], split.threshold
            tree.values[2 * node], tree.values[2 * node + 1] = split.low, split.high
            active_nodes += [2 * node, 2 * node + 1]
        if not active_nodes:
            break
    return tree


def _find_best_splits(
    histogram: Iterable[Row], config: BoostingConfig
) -> dict[int, _Split]:
    """Return the highest-gain split for each node that has one above the minimum gain.

    Ties go to the first feature and value. Results are rounded so that Spark's floating-point
    summation order does not affect tie-breaking.
    """

    def leaf_score(gradient: float, hessian: float) -> float:
        return gradient**2 / (hessian + config.ridge) / 2

    def leaf_weight(gradient: float, hessian: float) -> float:
        return round(-config.learning_rate * gradient / (hessian + config.ridge), 6)

    bins = defaultdict(list)
    for node, feature, *bin_stats in sorted(histogram):
        bins[node, feature].append(bin_stats)

    best_splits: dict[int, _Split] = {}
    for (node, feature), feature_bins in bins.items():
        _, gradient, hessian = map(math.fsum, zip(*feature_bins))
        left = 0.0, 0.0
        for value, bin_gradient, bin_hessian in feature_bins[:-1]:
            left = left[0] + bin_gradient, left[1] + bin_hessian
            right = gradient - left[0], hessian - left[1]
            gain = float(
                f"{leaf_score(*left) + leaf_score(*right) - leaf_score(gradient, hessian):.7g}"
            )
            if gain > (
                best_splits[node].gain if node in best_splits else config.least_gain
            ):
                best_splits[node] = _Split(
                    gain, feature, value, leaf_weight(*left), leaf_weight(*right)
                )
    return best_splits
