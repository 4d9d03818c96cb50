"""Association rules between the applications that a contract uses in the same month."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchgrain.functions.categories import DEFAULT_RULES, ProfileRules
from watchgrain.functions.dates import year_month
from watchgrain.operators.viewing.profile import drop_null_contracts
from watchgrain.sources.scratch import materialize, materialize_with_count


def mine_association_rules(
    viewing: DataFrame,
    min_support: Fraction = Fraction(1, 20),
    min_confidence: Fraction = Fraction(1, 2),
    rules: ProfileRules = DEFAULT_RULES,
) -> DataFrame:
    """Mine association rules between application codes, with antecedents of any length.

    FP-growth finds the frequent itemsets without ever extending an infrequent one, so the
    category map can be any size. The thresholds are fractions so that floating-point error never
    drops a rule that is exactly on a threshold.
    """
    codes = sorted({code for category in rules.mapped for code in category.app_names})
    usage = drop_null_contracts(viewing).filter(
        F.col("app_name").isin(codes) & F.col("total_duration").isNotNull()
    )
    baskets = usage.groupBy(year_month(), "contract").agg(
        F.collect_set("app_name").alias("items")
    )
    baskets, total = materialize_with_count(baskets.select("items"), "baskets")

    min_count = max(math.ceil(min_support * total), 1)
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / max(total, 1), numPartitions=max(len(codes), 1)
    )
    frequent = fp_growth.fit(baskets).freqItemsets.withColumn(
        "items", F.sort_array("items")
    )
    itemsets = materialize(frequent, "itemsets")

    candidates = (
        itemsets.toDF("items", "baskets")
        .withColumn("consequent", F.explode("items"))
        .withColumn("left", F.array_remove("items", F.col("consequent")))
        .withColumn("right", F.array("consequent"))
        .join(itemsets.toDF("left", "left_baskets"), "left")
        .join(itemsets.toDF("right", "right_baskets"), "right")
    )
    joint_count = F.col("baskets")
    left_count = F.col("left_baskets")
    is_confident = (
        joint_count * min_confidence.denominator
        >= left_count * min_confidence.numerator
    )
    return candidates.filter(is_confident).select(
        F.array_join("left", ",").alias("antecedent"),
        "consequent",
        "baskets",
        (joint_count / total).alias("support"),
        (joint_count / left_count).alias("confidence"),
        (joint_count / left_count / (F.col("right_baskets") / total)).alias("lift"),
    )
