"""Projections of expressions that are too expensive to evaluate twice."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, such as a JSON parse, and block predicate pushdown on it.

    Catalyst pushes a filter below a projection by inlining the projected expression once per
    reference. It does not push one below a generator. The value is computed before that generator,
    because inside one Spark may use interpreted evaluation instead of code generation.
    """
    return df.withColumn(name, value).withColumn(name, F.explode(F.array(name)))
