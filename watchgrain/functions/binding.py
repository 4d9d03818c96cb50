"""Let bindings for column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Inside a lambda or a conditional branch, Spark re-evaluates an expression at every reference.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]
