"""Labels for changes in a customer's interest between two periods."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Published change labels and the separator used in transitions such as "Drama - Romance".
CHANGED, UNCHANGED = "Changed", "Unchanged"
TRANSITION_SEPARATOR = " - "


def trending_type(before_col: str, after_col: str) -> Column:
    """Return Unchanged if the columns are equal, else Changed. Any null counts as a change."""
    return F.when(F.col(before_col) == F.col(after_col), UNCHANGED).otherwise(CHANGED)


def known_trending_type(before_col: str, after_col: str) -> Column:
    """Return :func:`trending_type`, or null if either column is null."""
    both_not_null = F.col(before_col).isNotNull() & F.col(after_col).isNotNull()
    return F.when(both_not_null, trending_type(before_col, after_col))


def transition_label(before_col: str, after_col: str) -> Column:
    """Return Unchanged if the columns are equal, else "before - after" with nulls omitted."""
    transition = F.concat_ws(TRANSITION_SEPARATOR, before_col, after_col)
    return F.when(F.col(before_col) == F.col(after_col), UNCHANGED).otherwise(
        transition
    )
