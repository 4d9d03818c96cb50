"""Content categories and the viewing profile labels derived from them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Category:
    """A content category with its output column, published label and application codes."""

    column: str
    label: str
    app_names: tuple[str, ...] = ()


# The service's content categories and the application codes mapped to each.
TELEVISION = Category(
    "television", "Truyền Hình", ("CHANNEL", "DSHD", "KPLUS", "KPlus", "APP")
)
MOVIES = Category(
    "movies",
    "Phim Truyện",
    ("VOD", "FIMS_RES", "BHD_RES", "VOD_RES", "FIMS", "BHD", "DANET"),
)
SPORTS = Category("sports", "Thể Thao", ("SPORT",))
KIDS = Category("kids", "Thiếu Nhi", ("CHILD",))
ENTERTAINMENT = Category("entertainment", "Giải Trí", ("RELAX",))
UNMAPPED = Category("unmapped", "Error")

# Activity labels and the minimum number of active days for a contract to be labelled High.
HIGH, LOW = "High", "Low"
HIGH_ACTIVITY_DAYS = 15


@dataclass(frozen=True)
class ProfileRules:
    """Rules for categorising and labelling viewing data. Defaults to the service's business rules.

    ``mapped`` lists the categories in tie-break order for the most watched category;
    ``taste_order`` sets the order of the labels in the taste string.
    """

    mapped: tuple[Category, ...] = (TELEVISION, MOVIES, SPORTS, KIDS, ENTERTAINMENT)
    taste_order: tuple[Category, ...] = (
        ENTERTAINMENT,
        MOVIES,
        SPORTS,
        KIDS,
        TELEVISION,
    )
    unmapped: Category = UNMAPPED
    taste_separator: str = "-"
    high_activity_days: int = HIGH_ACTIVITY_DAYS

    def __post_init__(self) -> None:
        if set(self.taste_order) != set(self.mapped):
            raise ValueError("taste_order must hold exactly the mapped categories")

    @property
    def categories(self) -> tuple[Category, ...]:
        return (*self.mapped, self.unmapped)

    @property
    def columns(self) -> list[str]:
        return [category.column for category in self.categories]

    def mapped_label(self, app_name: Column) -> Column:
        """Map an application code to its label by exact match, or to null if it is unknown."""
        return F.coalesce(
            *(F.when(app_name.isin(*c.app_names), c.label) for c in self.mapped)
        )

    def category(self, app_name_col: str = "app_name") -> Column:
        """Return the ``category`` label column. Unknown and null codes get the unmapped label."""
        label = F.coalesce(
            self.mapped_label(F.col(app_name_col)), F.lit(self.unmapped.label)
        )
        return label.alias("category")

    def activity(self, active_days: Column) -> Column:
        return F.when(active_days >= self.high_activity_days, HIGH).otherwise(LOW)

    def most_watch(self) -> Column:
        """Return the label of the row's most watched mapped category, or null if all are null."""
        candidates = [
            F.struct(
                F.col(c.column).alias("time"),
                F.lit(-rank),
                F.lit(c.label).alias("label"),
            )
            for rank, c in enumerate(self.mapped)
        ]
        top_category = F.array_max(F.array(*candidates))
        return F.when(top_category["time"].isNotNull(), top_category["label"])

    def taste(self) -> Column:
        """Concatenate the labels of the row's non-null category columns; empty string if none."""
        watched_labels = (
            F.when(F.col(c.column).isNotNull(), c.label) for c in self.taste_order
        )
        return F.concat_ws(self.taste_separator, *watched_labels)


DEFAULT_RULES = ProfileRules()
