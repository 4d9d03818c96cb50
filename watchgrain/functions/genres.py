"""Genres for searched titles, and substring hints for inferring a genre without a model."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid keyword genres. The last one is also the fallback.
GENRES = (
    "Action",
    "Romance",
    "Comedy",
    "Horror",
    "Animation",
    "Drama",
    "C Drama",
    "K Drama",
    "Sports",
    "Music",
    "Reality Show",
    "TV Channel",
    "News",
    "Other",
)
OTHER = "Other"

Hints = Mapping[str, Sequence[str]]

# Lowercase substrings that indicate a keyword's genre. Checked in order; the first match wins.
GENRE_HINTS: Hints = {
    "TV Channel": ("vtv", "htv", "channel"),
    "Reality Show": ("running", "master key", "reality"),
    "Romance": ("sex", "romantic", "love"),
    "Drama": ("potter", "hogwarts"),
}

# Example keywords with their agreed genre labels, used to seed the classifiers.
GENRE_EXAMPLES = {
    "thuyếtminh": "Other",
    "bigfoot": "Horror",
    "capdoi": "Romance",
    "ARGEN": "Sports",
    "nhật ký": "Drama",
    "PENT": "C Drama",
    "running": "Reality Show",
    "VTV3": "TV Channel",
}


def is_valid_genre(genre_col: str = "genre") -> Column:
    """Check whether the value exactly matches one of :data:`GENRES`."""
    return F.col(genre_col).isin(*GENRES)


def valid_genre_or_other(genre_col: str = "genre") -> Column:
    return F.when(is_valid_genre(genre_col), F.col(genre_col)).otherwise(OTHER)


def coalesce_to_other(genre_col: Column | str = "genre") -> Column:
    return F.coalesce(genre_col, F.lit(OTHER))


def find_first_hint(keyword_col: Column | str, hints: Hints = GENRE_HINTS) -> Column:
    """Return the keyword's first matching hint as ``struct<hint, genre>``, or null if none."""
    keyword_lower = F.lower(keyword_col)
    matches = (
        F.when(keyword_lower.contains(word), F.struct(F.lit(word), F.lit(genre)))
        for genre, words in hints.items()
        for word in words
    )
    return F.coalesce(*matches, F.lit(None)).cast("struct<hint: string, genre: string>")
