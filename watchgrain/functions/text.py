"""Normalisation of user-entered text.

Spark has no built-in Unicode decomposition, so these two expressions run as Arrow kernels in Python
workers. Callers apply them after aggregation, to distinct keywords rather than to log rows.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def match_key(text: Column | str) -> Column:
    """Build a match key that ignores case, accents, whitespace and punctuation.

    Applies NFD decomposition, lowercases, replaces đ with d, and keeps only letters and numbers.
    """
    return _normalise_text(text, dropped=r"[^\p{L}\p{N}]+")


def normalised_words(text: Column | str) -> Column:
    """Tokenise text into an array of normalised words that concatenate to its :func:`match_key`."""
    normalised = _normalise_text(text, dropped=r"[^\p{L}\p{N}\p{Z}\p{Pd}\s]+")
    return F.array_remove(F.split(normalised, r"[\p{Z}\p{Pd}\s]+"), "")


def _normalise_text(text: Column | str, dropped: str) -> Column:
    @F.arrow_udf("string")
    def normalise(texts: pa.Array) -> pa.Array:
        lowercased = pc.utf8_lower(pc.utf8_normalize(texts, "NFD"))
        return pc.replace_substring_regex(
            pc.replace_substring(lowercased, "đ", "d"), dropped, ""
        )

    return normalise(text)
