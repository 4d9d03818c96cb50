"""Strict JSON validation using built-in Spark functions, so data stays in the JVM.

``from_json`` is lenient in two ways that matter here: it ignores trailing content after the first
value, and it parses ``3`` and ``"3"`` as the same string. These expressions handle both cases.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from watchgrain.functions.binding import let

STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_LITERAL = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
_STRING_MARKER = "~"
# Matches a string or number in JSON whose quotes and backslashes have an extra level of escaping.
_ESCAPED_SCALAR = r'\\"(?:[^\\]++|\\\\\\?+.)*+\\"|-?[0-9][0-9.eE+-]*+'
# Matches a member's string value up to the first special character, or its leading digits. The
# letter before the quote guarantees the quote is unescaped, so the colon is not inside a string.
_PLAIN_VALUE = r':(?<=[A-Za-z]":)( ?["1-9])(?:(?<=")[^"\\\x00-\x1f]*+|[0-9]*+)'


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one valid JSON object. Never returns null.

    The text is parsed as the first element of an array, followed by its own hash as a sentinel.
    The sentinel is parsed as the second element only if the text is a single well-formed value.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    tail = F.slice(F.from_json(wrapped, "array<string>", STRICT_OPTIONS), 2, 2)
    return text.isNotNull() & text.rlike(r"^\s*\{") & tail.eqNullSafe(F.array(sentinel))


def extract_outer_braces(text: Column) -> Column:
    """Extract the substring from the first ``{`` to the last ``}``; empty if there is no match."""
    return F.regexp_extract(text, r"(?s)^[^{]*+(\{.*\})", 1)


def shape(text: Column) -> Column:
    """Truncate simple scalar values so JSON strings with the same structure compare equal.

    Preserves keys, value types and whether the text is valid JSON.
    """
    return F.regexp_replace(text, _PLAIN_VALUE, ":$1")


def raw_members(json_object: Column, inside: str | None = None) -> Column:
    """Parse the members of a valid JSON object, or of the object nested under the key ``inside``.

    Members are returned in reverse order because the last duplicate key wins. Returns null if the
    object does not exist. String literals are prefixed with a marker before parsing so
    :func:`string_member` and :func:`typed_members` can distinguish them from other types. Store the
    result in its own column: it is referenced several times and should be parsed only once.
    """
    text = (
        json_object if inside is None else extract_member_literal(json_object, inside)
    )
    marked = F.regexp_replace(text, _STRING_LITERAL, f'"{_STRING_MARKER}$1"')
    return F.reverse(
        F.map_entries(F.from_json(marked, "map<string, string>", STRICT_OPTIONS))
    )


def string_member(members: Column, key: Column) -> Column:
    """Look up a decoded string in :func:`raw_members` by exact key; null if absent or non-string."""
    position = F.array_position(members["key"], F.concat(F.lit(_STRING_MARKER), key))
    return _strip_string_marker(F.get(members, (position - 1).cast("int"))["value"])


def typed_members(members: Column) -> Column:
    """Convert :func:`raw_members` to ``array<struct<name, json_type, text>>``, deduplicated by key.

    ``text`` is the decoded value for string members and null for all other types.
    """
    deduped = F.filter(
        members,
        lambda member, i: F.array_position(members["key"], member["key"]) == i + 1,
    )
    return F.transform(
        deduped,
        lambda member: F.struct(
            _strip_string_marker(member["key"]).alias("name"),
            _json_type(member["value"]).alias("json_type"),
            _strip_string_marker(member["value"]).alias("text"),
        ),
    )


def extract_member_literal(json_object: Column, key: str) -> Column:
    """Extract the raw JSON value of the last ``key`` in a valid object; null if absent or null.

    Only whitespace outside strings is removed. Spark's parser would also normalise numbers and
    escapes, so each string and number is first wrapped in a string to preserve its original form.
    """

    def unwrap_scalars(value: Column) -> Column:
        content = F.regexp_replace(value, r'"|(\\.)', "$1")
        nested = string_or_json(F.concat(F.lit('"'), content, F.lit('"')))
        return F.when(value.rlike(r"^[\[{]"), nested).otherwise(value)

    escaped = F.regexp_replace(json_object, r'["\\]', r"\\$0")
    wrapped = F.regexp_replace(escaped, _ESCAPED_SCALAR, '"$0"')
    values = F.reverse(F.map_values(F.from_json(wrapped, "map<string, string>")))
    position = F.array_position(F.reverse(F.json_object_keys(json_object)), key)
    return let(F.get(values, (position - 1).cast("int")), unwrap_scalars)


def string_or_json(written: Column) -> Column:
    """Decode a JSON string literal, returning any other JSON value unchanged."""
    decoded = F.from_json(F.concat(F.lit("["), written, F.lit("]")), "array<string>")[0]
    return F.when(written.startswith('"'), decoded).otherwise(written)


def _strip_string_marker(value: Column) -> Column:
    return F.when(
        value.startswith(_STRING_MARKER),
        F.substr(value, F.lit(len(_STRING_MARKER) + 1)),
    )


def _json_type(value: Column) -> Column:
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(_STRING_MARKER), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"^-?[0-9]+$"), "integer")
        .otherwise("fraction")
    )
