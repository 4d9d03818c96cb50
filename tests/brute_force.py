"""Brute-force reference implementations used to verify the Spark algorithms."""

import json
import unicodedata
from collections import Counter
from collections.abc import Iterable

import numpy as np

from tests.support import connect_duckdb
from watchgrain.plans.sql_parts import profiles_cte, viewing_cte


def table(folder: str, sql: str) -> list[tuple]:
    with connect_duckdb(folder) as connection:
        return connection.sql(sql).fetchall()


def keyword_counts(folder: str) -> Counter:
    rows = table(folder, "SELECT keyword FROM search_log WHERE keyword IS NOT NULL")
    return Counter(keyword for (keyword,) in rows)


def viewing_shares(folder: str) -> dict[str, np.ndarray]:
    positive_duration_cte = viewing_cte(
        "SELECT log_date, _source.* FROM content_log WHERE _source.total_duration > 0"
    )
    query = f"""WITH {positive_duration_cte}, {profiles_cte("contract")}
        SELECT contract, [coalesce(t, 0) FOR t IN [television, movies, sports, kids, entertainment]]
        FROM profiles WHERE contract NOT NULL AND taste <> ''"""
    return {
        contract: np.divide(durations, sum(durations))
        for contract, durations in table(folder, query)
    }


def match_key(text: str) -> str:
    normalized = unicodedata.normalize("NFD", text).lower().replace("đ", "d")
    return "".join(char for char in normalized if unicodedata.category(char)[0] in "LN")


def bounded_edit_distance(a: str, b: str, max_distance: int) -> int | None:
    """Return the Levenshtein distance, or None if it exceeds ``max_distance``."""
    # Each extra character, and each character missing from the other string, costs one edit.
    if abs(len(a) - len(b)) > max_distance or len(set(a).difference(b)) > max_distance:
        return None
    return next(
        (n for n in range(max_distance + 1) if _within_edit_distance(a, b, n)), None
    )


def nearest_title(keyword: str, title_keys: dict[str, str]) -> tuple[int, str] | None:
    key = match_key(keyword)
    max_distance = 2 if len(key) >= 5 else 0
    candidates = [
        (bounded_edit_distance(key, title_key, max_distance), title)
        for title, title_key in title_keys.items()
        if key
    ]
    return min((pair for pair in candidates if pair[0] is not None), default=None)


def connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components.update(
            dict.fromkeys(components[a] | components[b], components[a] | components[b])
        )
    return components


def leader(counts: dict) -> str:
    return min(counts, key=lambda name: (-counts[name], name))


def parse_json_object(text: str) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _within_edit_distance(a: str, b: str, max_distance: int) -> bool:
    if a == b:
        return True
    if max_distance == 0 or abs(len(a) - len(b)) > max_distance:
        return False
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    return any(
        _within_edit_distance(x, y, max_distance - 1)
        for x, y in ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    )
