"""Registry of predefined queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from watchgrain.plans import (
    audience,
    backfills,
    customers,
    estimates,
    genres,
    keywords,
    predictions,
    profiles,
    quality,
    spelling,
    trends,
)

_MODULES = (
    profiles,
    quality,
    audience,
    keywords,
    spelling,
    genres,
    trends,
    customers,
    backfills,
    estimates,
    predictions,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in _MODULES
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}
