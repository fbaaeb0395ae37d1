"""Registry of the built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillroll.queries import (
    baskets,
    estimates,
    executive,
    history,
    ingest,
    insights,
    loading,
    marts,
    patterns,
    planning,
    streams,
)

Query = Callable[..., DataFrame]

MODULES = (
    ingest,
    loading,
    marts,
    executive,
    patterns,
    insights,
    history,
    planning,
    baskets,
    streams,
    estimates,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}


def get_query_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL for the query, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
