"""Look up the built-in queries and their SQL equivalents by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from termloom.queries import (
    analysis,
    core,
    estimates,
    matrix,
    models,
    retrieval,
    saved,
    streams,
    text,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    core,
    saved,
    text,
    matrix,
    upkeep,
    analysis,
    retrieval,
    streams,
    estimates,
    models,
)


def all_queries() -> dict[str, Query]:
    """Return all functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
    }


def sql_of(query: Query) -> str | None:
    """Return the DuckDB statement equivalent to ``query``, or None if there is none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
