"""Look up predefined queries by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from rosterflow.queries import delivery, identity, ingestion, staging, store, warehouse

Query = Callable[[SparkSession, str], DataFrame]


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in a module, in definition order."""
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return all predefined queries, keyed by name."""
    modules = (staging, delivery, ingestion, store, warehouse, identity)
    return {
        name: query
        for module in modules
        for name, query in get_public_functions(module).items()
    }


def find_query(name: str) -> Query:
    """Return the named query, or raise ``ValueError`` listing the available names."""
    queries = get_all_queries()
    if name not in queries:
        raise ValueError(f"there is no query {name}; choose from {', '.join(queries)}")
    return queries[name]
