"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Where a result can be specified exactly, a `<NAME>_SQL` constant next to the query provides a simple
reference implementation in DuckDB SQL. The tests compare each query with its reference SQL.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starshelf.queries import (
    basics,
    boards,
    estimates,
    jobs,
    models,
    products,
    reviewers,
    streams,
    trends,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    boards,
    basics,
    jobs,
    trends,
    products,
    reviewers,
    estimates,
    models,
    streams,
)


def get_query_catalog() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the reference SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
