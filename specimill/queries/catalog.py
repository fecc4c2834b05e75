"""Catalog of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from specimill.queries import (
    archives,
    biodiversity,
    discovery,
    feed,
    indexing,
    interpretation,
    predictions,
    quality,
    records,
    streams,
)

_QUERY_MODULES = (
    indexing,
    archives,
    records,
    interpretation,
    feed,
    quality,
    discovery,
    biodiversity,
    streams,
    predictions,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
