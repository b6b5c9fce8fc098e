"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from closebook.queries import (
    indicators,
    ingestion,
    loading,
    market,
    models,
    reports,
    streams,
    warehouse,
)

_MODULES = (ingestion, loading, warehouse, indicators, market, reports, streams, models)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
