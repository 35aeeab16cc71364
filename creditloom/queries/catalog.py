"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from creditloom.queries import (
    applications,
    behavior,
    cashflow,
    forecasts,
    loans,
    mart,
    models,
    risk,
    runs,
    scores,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    behavior,
    loans,
    scores,
    risk,
    models,
    applications,
    cashflow,
    forecasts,
    mart,
    runs,
)


def all_queries() -> dict[str, Query]:
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
