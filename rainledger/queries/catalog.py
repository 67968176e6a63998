"""Registry of the built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rainledger.queries import (
    audits,
    coverage,
    loading,
    modelling,
    rainfall,
    repair,
    spatial,
    stations,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    loading,
    audits,
    stations,
    repair,
    coverage,
    rainfall,
    spatial,
    modelling,
    streams,
)


def all_queries() -> dict[str, Query]:
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
