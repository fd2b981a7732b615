"""Predefined queries. Each takes a Spark session and a directory of raw tables, and returns a flat DataFrame.

Queries that write tables use a new workspace under ``spark.checkpoint.dir``. To choose the output location,
call the underlying job in ``storecast.plans`` or ``storecast.streaming``.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from storecast.queries import benchmarks, features, models


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every query in this package, keyed by name."""
    return {
        name: query
        for module in (
            features,
            benchmarks,
            models,
        )
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
