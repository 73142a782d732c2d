"""Registry of queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barmill.queries import (
    archives,
    cells,
    curated,
    landing,
    market,
    models,
    raw,
    series,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            archives,
            cells,
            curated,
            landing,
            market,
            models,
            raw,
            series,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
