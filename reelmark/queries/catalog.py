"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelmark.queries import (
    analytics,
    ingestion,
    layers,
    learning,
    quality,
    recovery,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules."""
    return {
        name: function
        for module in (
            ingestion,
            layers,
            recovery,
            upkeep,
            quality,
            analytics,
            streams,
            learning,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
