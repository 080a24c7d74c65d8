"""Look up built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starloom.queries import (
    analytics,
    changes,
    deliveries,
    learning,
    model,
    quality,
    refreshes,
    steps,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (
            refreshes,
            model,
            deliveries,
            quality,
            changes,
            analytics,
            streams,
            learning,
            steps,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
