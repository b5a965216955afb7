"""Look up the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from accesslens.queries import (
    audits,
    estimates,
    loading,
    logs,
    searches,
    store,
    streams,
    usage,
    wide,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the query modules' public functions that take `data_dir`, keyed by name."""
    return {
        name: function
        for module in (
            logs,
            loading,
            store,
            wide,
            searches,
            usage,
            audits,
            estimates,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
