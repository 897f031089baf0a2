"""Named queries: functions of ``(spark, data_dir)`` that run an operator or job on a data directory.

Jobs write to a new path in the shared directory, and the query returns their output. Queries that
can be expressed in SQL have an equivalent DuckDB statement named ``<NAME>_SQL``; the tests compare
the two results.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "preparation",
    "exports",
    "profiles",
    "text",
    "features",
    "splits",
    "training",
    "scoring",
    "evaluation",
    "streams",
    "estimates",
)


def get_named_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module_name}")
        for module_name in _QUERY_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
