"""Predefined queries that run the library's jobs on a directory of datasets.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Any data it writes goes to a new
scratch folder. Where the result can be expressed in plain SQL, a ``*_SQL`` constant follows the
query; it is written for DuckDB, and the tests compare the two results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the query functions in this package, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__, f"{__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module_info.name and _is_query(function):
                queries[name] = function
    return queries


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        not function.__name__.startswith("_")
        and list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
