"""Registry of built-in queries. Each takes a SparkSession and a directory of source tables."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = (
    "plans quality analytics learning streaming sources operators functions".split()
)


def discover_queries() -> dict[str, Query]:
    """Return the public ``(spark, data_dir)`` functions of each ``queries`` module, by name."""
    modules = (
        import_module(f"barmart.{package}.queries") for package in _QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
