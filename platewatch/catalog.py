"""Every ready-made query by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "sources",
    "plans",
    "quality",
    "analytics",
    "incremental",
    "streaming",
    "models",
)


def discover_queries() -> dict[str, Query]:
    """The public functions of each package's `queries` module. Each takes a session and a data folder."""
    modules = [import_module(f"platewatch.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
