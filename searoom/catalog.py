"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans",
    "exports",
    "sources",
    "feed",
    "tracks",
    "encounters",
    "traffic",
    "incremental",
    "streaming",
    "models",
)


def all_queries() -> dict[str, Query]:
    """Discover the public functions taking (spark, data_dir) in each package's `queries` module."""
    modules = (import_module(f"searoom.{package}.queries") for package in _PACKAGES)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }
