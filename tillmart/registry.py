"""Registry of built-in queries: the public functions of each package's ``queries`` module."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = ("landing", "plans", "star", "reports", "quality", "analytics", "models")


def all_queries() -> dict[str, Query]:
    """Return queries by name. Each takes a session and a history folder and returns a DataFrame."""
    modules = [
        importlib.import_module(f"tillmart.{package}.queries") for package in PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
