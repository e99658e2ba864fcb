"""Predefined queries over a directory of warehouse tables. Each takes (spark, sf_dir).

Queries that can be expressed in SQL are paired with a DuckDB reference statement, and the tests
compare their results. Queries that write output use a new subdirectory of the shared directory.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    module_names = (
        f"{__name__}.{module.name}" for module in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in map(importlib.import_module, module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "sf_dir"]
        and name[0] != "_"
    }
