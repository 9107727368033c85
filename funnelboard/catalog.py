"""Query discovery. A query is a function whose first two parameters are ``spark`` and ``data_dir``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

PACKAGES = ("plans", "jobs", "analytics", "quality", "streaming", "models")


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries keyed by name, in ``PACKAGES`` order."""
    queries = {}
    for package in (
        importlib.import_module(f"funnelboard.{name}") for name in PACKAGES
    ):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            queries |= get_module_queries(importlib.import_module(module_info.name))
    return queries


def get_module_queries(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the queries defined in ``module`` keyed by name, excluding imported ones."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
