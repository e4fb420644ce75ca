"""Registry of the queries that run on a directory of Parquet tables, keyed by name."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "cdc",
    "fraud",
    "lifecycle",
    "quality",
    "monitoring",
    "reports",
    "streaming",
    "models",
)

Query = Callable[..., DataFrame]
"""Takes the session and the source directory, then optional arguments such as ``warehouse``."""


def queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module."""
    modules = [
        importlib.import_module(f"tellerlake.{package}.queries") for package in PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
