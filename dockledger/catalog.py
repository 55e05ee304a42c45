"""Catalog of queries by name. A query takes a SparkSession and a data directory, and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

AREAS = (
    "sources",
    "plans",
    "quality",
    "alerts",
    "jobs",
    "drills",
    "incremental",
    "streaming",
    "estimates",
    "models",
)


def discover_queries(package: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in a package's ``queries`` module, keyed by name."""
    module = import_module(f"dockledger.{package}.queries")
    functions = {
        name: obj for name, obj in vars(module).items() if inspect.isfunction(obj)
    }
    return {
        name: func
        for name, func in functions.items()
        if func.__module__ == module.__name__ and name[0] != "_"
    }


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the queries from all packages, keyed by name."""
    return {
        name: query
        for package in AREAS
        for name, query in discover_queries(package).items()
    }
