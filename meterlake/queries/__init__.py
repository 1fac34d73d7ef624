"""Predefined queries. Each takes a Spark session and the path of a landing area, and returns a DataFrame.

A query that needs stored tables builds them in its own temporary lake, under `spark.checkpoint.dir`, and leaves
the landing area untouched. To work on a persistent lake, call the jobs in `meterlake.jobs` and `meterlake.streaming`.
"""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

TOPICS = (
    "ingestion",
    "masters",
    "usage",
    "quality",
    "anomalies",
    "customers",
    "profiles",
    "streams",
    "operations",
)


def get_queries_by_name() -> dict[str, Callable]:
    """Return all queries, keyed by function name."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: query
        for module in modules
        for name, query in public_functions(module).items()
    }


def public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in a module, excluding imported ones."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: query
        for name, query in functions
        if query.__module__ == module.__name__ and name[0] != "_"
    }
