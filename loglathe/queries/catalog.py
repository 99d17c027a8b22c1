"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from loglathe.queries import (
    live,
    log_management,
    operations,
    parsing,
    processing,
    reprocessing,
    servers,
    storage,
    traffic,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in `module`, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_queries() -> dict[str, Query]:
    """Return the queries from all query modules, keyed by name."""
    modules = (
        parsing,
        processing,
        traffic,
        servers,
        operations,
        log_management,
        storage,
        reprocessing,
        live,
    )
    return {
        name: query
        for module in modules
        for name, query in discover_queries(module).items()
    }
