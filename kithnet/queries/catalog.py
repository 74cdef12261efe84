"""Registry of queries and their SQL definitions, keyed by query name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kithnet.queries import (
    accounts,
    ages,
    friendships,
    loads,
    merges,
    models,
    network,
    publications,
    reports,
    requests,
    streams,
    traversals,
)

QUERY_MODULES = (
    reports,
    loads,
    friendships,
    ages,
    requests,
    network,
    merges,
    accounts,
    publications,
    streams,
    traversals,
    models,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if inspect.getmodule(function) is module and not name.startswith("_")
}

SQL_DEFINITIONS: dict[str, str] = {
    name: sql
    for name, function in QUERIES.items()
    if (sql := getattr(inspect.getmodule(function), f"{name.upper()}_SQL", None))
}
