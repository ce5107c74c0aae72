"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripwatch.queries import (
    anomalies,
    cleaning,
    estimates,
    jobs,
    metrics,
    profiles,
    quality,
    reports,
    tables,
)

MODULES = (
    jobs,
    tables,
    cleaning,
    quality,
    profiles,
    metrics,
    anomalies,
    estimates,
    reports,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def describe_queries() -> str:
    """List each query's name, followed by the first line of its docstring."""
    summaries = {
        name: (query.__doc__ or "").partition("\n")[0]
        for name, query in QUERIES.items()
    }
    return "\n".join(f"{name}\n    {summary}" for name, summary in summaries.items())
