"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from presstrace.plans import (
    features,
    intake,
    loads,
    models,
    pressing,
    production,
    profiles,
    sensors,
    serving,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_TOPICS = (
    intake,
    profiles,
    features,
    loads,
    serving,
    sensors,
    pressing,
    production,
    models,
    streams,
)

# Every public function defined in a topic module is registered as a query.
QUERIES: dict[str, Query] = {
    name: member
    for module in _TOPICS
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}

# DuckDB reference SQL for each query that can be expressed in SQL.
STATEMENTS: dict[str, str] = {
    name.removesuffix("_SQL").lower(): member
    for module in _TOPICS
    for name, member in vars(module).items()
    if name.endswith("_SQL")
}
