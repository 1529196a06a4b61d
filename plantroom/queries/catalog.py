"""Registry of predefined queries for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from plantroom.queries import (
    batch,
    faults,
    hierarchy,
    live,
    models,
    quality,
    recovery,
    reports,
    rollups,
    streams,
    upserts,
    usage,
)

Query = Callable[[SparkSession, str], DataFrame]

_PIPELINE_MODULES = (batch, streams, recovery, upserts, live)
_ANALYTICS_MODULES = (reports, rollups, usage, hierarchy, faults, quality, models)


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by ``<module>.<function>``."""
    return {
        f"{module.__name__.rpartition('.')[2]}.{name}": member
        for module in (*_PIPELINE_MODULES, *_ANALYTICS_MODULES)
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }
