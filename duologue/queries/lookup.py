"""Registry of built-in queries, used by the CLI to look them up by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from duologue.queries import (
    behaviour,
    catalog,
    cohort,
    ingest,
    local_tree,
    models,
    objects,
    shards,
    stereo,
    streams,
)

_MODULES = (
    catalog,
    cohort,
    objects,
    ingest,
    shards,
    local_tree,
    stereo,
    behaviour,
    models,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
