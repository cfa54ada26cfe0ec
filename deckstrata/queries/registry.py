"""Registry for looking up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from deckstrata.queries import (
    changes,
    checks,
    flows,
    layers,
    models,
    play_styles,
    profiles,
    reports,
    slices,
    spawn_graph,
    storage,
    streams,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    storage,
    layers,
    warehouse,
    flows,
    profiles,
    checks,
    reports,
    play_styles,
    slices,
    changes,
    streams,
    spawn_graph,
    models,
)


def get_all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
