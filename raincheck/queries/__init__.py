"""Predefined jobs and reports. Each takes a SparkSession and the input table directory, and returns a DataFrame.

If a ``warehouse`` directory is also given, a query reads the tables that jobs have stored there instead of the
corresponding inputs, and writes its own tables there. Otherwise it reads the inputs and writes to the shared scratch
space. Input tables are never modified.

Each module has a companion ``<module>_sql`` with equivalent DuckDB queries for the tests, where SQL can express them.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from raincheck.queries import (
    activity,
    catalog,
    effects,
    events,
    models,
    places,
    profiles,
    steps,
    streams,
    upkeep,
    weather,
)

MODULES = (
    events,
    profiles,
    catalog,
    places,
    activity,
    weather,
    upkeep,
    effects,
    models,
    streams,
    steps,
)


def by_name() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries (the public functions defined in ``MODULES``), keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
