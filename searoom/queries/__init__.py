"""Predefined queries over a data directory, each a function ``(spark, data_dir) -> DataFrame``.

The directory contains ``ais_reports.parquet`` and, for some queries, additional tables. Queries
that depend on thresholds accept ``settings``. Queries that write tables accept ``output_dir``,
which defaults to a temporary directory that exists for the lifetime of the application.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from searoom.queries import (
    collisions,
    encounters,
    files,
    models,
    pairs,
    quality,
    tracks,
    traffic,
)

QUERY_MODULES = (collisions, files, quality, tracks, pairs, encounters, traffic, models)


def catalogue() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_")
    }
