"""Registry of the predefined queries, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickguard.plans import (
    blocking,
    detection,
    detectors,
    feed,
    learning,
    streams,
    traffic,
    tuning,
    windows,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name and in pipeline order."""
    return {
        name: function
        for module in (
            feed,
            windows,
            detection,
            detectors,
            streams,
            blocking,
            tuning,
            traffic,
            learning,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
