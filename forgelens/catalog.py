"""Registry of named queries. Each takes a SparkSession and an archive directory, and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from forgelens.analytics import queries as analytics
from forgelens.collection import queries as collection
from forgelens.exploration import queries as exploration
from forgelens.forecast import queries as forecast
from forgelens.plans import queries as plans
from forgelens.quality import queries as quality
from forgelens.streaming import queries as streaming
from forgelens.warehouse import queries as warehouse


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    return {
        name: function
        for module in (
            collection,
            exploration,
            quality,
            warehouse,
            plans,
            analytics,
            forecast,
            streaming,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
