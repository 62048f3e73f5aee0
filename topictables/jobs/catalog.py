"""Job discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from topictables.jobs import (
    audits,
    decoding,
    ingestion,
    models,
    monitoring,
    orders,
    registry,
    revenue,
    tables,
    topics,
)

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in (
            ingestion,
            decoding,
            topics,
            registry,
            tables,
            audits,
            revenue,
            orders,
            monitoring,
            models,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
