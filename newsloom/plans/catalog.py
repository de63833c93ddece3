"""Registry of queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from newsloom.plans import (
    coverage,
    enrichment,
    ingest,
    inventory,
    learning,
    maintenance,
    messages,
    serving,
    streams,
)

_MODULES = (
    messages,
    ingest,
    streams,
    serving,
    enrichment,
    coverage,
    inventory,
    maintenance,
    learning,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
