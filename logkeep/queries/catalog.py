"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from logkeep.queries import (
    audit,
    history,
    ingest,
    maintenance,
    monitoring,
    purge,
    segments,
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (history, purge, segments, maintenance, ingest, monitoring, audit)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
