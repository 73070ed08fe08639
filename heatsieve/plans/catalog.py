"""Registry of built-in queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from heatsieve.plans import (
    analytics,
    application,
    audits,
    events,
    maintenance,
    stream_devices,
    stream_windows,
)

Query = Callable[..., DataFrame]

_QUERY_MODULES = (
    events,
    application,
    stream_windows,
    stream_devices,
    audits,
    maintenance,
    analytics,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def requires_work_dir(query: Query) -> bool:
    """Return whether the query takes a `work_dir` for persisting data."""
    return "work_dir" in inspect.signature(query).parameters
