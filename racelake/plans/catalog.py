"""Registry for looking up query functions by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from racelake.plans import (
    fetching,
    forecasts,
    ingestion,
    lake_upkeep,
    lap_records,
    race_reports,
    service_stages,
    session_records,
    session_reports,
    session_stages,
    stream_replays,
    typed_tables,
)

MODULES = (
    fetching,
    ingestion,
    lap_records,
    session_records,
    lake_upkeep,
    typed_tables,
    race_reports,
    session_reports,
    forecasts,
    stream_replays,
    service_stages,
    session_stages,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
