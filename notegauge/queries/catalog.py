"""Registry of all queries, for lookup by name at runtime."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from notegauge.queries import (
    daily,
    estimates,
    library,
    live,
    models,
    quality,
    trends,
    upkeep,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (daily, quality, upkeep, trends, library, estimates, models, live)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
