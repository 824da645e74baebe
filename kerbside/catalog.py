"""Registry of all queries that run on a data directory, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from kerbside.plans.analysis import queries as analysis
from kerbside.plans.archive import queries as archive
from kerbside.plans.deliveries import queries as deliveries
from kerbside.plans.models import queries as models
from kerbside.plans.places import queries as places
from kerbside.plans.readings import queries as readings
from kerbside.plans.sheets import queries as sheets
from kerbside.plans.traffic import queries as traffic
from kerbside.plans.weekly import queries as weekly
from kerbside.streaming import queries as streaming

_MODULES = (
    weekly,
    deliveries,
    sheets,
    readings,
    traffic,
    archive,
    places,
    analysis,
    models,
    streaming,
)

# Each query takes a SparkSession and a data directory.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query_fn
    for module in _MODULES
    for name, query_fn in inspect.getmembers(module, inspect.isfunction)
    if query_fn.__module__ == module.__name__ and not name.startswith("_")
}
