"""Registry of all jobs that run on a directory of tables, keyed by job name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.analytics import queries as analytics
from tillhouse.layers import queries as layers
from tillhouse.models import queries as models
from tillhouse.plans import queries as plans
from tillhouse.quality import queries as quality
from tillhouse.streaming import queries as streaming

# A query takes a SparkSession and a data directory; any additional parameters have defaults.
Query = Callable[..., DataFrame]

QUERIES: dict[str, Query] = {
    name: query
    for module in (plans, layers, quality, analytics, streaming, models)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
