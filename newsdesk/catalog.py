"""Registry of all queries by name, used by the CLI and by tests that cover every query."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from newsdesk.models import queries as models
from newsdesk.operators import queries as operators
from newsdesk.plans import queries as plans
from newsdesk.reports import queries as reports
from newsdesk.sources import queries as sources
from newsdesk.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (sources, operators, plans, streaming, reports, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
