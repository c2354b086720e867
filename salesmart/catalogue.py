"""Query registry built from the public functions of the ``queries`` modules."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from salesmart.history import queries as history
from salesmart.models import queries as models
from salesmart.plans import queries as plans
from salesmart.quality import queries as quality
from salesmart.reports import queries as reports
from salesmart.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all queries by name. Each maps a session and an input directory to a DataFrame."""
    return {
        name: function
        for module in (plans, quality, history, reports, streaming, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
