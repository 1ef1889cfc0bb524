"""Registry of predefined queries by name. Each takes a SparkSession and an input directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from leadflume.analytics import queries as analytics
from leadflume.audit import lineage, readings, workings
from leadflume.facts import queries as facts
from leadflume.models import queries as models
from leadflume.plans import queries as plans
from leadflume.reports import queries as reports

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        facts,
        reports,
        analytics,
        plans,
        models,
        lineage,
        readings,
        workings,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def get_query_summary(name: str) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(QUERIES[name]).splitlines()[0]
