"""Query registry used by the CLI to look up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillworks.queries import (
    churn_features,
    churn_models,
    crm,
    customers,
    dashboards,
    exports,
    ingestion,
    live,
    monitoring,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingestion,
    exports,
    monitoring,
    customers,
    warehouse,
    dashboards,
    churn_features,
    churn_models,
    crm,
    live,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
