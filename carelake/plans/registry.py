"""Registry of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from carelake.plans.ingest import queries as ingest
from carelake.plans.ml import queries as ml
from carelake.plans.quality import queries as quality
from carelake.plans.reporting import queries as reporting
from carelake.plans.retrieval import queries as retrieval
from carelake.plans.streams import queries as streams
from carelake.plans.versions import queries as versions
from carelake.plans.warehouse import queries as warehouse

QueryFunction = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    ingest,
    warehouse,
    quality,
    reporting,
    versions,
    ml,
    retrieval,
    streams,
)


def discover_queries() -> dict[str, QueryFunction]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
