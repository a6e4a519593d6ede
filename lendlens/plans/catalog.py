"""Query catalog for looking up and running queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lendlens.plans import (
    evaluation,
    explanation,
    exploration,
    features,
    incremental,
    ingestion,
    monitoring,
    preparation,
    scoring,
    training,
)
from lendlens.streaming import queries as streams

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    ingestion,
    features,
    exploration,
    preparation,
    training,
    evaluation,
    scoring,
    explanation,
    monitoring,
    incremental,
    streams,
)


def discover_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
