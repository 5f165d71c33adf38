"""Registry of the built-in queries exposed by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.plans import (
    governance,
    ingestion,
    labelling,
    model_quality,
    models,
    operations,
    predictions,
    reporting,
    streams,
    vectors,
    whole_runs,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    whole_runs,
    ingestion,
    vectors,
    models,
    predictions,
    model_quality,
    labelling,
    governance,
    reporting,
    operations,
    streams,
)


def discover_queries() -> dict[str, Query]:
    """Return every public function defined in `QUERY_MODULES`, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_query_summary(query: Query) -> str:
    return inspect.getdoc(query).splitlines()[0]
