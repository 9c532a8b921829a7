"""Catalog of predefined jobs, keyed by name for the CLI."""

import inspect
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from glyphtide.plans import (
    analytics,
    datasets,
    ingestion,
    monitoring,
    registry,
    scoring,
    streams,
    training,
)

JOBS: Mapping[str, Callable[[SparkSession, str], DataFrame]] = {
    name: job
    for module in (
        ingestion,
        monitoring,
        analytics,
        datasets,
        training,
        scoring,
        registry,
        streams,
    )
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}
