"""Registry of queries by name. A query runs a job or report on a snapshot and returns its result."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakeprep.catalog import queries as catalog
from lakeprep.lake import queries as lake
from lakeprep.landing import queries as landing
from lakeprep.models import queries as models
from lakeprep.movies import queries as movies
from lakeprep.profiles import queries as profiles
from lakeprep.streaming import queries as streaming
from lakeprep.syncs import queries as syncs

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (profiles, landing, syncs, catalog, lake, movies, streaming, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def run_query(spark: SparkSession, name: str, snapshot: str) -> DataFrame:
    """Run a named query on a snapshot, writing its outputs to scratch space."""
    return QUERIES[name](spark, snapshot)
