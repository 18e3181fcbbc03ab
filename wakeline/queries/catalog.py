"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wakeline.queries import (
    cleaning,
    ingest,
    learned,
    patterns,
    reports,
    spatial,
    streams,
)
from wakeline.sinks.tables import overwrite_table

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (ingest, cleaning, patterns, streams, reports, spatial, learned)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def save_query(spark: SparkSession, name: str, data_dir: str, output: str) -> DataFrame:
    """Run the built-in query `name` on the tables in `data_dir` and write the result to `output/NAME`."""
    if name not in QUERIES:
        raise ValueError(
            f"there is no query {name!r}; choose from {', '.join(sorted(QUERIES))}"
        )
    return overwrite_table(QUERIES[name](spark, data_dir), f"{output}/{name}")
