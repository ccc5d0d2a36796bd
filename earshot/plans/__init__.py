"""Named queries. Each is a function ``(spark, data_dir)`` that runs a job or report on stored tables.

``data_dir`` is a read-only export or warehouse directory containing ``<table>.parquet`` for each table.
Queries that write take the output location as an additional argument, which defaults to a new
directory under ``spark.checkpoint.dir``.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from earshot.plans import genres, history, legacy, models, networks, reports, streams

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return all queries keyed by name, in topic order."""
    return {
        name: member
        for module in (history, genres, legacy, reports, networks, streams, models)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
