"""Every job and report as a function of `(spark, data_dir)` that returns a DataFrame.

`data_dir` holds the input tables as `<table>.parquet` and is treated as read-only. A query that
writes data creates a working catalog under `spark.checkpoint.dir`, seeded with the input tables,
and reads its result back from there. To update a persistent catalog, call the job in
`repocatalog.plans` or `repocatalog.streaming` with that catalog's folder.

The `sql` folder holds equivalent DuckDB SQL for the relational queries. The tests compare the two
implementations.
"""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from repocatalog.queries import (
    housekeeping,
    listings,
    loading,
    people,
    raw_pages,
    reports,
    streams,
)

_MODULES = (
    listings,
    raw_pages,
    loading,
    housekeeping,
    reports,
    people,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of this package's query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def plain_sql() -> dict[str, str]:
    """Load the SQL statement of each query that has one, keyed by query name."""
    sql_files = sorted((files(__name__) / "sql").iterdir(), key=lambda path: path.name)
    return {
        path.name.removesuffix(".sql"): path.read_text("utf-8") for path in sql_files
    }
