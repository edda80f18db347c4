"""Predefined queries. Each takes a Spark session and a data directory, and returns a DataFrame.

See `unspent.sources.parquet` for the data directory layout. A query that writes tables or files uses its own scratch
directory. To keep the output, call the job in `unspent.plans` or `unspent.streaming` with a permanent target.

Most queries have a matching `_SQL` constant with a DuckDB reference implementation, written for clarity
rather than performance. The tests check each query against its reference.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return every query in this package, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__):
        module = importlib.import_module(f"{__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public_definition = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_public_definition and list(
                inspect.signature(function).parameters
            ) == ["spark", "data_dir"]:
                queries[name] = function
    return queries
