"""Job entry points: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` contains the read-only input tables defined in ``airstate.sources.inputs``. Jobs that
write data return results read back from a store. The store is temporary unless ``root`` is given;
rerunning a job with the same root and inputs is idempotent.

Where a result can be specified exactly, a ``<QUERY>_SQL`` constant next to the function holds a
DuckDB reference query over the same tables. Only tests run this SQL, to verify the results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return this package's public functions that take ``(spark, data_dir)``, keyed by name."""
    queries = {}
    for module in pkgutil.iter_modules(__path__, prefix=f"{__name__}."):
        functions = inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        for name, function in functions:
            parameters = list(inspect.signature(function).parameters)
            if parameters[:2] == ["spark", "data_dir"] and not name.startswith("_"):
                queries[name] = function
    return queries
