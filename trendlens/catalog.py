"""Query discovery for the command-line interface."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = ("plans", "audits", "reports", "streaming", "sketches", "models")


@cache
def named_queries() -> dict[str, Query]:
    """Return the functions whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    queries = {}
    for package_name in _QUERY_PACKAGES:
        package = importlib.import_module(f"trendlens.{package_name}")
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for _, function in inspect.getmembers(module, inspect.isfunction):
                parameters = list(inspect.signature(function).parameters)
                if function.__module__ == module_info.name and parameters[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    queries[function.__name__] = function
    return queries
