"""Discover the library's queries: functions that take ``(spark, data_dir)`` and return a DataFrame."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from cellcast import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions of all batch and streaming ``queries`` modules and the ``steps`` package, by name."""
    queries = {}
    module_iters = (
        pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
        for package in (plans, streaming)
    )
    for module in chain.from_iterable(module_iters):
        if module.name.endswith(".queries") or ".steps." in module.name:
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            queries |= {
                name: f
                for name, f in functions
                if f.__module__ == module.name and not name.startswith("_")
            }
    return queries
