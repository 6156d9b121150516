"""All reports and jobs, exposed as ``(spark, sf_dir) -> DataFrame`` functions.

``sf_dir`` is a read-only snapshot folder: either a lake root or a lake export. Jobs that write data run
against a scratch lake restored from the snapshot and return what they wrote there.

Queries that can be expressed in SQL are paired with equivalent DuckDB SQL; the tests compare the results.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def get_named_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by function name and ordered by module."""
    modules = [
        importlib.import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters) == ["spark", "sf_dir"]
    }
