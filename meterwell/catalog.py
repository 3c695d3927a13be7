"""Registry of the library's runnable queries, keyed by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from meterwell import plans, streaming

Query = Callable[..., DataFrame]


def _is_query(func: Callable) -> bool:
    """Check for a public, non-reader function that returns a DataFrame from `(spark, data_dir)`."""
    signature = inspect.signature(func)
    required = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    return (
        required == ["spark", "data_dir"]
        and signature.return_annotation == "DataFrame"
        and not func.__name__.startswith(("_", "read_"))
    )


@cache
def all_queries() -> dict[str, Query]:
    queries = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            functions = inspect.getmembers(module, inspect.isfunction)
            queries.update((name, func) for name, func in functions if _is_query(func))
    return dict(sorted(queries.items()))
