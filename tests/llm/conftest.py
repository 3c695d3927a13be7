from __future__ import annotations

from collections.abc import Callable, Iterable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = """row document node first kept lines words start size block score label draw key host
    n_lines copy_no count offset turn name end token window url outcome ends a.b""".split()


@pytest.fixture
def cluttered() -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds passthrough columns, which operators must not read or drop."""
    return lambda df: df.withColumns(
        {
            name: F.lit(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


@pytest.fixture
def documents(spark, cluttered) -> Callable[[Iterable], DataFrame]:
    """Return a factory that builds documents from texts (IDs start at 0) or (ID, text) pairs."""

    def build_documents(texts: Iterable) -> DataFrame:
        rows = [
            text if isinstance(text, tuple) else (n, text)
            for n, text in enumerate(texts)
        ]
        return cluttered(
            spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
        )

    return build_documents
