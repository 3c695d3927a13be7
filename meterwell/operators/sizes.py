"""DataFrame size estimates that do not require running the query."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Approximate ratio of a join's hash table size to Spark's estimate for rows from compressed files.
IN_MEMORY_FACTOR = 32


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for `df`. For a plain table, this is its total file size."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def count_input_files(df: DataFrame) -> int:
    """Count the input files of `df` without fetching their paths into Python."""
    return len(df._jdf.inputFiles())


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated in-memory size is within the session's broadcast threshold."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return estimate_size_bytes(df) * IN_MEMORY_FACTOR <= threshold


def hint_merge_unless_small(
    df: DataFrame, judged_by: DataFrame | None = None
) -> DataFrame:
    """Add a sort-merge join hint to `df` unless it is small enough to broadcast.

    Spark compares the compressed size with its broadcast threshold. Without the hint, it would
    build a hash table many times that size on the driver, and rebuild it for every join.

    Args:
        judged_by: The wide table that `df` is projected from, whose size is checked instead. Spark
            assumes all columns compress equally, so it greatly underestimates key columns in a
            table with many constant columns.
    """
    is_small = is_broadcastable(df if judged_by is None else judged_by)
    return df if is_small else df.hint("merge")
