"""Aggregate the points that fall within ranges, without a range join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwell.functions.times import floor_to
from meterwell.operators.ordered import nearest, running, total
from meterwell.session import checkpoint_dataframe


def count_points_in_ranges(
    ranges_df: DataFrame, points_df: DataFrame, keys: Sequence[str], block_width: int
) -> DataFrame:
    """Count the points in each owner's ranges and find the first one.

    Args:
        ranges_df: `keys`, an `owner` of any type, and inclusive integer bounds `low` and `high`.
        points_df: `keys`, an integer position `at`, and a `detail` that breaks ties on position.
        block_width: The span of positions that one task sorts for one key.

    Returns `owner`, `points` and `first`, a struct of `at` and `detail` that is null if no point
    matches. Ranges that are reversed or have a null bound or key are ignored.

    Uses a sweep line: range endpoints are sorted together with the points. A range's count is the
    number of points at or after its start minus those after its end, so the work stays linear
    regardless of how the ranges overlap.
    """
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    endpoints_df = ranges_df.filter(f"{keys_not_null} AND low <= high").selectExpr(
        *keys, "owner", "high", "stack(2, low, 1, high + 1, -1) AS (at, sign)"
    )
    point_counts_df = (
        points_df.filter(f"{keys_not_null} AND at IS NOT NULL")
        .groupBy(*keys, "at")
        .agg(
            F.count("*").alias("points"), F.min(F.struct("at", "detail")).alias("first")
        )
    )
    cumulative_df = running(
        checkpoint_dataframe(
            endpoints_df.unionByName(point_counts_df, allowMissingColumns=True)
        ),
        {"points_onwards": total("points"), "next_point": nearest("first")},
        keys=keys,
        order=["at", "points"],
        block=floor_to("at", block_width),
        backwards=True,
    )
    return (
        cumulative_df.filter("sign IS NOT NULL")
        .groupBy("owner")
        .agg(
            F.expr("sum(sign * points_onwards) AS points"),
            F.expr("min(next_point) FILTER (WHERE next_point.at <= high) AS first"),
        )
    )
