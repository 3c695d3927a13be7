"""Exact percentiles for groups too large to fit in one task's memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwell.operators.joins import skew_join


def narrow_to_percentile(
    df: DataFrame,
    keys: Sequence[str],
    value_expr: str,
    fraction: float,
    output_col: str,
    accuracy: int = 20_000,
) -> DataFrame:
    """Add a low-cardinality `output_col` with the same exact percentile per key as `value_expr`.

    Spark's exact `percentile` keeps every distinct value of a group in memory. Here a mergeable
    sketch first bounds the percentile of each large group, and values are clamped to those bounds.
    This preserves ranks within the bounds and leaves at most about `8 / accuracy` of the group's
    values distinct. Groups with fewer than `2 * accuracy` values are left unchanged, because the
    sketch's margin would be less than the two ranks that interpolation needs.
    """
    margin = 3 / accuracy
    bound_fractions = [max(0.0, fraction - margin), min(1.0, fraction + margin)]
    df = df.withColumns(
        {
            "_group": F.struct(F.lit(0).alias("_all"), *keys),
            output_col: F.expr(value_expr).cast("double"),
        }
    )
    bounds_df = (
        df.groupBy("_group")
        .agg(
            F.count(output_col).alias("_values"),
            F.percentile_approx(output_col, bound_fractions, accuracy).alias(
                "_bracket"
            ),
        )
        .filter(F.col("_values") >= 2 * accuracy)
    )
    clamped = F.expr(
        f"CASE WHEN `{output_col}` < _bracket[0] THEN _bracket[0]"
        f" WHEN `{output_col}` > _bracket[1] THEN _bracket[1] ELSE `{output_col}` END"
    )
    return (
        skew_join(df, bounds_df, ["_group"])
        .withColumn(output_col, clamped)
        .drop("_group", "_values", "_bracket")
    )
