"""Top-N ranking. Each task keeps its local top rows, so only those are shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwell.settings import require

# A top-N result ends up in a single task, so larger limits are rejected.
MAX_TOP_N = 100_000


def top(df: DataFrame, order: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the first `limit` rows by `order`, numbered from 1 in the `place` column."""
    require(
        limit <= MAX_TOP_N,
        f"a top list has at most {MAX_TOP_N} places; ask for all rows",
    )
    top_df = df.orderBy(*order).limit(limit)
    return top_df.withColumn("place", F.row_number().over(Window.orderBy(*order)))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in the `place` column.

    Spark pushes the limit below the shuffle only up to a configured threshold. A larger limit is
    rejected because it would shuffle every row of a group to one task.
    """
    conf_key = "spark.sql.optimizer.windowGroupLimitThreshold"
    if limit > int(df.sparkSession.conf.get(conf_key)):
        raise ValueError(f"raise {conf_key} to rank {limit} rows per group")
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)
