"""Running aggregates and lag values per key, without sorting a whole key in one task.

A plain window shuffles all rows of a key to one task. Here each key's rows are split into ordered
blocks, such as hours or ranges of line numbers. Window functions run within each block, and only
the per-block aggregates are sorted per key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwell.session import checkpoint_dataframe


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate of `value` whose partial results over two row ranges can be merged.

    `merge` takes the result of the range closer to the current row first. A `positional` aggregate
    depends on row order.
    """

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column | str, Column | str], Column]
    positional: bool = False


def total(value: Column | str) -> MergeableAggregate:
    return MergeableAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def greatest(value: Column | str) -> MergeableAggregate:
    return MergeableAggregate(value, F.max, F.greatest)


def nearest(value: Column | str) -> MergeableAggregate:
    """Build an aggregate that returns the last non-null value seen so far."""
    return MergeableAggregate(
        value, partial(F.last, ignorenulls=True), F.coalesce, positional=True
    )


def running(
    rows: DataFrame,
    aggregates: Mapping[str, MergeableAggregate],
    *,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    backwards: bool = False,
    inclusive: bool = True,
    summarised_from: DataFrame | None = None,
) -> DataFrame:
    """Add a column for each of `aggregates` holding its running value per key.

    Args:
        keys: Partition columns, which must not contain nulls.
        block: An expression that is non-decreasing in `order`. `with_global_position` generates
            one for any DataFrame.
        backwards: Aggregate from each key's last row to its first.
        inclusive: Whether to include the current row.
        summarised_from: A DataFrame that is cheaper to compute than `rows` and yields the same
            per-block aggregates.
    """
    direction, last_by = (F.desc, F.min_by) if backwards else (F.asc, F.max_by)

    def aggregate_block(agg: MergeableAggregate) -> Column:
        if not agg.positional:
            return agg.aggregate(agg.value)
        return last_by(agg.value, F.when(F.isnotnull(agg.value), F.struct(*order)))

    preceding_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy(direction("_block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = (
        (rows if summarised_from is None else summarised_from)
        .groupBy(*keys, block.alias("_block"))
        .agg(*(aggregate_block(agg).alias(name) for name, agg in aggregates.items()))
        .select(
            *keys,
            "_block",
            *(
                agg.aggregate(name)
                .over(preceding_blocks_window)
                .alias(f"_carried_{name}")
                for name, agg in aggregates.items()
            ),
        )
        .filter(" OR ".join(f"_carried_{name} IS NOT NULL" for name in aggregates))
    )

    block_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*map(direction, order))
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    within_block_df = rows.withColumn("_block", block).withColumns(
        {
            name: agg.aggregate(agg.value).over(block_window)
            for name, agg in aggregates.items()
        }
    )
    return (
        within_block_df.join(carryover_df, [*keys, "_block"], "left")
        .withColumns(
            {
                name: agg.merge(name, f"_carried_{name}")
                for name, agg in aggregates.items()
            }
        )
        .drop("_block", *(f"_carried_{name}" for name in aggregates))
    )


def with_global_position(
    rows: DataFrame, order: Sequence[str], drop: Sequence[str] = ()
) -> DataFrame:
    """Sort rows globally and add their `position` and an evenly sized `block`.

    Use `drop` for columns that are only needed for sorting. Block boundaries come from sampling,
    so the result is checkpointed to keep them stable across later reads and retries.
    """
    positioned_df = rows.orderBy(*order).withColumns(
        {"block": F.spark_partition_id(), "position": F.monotonically_increasing_id()}
    )
    return checkpoint_dataframe(positioned_df.drop(*drop))


def with_previous_row(
    rows: DataFrame,
    columns: Sequence[str],
    *,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
) -> DataFrame:
    """Add a `previous` struct with `columns` from the key's preceding row, null on its first row.

    `order` must be unique within a key and `block` must be non-decreasing in it. Only the first
    and last row of each block are shuffled to one task per key; the rest stay partitioned by block.
    """
    values = F.struct(*columns)
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    boundary_window = Window.partitionBy(*keys, "_inner_block").orderBy(*order)
    return (
        rows.withColumn("_block", block)
        .withColumns(
            {
                "previous": F.lag(values).over(block_window),
                "_next": F.lead("_block").over(block_window),
            }
        )
        .withColumn("_inner_block", F.expr("IF(previous IS NOT NULL, _next, NULL)"))
        .withColumn(
            "previous", F.coalesce("previous", F.lag(values).over(boundary_window))
        )
        .drop("_block", "_next", "_inner_block")
    )
