"""Warehouse peak concurrency and cost allocation by user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwell.functions.times import HOUR_MS, epoch_ms, floor_to, utc_date
from meterwell.operators.joins import lookup
from meterwell.plans.billing.pricing import get_covered_usage
from meterwell.plans.sql_queries.feed import read_ended_queries
from meterwell.session import checkpoint_dataframe
from meterwell.sources.tables import read_tables

_WAREHOUSE_HOUR_KEY = ["warehouse_id", "hour_ms"]


def warehouse_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each warehouse's daily peak concurrency and count of queries queued by overload.

    Uses a sweep line: each query contributes +1 at its start and -1 at its end. Running sums are
    computed within each hour, so only the hourly peaks and totals are sorted across hours. This
    splits a busy warehouse into one window partition per hour and avoids a self-join.
    """
    deltas = (
        read_ended_queries(spark, data_dir)
        .filter("warehouse_id IS NOT NULL AND query_start_time_ms < query_end_time_ms")
        .selectExpr(
            "warehouse_id",
            "metrics.overloading_queue_start_timestamp > 0 AS overloaded",
            "stack(2, query_start_time_ms, 1, query_end_time_ms, -1) AS (at_ms, step)",
        )
        .groupBy("warehouse_id", "at_ms")
        .agg(
            F.sum("step").alias("step"),
            F.expr("count_if(step = 1) AS queries"),
            F.expr("count_if(step = 1 AND overloaded) AS overload_queued"),
        )
        .withColumn("hour_ms", floor_to("at_ms", HOUR_MS))
    )
    count_aggs = [F.sum(name).alias(name) for name in ("queries", "overload_queued")]
    earliest_peak = F.expr(
        "max_by(struct(active, at_ms), struct(active, -at_ms)) FILTER (WHERE queries > 0) AS peak"
    )
    hour_window = Window.partitionBy(*_WAREHOUSE_HOUR_KEY).orderBy("at_ms")
    hourly_stats = (
        deltas.withColumn("active", F.sum("step").over(hour_window))
        .groupBy(*_WAREHOUSE_HOUR_KEY)
        .agg(F.sum("step").alias("step"), *count_aggs, earliest_peak)
    )
    warehouse_window = Window.partitionBy("warehouse_id").orderBy("hour_ms")
    active_at_hour_start = F.sum("step").over(warehouse_window) - F.col("step")
    return (
        hourly_stats.withColumns(
            {
                "active": active_at_hour_start + F.col("peak.active"),
                "at_ms": F.col("peak.at_ms"),
            }
        )
        .filter("queries > 0")
        .groupBy("warehouse_id", utc_date("hour_ms").alias("start_date"))
        .agg(*count_aggs, earliest_peak)
        .selectExpr(
            "* EXCEPT (peak)",
            "peak.active AS peak_concurrency",
            "peak.at_ms AS peak_ms",
        )
    )


def _aggregate_hourly_cost(usage: DataFrame, prices: DataFrame) -> DataFrame:
    return (
        get_covered_usage(usage.filter("usage_metadata.warehouse_id != ''"), prices)
        .groupBy(
            F.col("usage_metadata.warehouse_id").alias("warehouse_id"),
            floor_to(epoch_ms("usage_start_time"), HOUR_MS).alias("hour_ms"),
        )
        .agg(F.sum("list_cost").cast("double").alias("hour_cost"))
    )


def _aggregate_hourly_query_time(
    queries: DataFrame, hourly_cost: DataFrame
) -> DataFrame:
    """Sum query runtime in milliseconds per warehouse, hour and user.

    Queries are first clipped to their warehouse's billed time range. Hours outside it have no cost
    to allocate, and an unset start time would otherwise generate hours back to 1970.
    """
    billed_ranges = hourly_cost.groupBy("warehouse_id").agg(
        F.min("hour_ms").alias("billed_from"),
        (F.max("hour_ms") + HOUR_MS).alias("billed_until"),
    )
    hours = F.sequence(
        floor_to("from_ms", HOUR_MS), F.col("until_ms") - 1, F.lit(HOUR_MS)
    )
    return (
        lookup(
            queries.filter("query_start_time_ms IS NOT NULL"),
            billed_ranges,
            ["warehouse_id"],
            "inner",
        )
        .selectExpr(
            "warehouse_id",
            "user_name",
            "greatest(query_start_time_ms, billed_from) AS from_ms",
            "least(query_end_time_ms, billed_until) AS until_ms",
        )
        .filter("from_ms < until_ms")
        .withColumn("hour_ms", F.explode(hours))
        .groupBy(*_WAREHOUSE_HOUR_KEY, "user_name")
        .agg(
            F.expr(
                f"sum(least(until_ms, hour_ms + {HOUR_MS}) - greatest(from_ms, hour_ms))"
            ).alias("query_ms")
        )
    )


def warehouse_cost_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each warehouse's hourly cost to users in proportion to query time, summed per day.

    The cost of hours in which no query ran is reported as idle.
    """
    hourly_cost = checkpoint_dataframe(
        _aggregate_hourly_cost(
            *read_tables(spark, data_dir, "billing_usage", "list_prices")
        )
    )
    query_time = _aggregate_hourly_query_time(
        read_ended_queries(spark, data_dir), hourly_cost
    )
    hourly_total_ms = F.sum("query_ms").over(Window.partitionBy(*_WAREHOUSE_HOUR_KEY))
    user_shares = query_time.withColumn("share", F.col("query_ms") / hourly_total_ms)
    return (
        hourly_cost.join(user_shares, _WAREHOUSE_HOUR_KEY, "left")
        .groupBy(
            "warehouse_id",
            utc_date("hour_ms").alias("usage_date"),
            F.col("share").isNull().alias("is_idle"),
            "user_name",
        )
        .agg(
            F.expr("coalesce(sum(query_ms), 0) AS query_ms"),
            F.expr("sum(hour_cost * coalesce(share, 1)) AS list_cost"),
        )
    )
