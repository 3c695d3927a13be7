"""Health, load and latency reports for completed SQL queries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.functions.links import query_link
from meterwell.functions.times import (
    HOUR_MS,
    MINUTE_MS,
    bucket_start,
    floor_to,
    timedelta_to_ms,
)
from meterwell.operators.enrichment import with_warehouse, with_workspace
from meterwell.operators.ranking import top_n_per_group
from meterwell.plans.sql_queries.feed import read_ended_queries
from meterwell.sources.tables import read_table

# Query text previews are truncated to this many characters.
PREVIEW_LENGTH = 100


def query_health_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count queries per workspace by status, plus those that spilled, shuffled, pruned or queued."""
    conditions = {
        "finished": "status = 'FINISHED'",
        "failed": "status = 'FAILED'",
        "canceled": "status = 'CANCELED'",
        "spilling": "metrics.spill_to_disk_bytes > 0",
        "shuffling": "metrics.network_sent_bytes > 0",
        "pruning": "metrics.pruned_bytes > 0 OR metrics.pruned_files_count > 0",
        "overload_queued": "metrics.overloading_queue_start_timestamp > 0",
    }
    return (
        read_ended_queries(spark, data_dir)
        .groupBy("workspace_id")
        .agg(
            F.count("*").alias("queries"),
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in conditions.items()
            ),
        )
    )


# Per-query SQL expressions that are summed into per-minute totals.
MINUTE_METRICS = {
    "queries": "1L",
    "finished": "IF(status = 'FINISHED', 1L, 0L)",
    "failed": "IF(status = 'FAILED', 1L, 0L)",
    "timed": "nvl2(duration, 1L, 0L)",
    "total_duration": "coalesce(duration, 0L)",
}


def end_minute() -> Column:
    return bucket_start("query_end_time_ms", MINUTE_MS).alias("minute_start")


def compute_minute_rates(totals: DataFrame, group_col: str) -> DataFrame:
    """Compute throughput, error rate and mean latency from the summed `MINUTE_METRICS`."""
    return totals.selectExpr(
        group_col,
        "minute_start",
        "queries",
        "finished / 60 AS finished_per_second",
        "100 * failed / queries AS error_percent",
        "try_divide(total_duration, timed) / 1000 AS mean_seconds",
    )


def query_rate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return throughput, error rate and mean latency per workspace for each minute with queries."""
    totals = (
        read_ended_queries(spark, data_dir)
        .groupBy("workspace_id", end_minute())
        .agg(
            *(F.expr(f"sum({expr}) AS {name}") for name, expr in MINUTE_METRICS.items())
        )
    )
    return compute_minute_rates(totals, "workspace_id")


def query_text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate executions, failures, latency and spill by query text, truncated as in events."""
    spill_col = "metrics.spill_to_disk_bytes"
    return (
        read_ended_queries(spark, data_dir)
        .groupBy("query_text")
        .agg(
            F.count("*").alias("executions"),
            F.count_if("is_error").alias("failures"),
            F.expr(
                "100 * count_if(status != 'FINISHED') / count(*) AS unfinished_percent"
            ),
            F.expr("avg(duration) / 1000 AS mean_seconds"),
            F.expr(
                f"avg({spill_col}) FILTER (WHERE {spill_col} > 0) AS mean_spill_bytes"
            ),
        )
    )


def query_load_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly executions and total duration, separately by warehouse name and by user."""
    hourly_totals = (
        read_ended_queries(spark, data_dir)
        .groupBy(
            "warehouse_id",
            "user_name",
            bucket_start("query_end_time_ms", HOUR_MS).alias("hour_start"),
        )
        .agg(F.count("*").alias("executions"), F.sum("duration").alias("duration"))
    )
    return (
        with_warehouse(hourly_totals, read_table(spark, data_dir, "resource_list"))
        .selectExpr(
            "*",
            "stack(2, 'warehouse', warehouse_name, 'user', user_name) AS (facet, facet_value)",
        )
        .groupBy("facet", "facet_value", "hour_start")
        .agg(
            F.sum("executions").alias("executions"),
            F.expr("coalesce(sum(duration), 0) / 1000 AS total_seconds"),
        )
    )


def query_worst_lists(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Return three top-N rankings: most spill, most shuffle, fewest rows returned per row read."""
    scores_expr = """stack(3,
        'spill', double(metrics.spill_to_disk_bytes),
        'shuffle', double(metrics.network_sent_bytes),
        'row_ratio', IF(metrics.rows_read_count > 0,
            100D * metrics.rows_produced_count / metrics.rows_read_count, NULL)
    ) AS (listing, score)"""
    scored_queries = (
        read_ended_queries(spark, data_dir)
        .selectExpr(
            "query_id", "workspace_id", "warehouse_id", "query_text", scores_expr
        )
        .filter("IF(listing = 'row_ratio', score IS NOT NULL, score > 0)")
    )
    sort_key = F.expr("IF(listing = 'row_ratio', score, -score)")
    worst_queries = top_n_per_group(
        scored_queries, ["listing"], [sort_key, "query_id"], limit
    )
    return with_workspace(
        worst_queries, read_table(spark, data_dir, "resource_list")
    ).select(
        "listing",
        "place",
        "query_id",
        "score",
        F.expr(
            f"IF(listing = 'row_ratio', left(query_text, {PREVIEW_LENGTH}), query_text)"
        ).alias("query_text"),
        query_link().alias("query_link"),
    )


def query_lookback_misses(
    spark: SparkSession,
    data_dir: str,
    interval: timedelta = timedelta(minutes=1),
    lag: timedelta = timedelta(seconds=5),
    lookback: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Return the queries missed when polling with `lookback`, and the lookback each would need.

    Exactly one poll is responsible for a query: the first whose lagged window contains its end
    time. That poll misses the query if it started before the poll's lookback window.
    """
    interval_ms = timedelta_to_ms(interval)
    due_poll = (
        floor_to(F.col("query_end_time_ms") + timedelta_to_ms(lag), interval_ms)
        + interval_ms
    )
    return (
        read_ended_queries(spark, data_dir)
        .withColumn("due_poll_ms", due_poll)
        .filter(f"due_poll_ms - query_start_time_ms > {timedelta_to_ms(lookback)}")
        .selectExpr(
            "query_id",
            "workspace_id",
            "warehouse_id",
            "duration",
            "due_poll_ms",
            "(due_poll_ms - query_start_time_ms + 999) div 1000 AS needed_lookback_seconds",
        )
    )


def approx_query_latency(
    spark: SparkSession, data_dir: str, accuracy: int = 2000
) -> DataFrame:
    """Estimate latency percentiles per warehouse and overall, with rank error `1 / accuracy`."""
    return (
        read_ended_queries(spark, data_dir)
        .filter("duration IS NOT NULL")
        .rollup("warehouse_id")
        .agg(
            F.expr("IF(grouping(warehouse_id) = 0, 'warehouse', 'all') AS scope"),
            F.count("*").alias("queries"),
            F.max("duration").alias("max_duration"),
            F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy).alias(
                "percentiles"
            ),
        )
        .filter("queries > 0")
        .selectExpr(
            "scope",
            "warehouse_id",
            "queries",
            "max_duration",
            "percentiles[0] AS p50_duration",
            "percentiles[1] AS p90_duration",
            "percentiles[2] AS p99_duration",
        )
    )
