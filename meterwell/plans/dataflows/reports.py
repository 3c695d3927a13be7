"""Reports over the full dataflow event log: open updates, durations, throughput and quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.functions.links import short_update_id, short_workspace_name, update_link
from meterwell.functions.times import utc_date
from meterwell.operators.enrichment import with_workspace
from meterwell.plans.billing.pricing import read_priced_usage, usage_totals
from meterwell.plans.dataflows.folds import (
    filter_completed_updates,
    explode_expectations,
    read_completed_flows,
    read_updates,
)
from meterwell.sources.tables import read_table


def open_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return updates that have a creation event but no terminal event, with a link to each."""
    updates_df = read_updates(spark, data_dir).filter(
        "creation_ms IS NOT NULL AND completion_ms IS NULL"
    )
    return with_workspace(
        updates_df, read_table(spark, data_dir, "resource_list")
    ).select(
        "update_id",
        "workspace_id",
        short_workspace_name().alias("workspace"),
        "pipeline_id",
        "pipeline_name",
        short_update_id().alias("short_update"),
        "creation_ms",
        F.col("status").alias("state"),
        update_link().alias("update_link"),
    )


def update_duration_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily update completions, failures and mean duration by workspace and dataflow."""
    return (
        filter_completed_updates(read_updates(spark, data_dir))
        .withColumn("completion_date", utc_date("completion_ms"))
        .groupBy("workspace_id", "pipeline_name", "completion_date")
        .agg(
            F.count("*").alias("updates"),
            F.expr("count_if(status = 'FAILED') AS failed_updates"),
            F.expr("avg(duration) / 1000 AS mean_seconds"),
        )
    )


def flow_throughput_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flow's mean queue time, output rows and backlog over completed executions."""
    return (
        read_completed_flows(spark, data_dir)
        .groupBy("workspace_id", "pipeline_name", "flow_name")
        .agg(
            F.count("*").alias("executions"),
            F.expr("avg(queue_duration) / 1000 AS mean_queue_seconds"),
            F.avg("num_output_rows").alias("mean_output_rows"),
            F.avg("backlog_bytes").alias("mean_backlog_bytes"),
        )
    )


def expectation_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute failure rates for data quality expectations with at least one failed record."""
    return (
        explode_expectations(read_completed_flows(spark, data_dir))
        .groupBy("workspace_id", "pipeline_name", "flow_name", "name", "dataset")
        .agg(
            F.count("*").alias("checks"),
            F.expr("count_if(failed_records > 0) AS failing_checks"),
            F.sum("passed_records").alias("passed_records"),
            F.sum("failed_records").alias("failed_records"),
        )
        .filter("failing_checks > 0")
        .withColumn(
            "failed_percent",
            F.expr("try_divide(100 * failed_records, passed_records + failed_records)"),
        )
    )


def update_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each update's usage, list cost and outcome, to show the cost of failed updates."""
    costs_df = (
        read_priced_usage(spark, data_dir)
        .groupBy(F.col("usage_metadata.dlt_update_id").alias("update_id"))
        .agg(*usage_totals())
    )
    return (
        read_updates(spark, data_dir)
        .join(costs_df, "update_id", "left")
        .select(
            "update_id",
            "workspace_id",
            "pipeline_id",
            "pipeline_name",
            "status",
            "duration",
            *(
                F.zeroifnull(name).alias(name)
                for name in ("records", "quantity", "list_cost")
            ),
        )
    )
