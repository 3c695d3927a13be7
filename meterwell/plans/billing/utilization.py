"""Cluster cost compared with worker CPU utilization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.functions.money import total_cost
from meterwell.functions.times import HOUR_MS, epoch_hour, floor_to, utc_date
from meterwell.operators.enrichment import with_cluster
from meterwell.plans.billing.pricing import read_priced_usage
from meterwell.plans.spark_apps.resource_reports import host_samples
from meterwell.sources.tables import read_tables


def cluster_utilization_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily list cost and worker CPU utilization per cluster, to find oversized clusters.

    Both are first aggregated by clock hour, with usage assigned to the hour in which it starts.
    `unused_cost` is the idle share of the cost of hours with CPU samples, and `unsampled_cost` is
    the cost of unmonitored hours, which have no samples.
    """
    responses, resources = read_tables(
        spark, data_dir, "api_responses", "resource_list"
    )
    billed_hour = epoch_hour("usage_start_time").cast("long") * HOUR_MS
    hourly_costs = (
        read_priced_usage(spark, data_dir)
        .filter("usage_metadata.cluster_id != ''")
        .groupBy("usage_metadata.cluster_id", billed_hour.alias("hour_ms"))
        .agg(total_cost("list_cost").alias("cost"))
    )
    hourly_cpu = (
        host_samples(responses)
        .filter("node_role = 'worker'")
        .groupBy("cluster_id", floor_to("sample_ms", HOUR_MS).alias("hour_ms"))
        .agg(F.avg("cpu_percent").alias("load"))
    )
    daily_stats = (
        hourly_costs.join(hourly_cpu.hint("merge"), ["cluster_id", "hour_ms"], "left")
        .groupBy("cluster_id", utc_date("hour_ms").alias("usage_date"))
        .agg(
            F.count("*").alias("billed_hours"),
            F.count("load").alias("sampled_hours"),
            total_cost("cost").alias("list_cost"),
            total_cost(F.expr("IF(load IS NULL, cost, NULL)")).alias("unsampled_cost"),
            F.avg("load").alias("mean_cpu_percent"),
            F.expr("sum(double(cost) * (1 - load / 100)) AS unused_cost"),
        )
    )
    return with_cluster(daily_stats, resources).select(
        "cluster_id", "cluster_name", *daily_stats.columns[1:]
    )
