"""Reports on executor, cache and node usage over time, built from raw API responses."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.functions.times import (
    HOUR_MS,
    bucket_start,
    epoch_ms,
    floor_to,
    timedelta_to_ms,
)
from meterwell.operators.enrichment import with_cluster
from meterwell.operators.ordered import with_previous_row
from meterwell.plans.spark_apps.samples import HOST_FIELDS, IS_HOST_SAMPLE
from meterwell.sources.responses import explode_entry_fields, parse_body
from meterwell.sources.tables import read_table, read_tables

FIVE_MINUTES = timedelta(minutes=5)

# Maps each delta column to its cumulative executor counter.
COUNTERS = {
    "duration_delta": "totalDuration",
    "gc_delta": "totalGCTime",
    "tasks_delta": "completedTasks",
    "input_delta": "totalInputBytes",
    "shuffle_read_delta": "totalShuffleRead",
    "shuffle_write_delta": "totalShuffleWrite",
}


def _poll_bucket(width: timedelta) -> Column:
    return bucket_start(epoch_ms("polled_at"), timedelta_to_ms(width)).alias(
        "bucket_start"
    )


def executor_counter_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delta of each executor counter since the previous sample.

    Unlike cumulative counters, deltas can be summed and averaged. For the first sample, or when a
    counter decreases because of a reset, the delta is the counter's current value.
    """
    samples = explode_entry_fields(
        read_table(spark, data_dir, "api_responses"),
        "executors",
        "entry.id AS executor_id",
        *(
            f"coalesce(entry.{counter}, 0) AS {counter}"
            for counter in COUNTERS.values()
        ),
    )
    return with_previous_row(
        samples,
        list(COUNTERS.values()),
        keys=["app_id", "executor_id"],
        order=["polled_at", "response_id", "entry_index"],
        block=floor_to(epoch_ms("polled_at"), HOUR_MS),
    ).selectExpr(
        "response_id",
        "entry_index",
        "app_id",
        "executor_id",
        "polled_at",
        *(
            f"{counter} - IF({counter} >= previous.{counter}, previous.{counter}, 0) AS {name}"
            for name, counter in COUNTERS.items()
        ),
    )


def executor_memory_series(
    spark: SparkSession, data_dir: str, bucket: timedelta = FIVE_MINUTES
) -> DataFrame:
    """Return mean and peak storage memory per executor and time bucket."""
    samples = explode_entry_fields(
        read_table(spark, data_dir, "api_responses"),
        "executors",
        "entry.id AS executor_id",
        "coalesce(entry.memoryUsed, 0) AS memory_used",
    )
    return samples.groupBy(
        "app_id", "app_name", "executor_id", _poll_bucket(bucket)
    ).agg(
        F.count("*").alias("samples"),
        F.avg("memory_used").alias("mean_memory_used"),
        F.max("memory_used").alias("max_memory_used"),
    )


def rdd_memory_series(
    spark: SparkSession, data_dir: str, bucket: timedelta = FIVE_MINUTES
) -> DataFrame:
    """Return mean memory usage per time bucket for each cached RDD and each of its blocks."""
    rdds = explode_entry_fields(
        read_table(spark, data_dir, "api_responses"),
        "rdds",
        "coalesce(entry.id, 0) AS rdd_id",
        "entry.name AS rdd_name",
        """array_prepend(
            transform(coalesce(entry.partitions, array()), block -> struct(
                'partition' AS sample, block.blockName AS block_name, block.memoryUsed AS used)),
            struct('rdd' AS sample, string(NULL) AS block_name, entry.memoryUsed AS used)
        ) AS readings""",
    )
    return (
        rdds.selectExpr("*", "inline(readings)")
        .groupBy(
            "sample", "app_id", "rdd_id", "rdd_name", "block_name", _poll_bucket(bucket)
        )
        .agg(
            F.count("*").alias("samples"),
            F.expr("avg(coalesce(used, 0)) AS mean_memory_used"),
        )
    )


def app_resource_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of executors ever active and partitions ever cached, per app."""
    parsed_bodies = {
        endpoint: F.when(F.col("endpoint") == endpoint, parse_body(endpoint))
        for endpoint in ("executors", "rdds")
    }
    # Prepend a null so that explode keeps applications whose responses are valid but empty.
    explode_expr = """explode(array_prepend(coalesce(
        transform(executors, executor -> IF(executor.isActive AND executor.id IS NOT NULL,
            struct('executor' AS kind, 0L AS rdd_id, '' AS rdd_name, executor.id AS name), NULL)),
        flatten(transform(rdds, rdd -> transform(coalesce(rdd.partitions, array()), block ->
            struct('partition' AS kind, coalesce(rdd.id, 0) AS rdd_id, rdd.name AS rdd_name,
                block.blockName AS name))))
    ), NULL)) AS seen"""
    return (
        read_table(spark, data_dir, "api_responses")
        .filter(F.col("endpoint").isin(*parsed_bodies))
        .withColumns(parsed_bodies)
        .selectExpr(
            "app_id",
            "struct(polled_at, response_id, app_name) AS response",
            explode_expr,
        )
        .groupBy("app_id", "seen")
        .agg(F.max("response").alias("response"))
        .groupBy("app_id")
        .agg(
            F.max("response")["app_name"].alias("app_name"),
            F.expr("count_if(seen.kind = 'executor') AS active_executors"),
            F.expr("count_if(seen.kind = 'partition') AS cached_partitions"),
        )
    )


def host_samples(responses: DataFrame) -> DataFrame:
    """Return CPU samples that have a timestamp and a `node_role` of `driver` or `worker`."""
    return explode_entry_fields(responses, "hosts", *HOST_FIELDS).filter(IS_HOST_SAMPLE)


def node_cpu_series(
    spark: SparkSession, data_dir: str, bucket: timedelta = FIVE_MINUTES
) -> DataFrame:
    """Return mean CPU usage per time bucket for each cluster's Spark driver and worker nodes."""
    responses, resources = read_tables(
        spark, data_dir, "api_responses", "resource_list"
    )
    node_usage = (
        host_samples(responses)
        .withColumn("bucket_start", bucket_start("sample_ms", timedelta_to_ms(bucket)))
        .groupBy("cluster_id", "hostname", "node_role", "bucket_start")
        .agg(
            F.count("*").alias("samples"),
            F.avg("cpu_percent").alias("mean_cpu_percent"),
        )
    )
    return with_cluster(node_usage, resources).select(
        "cluster_id",
        "cluster_name",
        "hostname",
        "node_role",
        "bucket_start",
        "samples",
        "mean_cpu_percent",
    )
