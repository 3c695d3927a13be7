"""Join Spark jobs and stages to the platform job runs that launched them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.functions.links import short_workspace_name, task_link
from meterwell.functions.times import HOUR_MS
from meterwell.operators.enrichment import with_workspace_and_cluster
from meterwell.operators.joins import lookup_large
from meterwell.operators.snapshots import first_per_key
from meterwell.plans.billing.job_spend import aggregate_run_costs
from meterwell.plans.billing.pricing import read_job_costs
from meterwell.plans.job_runs.runs import read_latest_runs, task_fields
from meterwell.plans.spark_apps import work
from meterwell.sources.tables import read_table

_TASK_RUN_KEY = ["workspace_id", "job_id", "task_run_id"]
_EFFICIENCY_METRICS = (
    "executor_run_time",
    "jvm_gc_time",
    "input_bytes",
    "disk_bytes_spilled",
)


def spark_jobs_by_task_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed Spark jobs with their launching task run, its job run and a task link."""
    task_entries = (
        read_latest_runs(spark, data_dir)
        .select(
            "*",
            F.posexplode(task_fields("run_id", "task_key")).alias("position", "task"),
        )
        .selectExpr(
            "workspace_id",
            "job_id",
            "run_id",
            "run_name",
            "position",
            "task.task_key",
            "task.run_id AS task_run_id",
        )
        .filter("task_run_id IS NOT NULL")
    )
    task_runs = first_per_key(task_entries, _TASK_RUN_KEY, ["run_id", "position"])
    jobs = work.read_jobs(spark, data_dir).filter(
        "duration IS NOT NULL AND job_id IS NOT NULL"
    )
    resources = read_table(spark, data_dir, "resource_list")
    jobs_with_runs = lookup_large(jobs, task_runs, _TASK_RUN_KEY)
    return with_workspace_and_cluster(jobs_with_runs, resources).select(
        "app_id",
        "spark_job_id",
        "app_name",
        "description",
        F.expr("duration / 1000 AS duration_seconds"),
        "job_id",
        "task_run_id",
        "run_id",
        "run_name",
        "task_key",
        short_workspace_name().alias("workspace"),
        "cluster_name",
        task_link().alias("task_link"),
    )


def run_efficiency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job run's list cost with its stages' executor time, GC time, input and spill."""
    stage_launchers = work.get_stage_launchers(work.read_jobs(spark, data_dir)).filter(
        "job_id IS NOT NULL"
    )
    task_run_metrics = (
        lookup_large(
            work.read_stages(spark, data_dir), stage_launchers, work.STAGE_KEY, "inner"
        )
        .groupBy(*_TASK_RUN_KEY)
        .agg(
            F.count("*").alias("stages"),
            *(
                F.expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in _EFFICIENCY_METRICS
            ),
        )
    )
    task_runs = read_latest_runs(spark, data_dir).selectExpr(
        "workspace_id",
        "run_id",
        "job_id",
        "run_name",
        "explode(array_distinct(tasks.run_id)) AS task_run_id",
    )
    runs = (
        lookup_large(task_runs, task_run_metrics, _TASK_RUN_KEY, "inner")
        .groupBy("workspace_id", "run_id", "job_id", "run_name")
        .agg(*(F.sum(name).alias(name) for name in ("stages", *_EFFICIENCY_METRICS)))
    )
    costs = aggregate_run_costs(read_job_costs(spark, data_dir)).selectExpr(
        "workspace_id AS billed_workspace",
        "job_id AS billed_job",
        "run_id AS billed_run",
        "list_cost",
    )
    join_condition = (
        "workspace_id = billed_workspace AND string(job_id) = billed_job"
        " AND string(run_id) = billed_run"
    )
    return runs.join(costs, F.expr(join_condition), "left").selectExpr(
        *runs.columns,
        "list_cost",
        f"try_divide(double(list_cost), executor_run_time / {HOUR_MS}) AS cost_per_executor_hour",
    )
