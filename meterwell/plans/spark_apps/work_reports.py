"""Reports on Spark jobs, stages and tasks: open jobs, durations, skew and final statuses."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.functions.times import spark_time_ms
from meterwell.operators.joins import lookup_large
from meterwell.operators.ranking import top
from meterwell.operators.snapshots import get_latest_snapshots
from meterwell.plans.spark_apps import work
from meterwell.sources.tables import read_table


def open_spark_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return submitted Spark jobs that have no end time in any snapshot.

    Job IDs can be reused, so the submission time is part of the grouping key.
    """
    snapshots = read_table(spark, data_dir, "spark_jobs")
    snapshots = work.with_parsed_times(snapshots, "submission", "completion")
    snapshot_struct = (
        "struct(app_name, cluster_id, description, polled_at AS last_polled_at)"
    )
    return (
        snapshots.filter(
            f"submission_ms IS NOT NULL AND NOT {work.is_invalid_time('completion')}"
        )
        .groupBy(*work.SPARK_JOB_KEY, "submission_ms")
        .agg(
            F.count("completion_ms").alias("ends"),
            F.expr(f"max_by({snapshot_struct}, polled_at) AS newest"),
        )
        .filter("ends = 0")
        .select(*work.SPARK_JOB_KEY, "submission_ms", "newest.*")
    )


def spark_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed jobs, stages and tasks by application name and final status.

    A skipped stage is counted once a job that references it has completed.
    """
    jobs = work.read_jobs(spark, data_dir)
    stages = work.read_stages(spark, data_dir)
    completed_jobs = jobs.filter("duration IS NOT NULL")
    completed_job_stages = (
        work.explode_job_stages(completed_jobs).select(*work.STAGE_KEY).distinct()
    )
    completed_entities = [
        ("job", completed_jobs),
        ("stage", work.filter_completed_stages(stages)),
        (
            "stage",
            lookup_large(
                stages.filter("is_skipped"),
                completed_job_stages,
                work.STAGE_KEY,
                "left_semi",
            ),
        ),
        (
            "task",
            work.explode_stage_tasks(stages, "app_name").filter(
                "completion_ms IS NOT NULL"
            ),
        ),
    ]
    status_dfs = (
        df.selectExpr("app_name", f"'{entity}' AS entity", "status")
        for entity, df in completed_entities
    )
    return (
        reduce(DataFrame.unionByName, status_dfs)
        .groupBy("app_name", "entity", "status")
        .agg(F.count("*").alias("completions"))
    )


def stage_time_by_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean stage, executor, GC and task time by application and job description.

    Task arrays are aggregated within each stage row, so they are never shuffled.
    """
    completed_tasks = F.filter(
        work.task_fields("status", "launch_time", "duration"),
        lambda task: F.lower(task["status"]).isin(*work.TERMINAL_TASK_STATUSES)
        & spark_time_ms(task["launch_time"]).isNotNull(),
    )
    task_totals = F.aggregate(
        completed_tasks,
        F.expr("struct(0L AS ended, 0L AS duration)"),
        lambda acc, task: F.struct(
            (acc["ended"] + 1).alias("ended"),
            (acc["duration"] + F.coalesce(task["duration"], F.lit(0))).alias(
                "duration"
            ),
        ),
    )
    stages = work.get_latest_stages(
        read_table(spark, data_dir, "spark_stages"), tasks=task_totals
    )
    return (
        work.filter_completed_stages(stages)
        .groupBy("app_name", "description")
        .agg(
            F.count("*").alias("stages"),
            F.expr("avg(duration) / 1000 AS mean_stage_seconds"),
            F.expr(
                "avg(coalesce(executor_run_time, 0)) / 1000 AS mean_executor_run_seconds"
            ),
            F.expr("avg(coalesce(jvm_gc_time, 0)) / 1000 AS mean_gc_seconds"),
            F.expr("coalesce(sum(tasks.ended), 0) AS tasks"),
            F.expr(
                "try_divide(sum(tasks.duration), sum(tasks.ended)) / 1000 AS mean_task_seconds"
            ),
        )
    )


def slowest_spark_work(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Return the slowest completed jobs, stages and tasks, up to `limit` of each."""
    jobs = work.read_jobs(spark, data_dir)
    stages = work.read_stages(spark, data_dir)
    tasks = work.explode_stage_tasks(
        stages, *work.STAGE_ATTEMPT_KEY, "app_name", "description"
    )
    candidates = {
        "job": (jobs.filter("duration IS NOT NULL"), "submission_ms"),
        "stage": (work.filter_completed_stages(stages), "first_task_launched_ms"),
        "task": (tasks.filter("completion_ms IS NOT NULL"), "launch_ms"),
    }
    sort_order = [F.desc("duration"), "app_id", *work.WORK_IDS, "start_ms", "status"]
    ranked_dfs = []
    for entity, (df, start_column) in candidates.items():
        projected_df = df.selectExpr(
            "app_id",
            "app_name",
            "description",
            *work.work_id_exprs(df),
            f"{start_column} AS start_ms",
            "coalesce(duration, 0) AS duration",
            "status",
        )
        slowest_df = top(projected_df, sort_order, limit)
        ranked_dfs.append(
            slowest_df.selectExpr(f"'{entity}' AS entity", "place", "* EXCEPT (place)")
        )
    return reduce(DataFrame.unionByName, ranked_dfs)


def stage_task_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stage's task skew, along with its slowest successful task and that task's executor.

    Skew is the ratio of maximum to median duration among successful tasks. Task arrays are sorted
    within each stage row, so they are never shuffled.
    """
    # Structs sort field by field, so the `by_` fields sort by descending duration with nulls last.
    sorted_tasks_expr = """sort_array(transform(
        filter(tasks, task -> lower(task.status) = 'success' AND task.duration IS NOT NULL),
        task -> struct(
            -task.duration AS by_duration, task.duration AS duration,
            task.task_id IS NULL AS by_id, task.task_id AS task_id,
            task.executor_id IS NULL AS by_executor, task.executor_id AS executor_id)))"""
    summaries = (
        read_table(spark, data_dir, "spark_stages")
        .withColumn(
            "tasks", work.task_fields("status", "duration", "task_id", "executor_id")
        )
        .selectExpr("*", f"{sorted_tasks_expr} AS ranked")
        .selectExpr(
            *work.STAGE_ATTEMPT_KEY,
            "polled_at",
            "bigint(array_size(ranked)) AS tasks",
            "get(ranked, 0) AS slowest",
            "get(ranked, (array_size(ranked) - 1) div 2).duration AS upper_middle",
            "get(ranked, array_size(ranked) div 2).duration AS lower_middle",
        )
    )
    return (
        get_latest_snapshots(summaries, work.STAGE_ATTEMPT_KEY)
        .filter("tasks >= 2")
        .withColumn("median_duration", F.expr("upper_middle / 2 + lower_middle / 2"))
        .selectExpr(
            *work.STAGE_ATTEMPT_KEY,
            "tasks",
            "median_duration",
            "slowest.duration AS max_duration",
            "try_divide(slowest.duration, median_duration) AS skew",
            "slowest.task_id AS slowest_task_id",
            "slowest.executor_id AS slowest_executor_id",
        )
    )
