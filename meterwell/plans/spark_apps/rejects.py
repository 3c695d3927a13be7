"""Find and quarantine the Spark jobs, stages and tasks that feeds drop for invalid timestamps."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.functions.times import spark_time_ms
from meterwell.plans.spark_apps.work import (
    STAGE_ATTEMPT_KEY,
    is_invalid_time,
    read_jobs,
    read_stages,
    explode_stage_tasks,
    task_fields,
    work_id_exprs,
)
from meterwell.sources.store import Store

SPARK_TIME_REJECTS = "spark_time_rejects"

# Matches stages that ran and have valid timestamps.
IS_VALID_STAGE = f"NOT is_skipped AND first_task_launched_ms IS NOT NULL AND NOT {is_invalid_time('completion')}"


def _find_invalid_rows(
    df: DataFrame, entity: str, error_conditions: Mapping[str, str]
) -> DataFrame:
    """Return rows that match any of `error_conditions`, each with its first invalid column."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN struct('{column}' AS field, {column} AS raw_value)"
        for column, condition in error_conditions.items()
    )
    return (
        df.selectExpr("*", f"CASE {when_clauses} END AS fault")
        .filter("fault IS NOT NULL")
        .selectExpr(
            f"'{entity}' AS entity",
            "app_id",
            *work_id_exprs(df),
            "fault.*",
        )
    )


def find_invalid_jobs(jobs: DataFrame) -> DataFrame:
    error_conditions = {
        "submission_time": "submission_ms IS NULL",
        "completion_time": is_invalid_time("completion"),
    }
    return _find_invalid_rows(jobs, "job", error_conditions)


def find_invalid_stages(stages: DataFrame) -> DataFrame:
    """Return stages with unparseable timestamps.

    Stages that were skipped or have not launched a task yet have no timestamps to validate.
    """
    launched_stages = stages.filter("NOT is_skipped AND first_task_launched_time != ''")
    error_conditions = {
        f"{name}_time": is_invalid_time(name)
        for name in ("first_task_launched", "completion")
    }
    return _find_invalid_rows(launched_stages, "stage", error_conditions)


def tasks_without_launch_time() -> Column:
    """Filter a snapshot's tasks to those with no valid launch time, for `find_invalid_tasks`."""
    tasks = task_fields("task_id", "status", "launch_time", "duration")
    return F.filter(tasks, lambda task: spark_time_ms(task["launch_time"]).isNull())


def find_invalid_tasks(stages: DataFrame) -> DataFrame:
    tasks = explode_stage_tasks(stages.filter(IS_VALID_STAGE), *STAGE_ATTEMPT_KEY)
    return _find_invalid_rows(tasks, "task", {"launch_time": is_invalid_time("launch")})


def quarantine(store: Store, table: str, rejects: DataFrame) -> DataFrame:
    return store.append_new(table, rejects, rejects.columns)


def spark_time_rejects(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append all rejected jobs, stages and tasks to a single quarantine table and return it."""
    jobs = read_jobs(spark, data_dir)
    stages = read_stages(spark, data_dir)
    rejects = (
        find_invalid_jobs(jobs)
        .union(find_invalid_stages(stages))
        .union(find_invalid_tasks(stages))
    )
    return quarantine(Store(spark, store_dir), SPARK_TIME_REJECTS, rejects)
