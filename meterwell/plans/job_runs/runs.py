"""Constants and helpers shared by the job run feeds and reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.operators.snapshots import get_latest_snapshots
from meterwell.sources.tables import read_table

RUN_KEY = ("workspace_id", "run_id")
ACTIVE_STATES = ("BLOCKED", "WAITING", "PENDING", "QUEUED", "RUNNING", "TERMINATING")
PHASE_DURATION_COLUMNS = ("setup_duration", "execution_duration", "cleanup_duration")


def newest_runs(snapshots: DataFrame) -> DataFrame:
    return get_latest_snapshots(snapshots, RUN_KEY)


def read_latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return newest_runs(read_table(spark, data_dir, "job_runs"))


def task_fields(*names: str) -> Column:
    """Project the `tasks` array to the given fields so that Spark prunes the rest on read."""
    return F.arrays_zip(*(F.col(f"tasks.{name}").alias(name) for name in names))


def task_duration(task: Column) -> Column:
    """Sum a task's setup, execution and cleanup durations, treating nulls as 0."""
    setup, execution, cleanup = (
        F.zeroifnull(task[phase]) for phase in PHASE_DURATION_COLUMNS
    )
    return setup + execution + cleanup


def has_multiple_tasks() -> Column:
    return F.expr("coalesce(array_size(tasks.run_id), 0) > 1")


def run_duration() -> Column:
    """Return a run's duration. The platform reports phase durations only for single-task runs."""
    return F.when(has_multiple_tasks(), F.zeroifnull("run_duration")).otherwise(
        task_duration(F.struct(*PHASE_DURATION_COLUMNS))
    )
