"""Latest snapshots of Spark jobs, stages and tasks, with parsed timestamps and launcher IDs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.functions.job_groups import LAUNCHER_IDS, extract_launcher_ids
from meterwell.functions.times import spark_time_ms
from meterwell.operators.snapshots import get_latest_snapshots
from meterwell.sources.tables import read_table

SPARK_JOB_KEY = ("app_id", "spark_job_id")
STAGE_KEY = ("app_id", "stage_id")
STAGE_ATTEMPT_KEY = (*STAGE_KEY, "attempt_id")
WORK_IDS = ("spark_job_id", "stage_id", "attempt_id", "task_id")

HAS_LAUNCHER = "(job_id IS NOT NULL OR pipeline_id IS NOT NULL)"
TERMINAL_TASK_STATUSES = ("success", "failed", "killed")


def is_invalid_time(field: str) -> str:
    """Return a SQL predicate for a non-empty `<field>_time` that did not parse to `<field>_ms`."""
    return f"({field}_ms IS NULL AND coalesce({field}_time, '') != '')"


def work_id_exprs(df: DataFrame) -> list[str]:
    """Return select expressions for all `WORK_IDS`, using null for columns missing from `df`."""
    return [
        name if name in df.columns else f"bigint(NULL) AS {name}" for name in WORK_IDS
    ]


def task_fields(*names: str) -> Column:
    """Project a stage's tasks to an array of structs with only the given fields."""
    return F.arrays_zip(*(F.map_values("tasks")[name].alias(name) for name in names))


def with_parsed_times(snapshots: DataFrame, *fields: str) -> DataFrame:
    """Parse each `<field>_time` into a `<field>_ms` column and lowercase the status."""
    parsed_times = {f"{field}_ms": spark_time_ms(f"{field}_time") for field in fields}
    return snapshots.withColumns({**parsed_times, "status": F.lower("status")})


def get_latest_jobs(snapshots: DataFrame) -> DataFrame:
    """Return each Spark job's latest snapshot with parsed times, `duration` and `LAUNCHER_IDS`."""
    jobs = with_parsed_times(
        get_latest_snapshots(snapshots, SPARK_JOB_KEY), "submission", "completion"
    )
    duration = F.expr("completion_ms - submission_ms")
    return jobs.withColumns({"duration": duration, **extract_launcher_ids("job_group")})


def get_latest_stages(snapshots: DataFrame, tasks: Column | None = None) -> DataFrame:
    """Return each stage attempt's latest snapshot with parsed times, `duration` and `is_skipped`.

    Task data makes up most of a snapshot, so it is replaced by the `tasks` expression before the
    shuffle. The default is an array of only task IDs, statuses, launch times and durations.
    """
    tasks = (
        task_fields("task_id", "status", "launch_time", "duration")
        if tasks is None
        else tasks
    )
    stages = get_latest_snapshots(
        snapshots.withColumn("tasks", tasks), STAGE_ATTEMPT_KEY
    )
    return with_parsed_times(
        stages, "submission", "first_task_launched", "completion"
    ).selectExpr(
        "*",
        "completion_ms - first_task_launched_ms AS duration",
        "status <=> 'skipped' AS is_skipped",
    )


def filter_completed_stages(stages: DataFrame) -> DataFrame:
    return stages.filter("NOT is_skipped AND duration IS NOT NULL")


def explode_stage_tasks(stages: DataFrame, *stage_columns: str) -> DataFrame:
    """Explode stages to one row per task with `stage_columns`, task fields and parsed times.

    Tasks do not report an end time. For finished tasks, `completion_ms` is launch time plus duration.
    """
    tasks = stages.selectExpr(*stage_columns, "inline(tasks)")
    is_terminal = F.col("status").isin(*TERMINAL_TASK_STATUSES)
    return with_parsed_times(tasks, "launch").withColumn(
        "completion_ms",
        F.when(is_terminal, F.expr("launch_ms + coalesce(duration, 0)")),
    )


def explode_job_stages(jobs: DataFrame) -> DataFrame:
    """Explode `stage_ids` to one row per job and non-null `stage_id`."""
    return jobs.selectExpr("*", "explode(stage_ids) AS stage_id").filter(
        "stage_id IS NOT NULL"
    )


def aggregate_jobs_by_stage(jobs: DataFrame) -> DataFrame:
    """Aggregate the jobs that reference each stage into one row per stage.

    `launcher` holds the `spark_job_id` and `LAUNCHER_IDS` of the first job with a known job group.
    `job_completion_ms` is the latest end time among the completed jobs.
    """
    launcher_fields = ", ".join(["spark_job_id", *LAUNCHER_IDS])
    return (
        explode_job_stages(jobs)
        .groupBy(*STAGE_KEY)
        .agg(
            F.expr(
                f"min(struct({launcher_fields})) FILTER (WHERE {HAS_LAUNCHER}) AS launcher"
            ),
            F.expr(
                "max(completion_ms) FILTER (WHERE duration IS NOT NULL) AS job_completion_ms"
            ),
        )
    )


def get_stage_launchers(jobs: DataFrame) -> DataFrame:
    return (
        aggregate_jobs_by_stage(jobs)
        .filter("launcher IS NOT NULL")
        .select(*STAGE_KEY, "launcher.*")
    )


def read_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_jobs(read_table(spark, data_dir, "spark_jobs"))


def read_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_stages(read_table(spark, data_dir, "spark_stages"))


def stage_job_group_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each stage with a launcher to its platform job, task run, dataflow, update and flow.

    Stage IDs restart in every application, so stages are only linked within an application.
    """
    return get_stage_launchers(read_jobs(spark, data_dir))
