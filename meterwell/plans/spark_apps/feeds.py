"""Build start and complete events for Spark jobs, stage attempts and tasks.

Only events strictly after the cursor are emitted. Each includes the IDs of the platform job or
dataflow that launched it. Records dropped for unparseable timestamps go to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.functions.job_groups import LAUNCHER_IDS
from meterwell.operators.enrichment import (
    with_cluster,
    with_workspace,
    with_workspace_and_cluster,
)
from meterwell.operators.joins import lookup_large
from meterwell.operators.lifecycle import build_lifecycle_events
from meterwell.plans.events import EventTable
from meterwell.plans.spark_apps import rejects, work
from meterwell.session import run_concurrently
from meterwell.settings import Collection
from meterwell.sources import schemas
from meterwell.sources.new_files import read_recent_snapshots
from meterwell.sources.store import Store
from meterwell.sources.tables import read_table

SPARK_JOB_EVENTS = EventTable(
    "spark_job_events", (*work.SPARK_JOB_KEY, "event"), began="submission_ms"
)
STAGE_EVENTS = EventTable(
    "spark_stage_events",
    (*work.STAGE_ATTEMPT_KEY, "event"),
    began="first_task_launched_ms",
)
TASK_EVENTS = EventTable(
    "spark_task_events",
    (*work.STAGE_KEY, "stage_attempt_id", "task_id", "event"),
    began="launch_ms",
)

# Maximum number of characters of a stage's call site to store in its events.
MAX_DETAILS_LENGTH = 4096

_JOB_COLUMNS = [
    "app_id",
    "spark_job_id",
    "event",
    "app_name",
    "workspace_id",
    "workspace_name",
    "cluster_id",
    "cluster_name",
    "name",
    "description",
    "job_group",
    "job_tags",
    *LAUNCHER_IDS,
    "status",
    "submission_ms",
    "completion_ms",
    "duration",
    *schemas.SPARK_JOB_COUNTS,
]

_STAGE_LABELS = [
    "app_name",
    "workspace_id",
    "cluster_id",
    "name",
    "description",
    "details",
    "scheduling_pool",
    "resource_profile_id",
]
_STAGE_TIMES = ["submission_ms", "first_task_launched_ms", "completion_ms", "duration"]
_STAGE_METRICS = {
    **{name: name for name in schemas.STAGE_TASK_COUNTS},
    **{name: name for name in (*schemas.WORK_METRICS, *schemas.STAGE_IO_METRICS)},
    **{
        f"peak_executor_{name}": f"peak_executor_metrics.{name}"
        for name in schemas.STAGE_PEAK_METRICS
    },
}
_STAGE_COLUMNS = [
    *work.STAGE_ATTEMPT_KEY,
    "event",
    *_STAGE_LABELS,
    *LAUNCHER_IDS,
    "status",
    *_STAGE_TIMES,
    "num_tasks",
    *_STAGE_METRICS,
]

_TASK_TIMING = ["completion_ms", "duration", "scheduler_delay", "getting_result_time"]
_TASK_METRICS = {
    **{name: f"task_metrics.{name}" for name in schemas.WORK_METRICS},
    **{
        f"{kind}_{name}": f"task_metrics.{kind}_metrics.{name}"
        for kind, names in schemas.TASK_IO_METRICS.items()
        for name in names
    },
}
_TASK_COLUMNS = [
    "app_id",
    "app_name",
    "stage_id",
    "stage_attempt_id",
    "stage_name",
    "stage_description",
    "stage_status",
    "task_id",
    "event",
    "task_index",
    "attempt",
    "partition_id",
    "executor_id",
    "task_locality",
    "speculative",
    *LAUNCHER_IDS,
    "status",
    "launch_ms",
    *_TASK_TIMING,
    *_TASK_METRICS,
]
_LAUNCHER_FIELDS = [f"launcher.{name}" for name in LAUNCHER_IDS]
_STAGES_AND_JOBS = ("spark_stages", "spark_jobs")


def _time_if_after_cursor(time_expr: str, collection: Collection) -> Column:
    return F.expr(f"IF({time_expr} > {collection.cursor_ms}, {time_expr}, NULL)")


def _unreported_stage_condition(collection: Collection) -> str:
    """Return a SQL predicate for valid stages that ran and had not ended before the cursor."""
    return f"{rejects.IS_VALID_STAGE} AND coalesce(completion_ms >= {collection.cursor_ms}, true)"


def spark_job_events(
    jobs: DataFrame, resources: DataFrame, collection: Collection
) -> DataFrame:
    """Build job events from the output of `get_latest_jobs`.

    A job is complete once it has an end time, regardless of its status.
    """
    valid_jobs = (
        jobs.filter(
            f"submission_ms IS NOT NULL AND NOT {work.is_invalid_time('completion')}"
        )
        .withColumn("job_tags", F.concat_ws(",", "job_tags"))
        .drop("polled_at", "submission_time", "completion_time", "stage_ids")
    )
    return build_lifecycle_events(
        with_workspace_and_cluster(valid_jobs, resources),
        start_at=_time_if_after_cursor("submission_ms", collection),
        complete_at=_time_if_after_cursor("completion_ms", collection),
        outcome=["status", "completion_ms", "duration", *schemas.SPARK_JOB_COUNTS],
    )


def stage_events(
    stages: DataFrame, jobs: DataFrame, resources: DataFrame, collection: Collection
) -> DataFrame:
    """Build stage events from the output of `get_latest_stages`.

    A skipped stage has no timestamps or metrics. It completes when a job that references it does.
    """
    current_stages = stages.filter(
        f"is_skipped OR {_unreported_stage_condition(collection)}"
    )
    metric_exprs = {**{name: name for name in _STAGE_TIMES}, **_STAGE_METRICS}
    enriched_stages = (
        lookup_large(current_stages, work.aggregate_jobs_by_stage(jobs), work.STAGE_KEY)
        .withColumn("details", F.substring("details", 1, MAX_DETAILS_LENGTH))
        .selectExpr(
            *work.STAGE_ATTEMPT_KEY,
            *_STAGE_LABELS,
            *_LAUNCHER_FIELDS,
            "status",
            "num_tasks",
            *(
                f"IF(is_skipped, NULL, {expr}) AS {name}"
                for name, expr in metric_exprs.items()
            ),
            "IF(is_skipped, job_completion_ms, NULL) AS skipped_ms",
        )
    )
    return build_lifecycle_events(
        with_workspace_and_cluster(enriched_stages, resources),
        start_at=_time_if_after_cursor("first_task_launched_ms", collection),
        complete_at=_time_if_after_cursor(
            "coalesce(completion_ms, skipped_ms)", collection
        ),
        outcome=["status", "completion_ms", "duration", "num_tasks", *_STAGE_METRICS],
    ).drop("skipped_ms")


def task_events(
    stages: DataFrame, jobs: DataFrame, resources: DataFrame, collection: Collection
) -> DataFrame:
    """Build task events for stages that had not ended before the cursor.

    Lookups run on the stage keys alone, so the task arrays are shuffled for only one join.
    """
    current_stages = stages.filter(_unreported_stage_condition(collection))
    stage_keys = current_stages.select(
        *work.STAGE_ATTEMPT_KEY, "workspace_id", "cluster_id"
    )
    stage_launchers = lookup_large(
        stage_keys, work.aggregate_jobs_by_stage(jobs), work.STAGE_KEY
    ).drop("job_completion_ms")
    label_exprs = (
        f"{name} AS stage_{name}" for name in ("name", "description", "status")
    )
    enriched_stages = lookup_large(
        current_stages.selectExpr(
            *work.STAGE_ATTEMPT_KEY, "app_name", *label_exprs, "tasks"
        ),
        with_cluster(with_workspace(stage_launchers, resources), resources),
        work.STAGE_ATTEMPT_KEY,
    ).withColumnRenamed("attempt_id", "stage_attempt_id")
    tasks = work.explode_stage_tasks(
        enriched_stages, "* EXCEPT (tasks, launcher)", *_LAUNCHER_FIELDS
    )
    return build_lifecycle_events(
        tasks.selectExpr(
            "* EXCEPT (launch_time, task_metrics)",
            *(f"{expr} AS {name}" for name, expr in _TASK_METRICS.items()),
        ),
        start_at=_time_if_after_cursor("launch_ms", collection),
        complete_at=_time_if_after_cursor("completion_ms", collection),
        outcome=["status", *_TASK_TIMING, *_TASK_METRICS],
    )


def _read_snapshots(
    store: Store,
    table: EventTable,
    data_dir: str,
    collection: Collection,
    *sources: str,
) -> list[DataFrame]:
    snapshots = (
        read_recent_snapshots(store, table.name, data_dir, source, collection)
        for source in sources
    )
    return list(map(collection.visible, snapshots))


def _write_events_and_rejects(
    store: Store,
    table: EventTable,
    events: DataFrame,
    rejected: DataFrame,
    collection: Collection,
) -> DataFrame:
    stored_events, _ = run_concurrently(
        store.spark,
        lambda: table.record(store, events, collection),
        lambda: rejects.quarantine(store, f"rejected_{table.name}", rejected),
    )
    return stored_events


def spark_job_feed(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    collection: Collection = Collection(),
) -> DataFrame:
    """Append Spark job start and complete events after the cursor and return the table."""
    store = Store(spark, store_dir)
    (snapshots,) = _read_snapshots(
        store, SPARK_JOB_EVENTS, data_dir, collection, "spark_jobs"
    )
    jobs = work.get_latest_jobs(snapshots)
    events = spark_job_events(
        jobs, read_table(spark, data_dir, "resource_list"), collection
    )
    stored_events = _write_events_and_rejects(
        store, SPARK_JOB_EVENTS, events, rejects.find_invalid_jobs(jobs), collection
    )
    return stored_events.selectExpr(*_JOB_COLUMNS)


def spark_stage_feed(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    collection: Collection = Collection(),
) -> DataFrame:
    """Append stage attempt start and complete events after the cursor and return the table."""
    store = Store(spark, store_dir)
    resources = read_table(spark, data_dir, "resource_list")
    snapshots, jobs = _read_snapshots(
        store, STAGE_EVENTS, data_dir, collection, *_STAGES_AND_JOBS
    )
    stages = work.get_latest_stages(snapshots)
    events = stage_events(stages, work.get_latest_jobs(jobs), resources, collection)
    stored_events = _write_events_and_rejects(
        store, STAGE_EVENTS, events, rejects.find_invalid_stages(stages), collection
    )
    return stored_events.selectExpr(*_STAGE_COLUMNS)


def spark_task_feed(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    collection: Collection = Collection(),
) -> DataFrame:
    """Append Spark task start and complete events after the cursor and return the table."""
    store = Store(spark, store_dir)
    resources = read_table(spark, data_dir, "resource_list")
    snapshots, jobs = _read_snapshots(
        store, TASK_EVENTS, data_dir, collection, *_STAGES_AND_JOBS
    )
    stages = work.get_latest_stages(snapshots, tasks=F.map_values("tasks"))
    events = task_events(stages, work.get_latest_jobs(jobs), resources, collection)
    rejected = rejects.find_invalid_tasks(
        work.get_latest_stages(snapshots, rejects.tasks_without_launch_time())
    )
    return _write_events_and_rejects(
        store, TASK_EVENTS, events, rejected, collection
    ).selectExpr(*_TASK_COLUMNS)
