"""Start and complete events for job runs and task runs, plus counts of active runs and tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.operators.enrichment import (
    with_cluster,
    with_workspace,
    with_workspace_and_cluster,
)
from meterwell.operators.lifecycle import build_lifecycle_events
from meterwell.operators.state_counts import count_states
from meterwell.plans.events import EventTable
from meterwell.plans.job_runs.runs import (
    ACTIVE_STATES,
    PHASE_DURATION_COLUMNS,
    RUN_KEY,
    has_multiple_tasks,
    newest_runs,
    run_duration,
    task_fields,
)
from meterwell.settings import Collection
from meterwell.sources.new_files import read_recent_snapshots
from meterwell.sources.store import Store
from meterwell.sources.tables import read_table

# A repaired run completes more than once, so these keys include the event time.
JOB_RUN_EVENTS = EventTable("job_run_events", (*RUN_KEY, "event", "event_ms"))
TASK_RUN_EVENTS = EventTable(
    "task_run_events", (*JOB_RUN_EVENTS.key, "task_run_id", "task_key")
)
JOB_RUN_SUMMARIES = EventTable("job_run_summaries", ("workspace_id", "event_ms"))

_ZERO_AS_NULL_COLUMNS = (
    "start_ms",
    "end_ms",
    "queue_duration",
    *PHASE_DURATION_COLUMNS,
)
_OUTCOME_COLUMNS = (
    "end_ms",
    "state",
    "termination_code",
    "termination_type",
    "duration",
    "queue_duration",
    *PHASE_DURATION_COLUMNS,
)
_RUN_COLUMNS = [
    "workspace_id",
    "run_id",
    "event",
    "job_id",
    "original_attempt_run_id",
    "run_type",
    "run_name",
    "trigger_type",
    "description",
    "attempt",
    "is_retry",
    "start_ms",
    *_OUTCOME_COLUMNS,
    "workspace_name",
    "workspace_url",
    "cluster_id",
    "spark_context_id",
    "cluster_name",
    "cluster_source",
    "cluster_instance_pool_id",
]
_TASK_COLUMNS = [
    "workspace_id",
    "job_id",
    "run_id",
    "task_run_id",
    "event",
    "task_key",
    "run_type",
    "run_name",
    "trigger_type",
    "run_start_ms",
    "description",
    "attempt",
    "is_retry",
    "start_ms",
    *_OUTCOME_COLUMNS,
    "cluster_id",
    "spark_context_id",
    "cluster_name",
    "cluster_source",
]


def _filter_unreported(df: DataFrame, collection: Collection) -> DataFrame:
    """Filter out runs or tasks whose completion was reported by an earlier collection."""
    return df.filter(
        f"NOT (state <=> 'TERMINATED' AND coalesce(end_ms, 0) < {collection.cursor_ms})"
    )


def _get_current_runs(snapshots: DataFrame, collection: Collection) -> DataFrame:
    runs = newest_runs(collection.polled_by_now(snapshots))
    return _filter_unreported(
        runs.filter(collection.within_lookback(F.col("start_ms"))), collection
    )


def _events(df: DataFrame, collection: Collection) -> DataFrame:
    return build_lifecycle_events(
        df,
        start_at=F.expr(f"IF(start_ms >= {collection.cursor_ms}, start_ms, NULL)"),
        complete_at=F.expr("IF(state = 'TERMINATED', end_ms, NULL)"),
        outcome=_OUTCOME_COLUMNS,
    )


def job_run_events(
    snapshots: DataFrame, resources: DataFrame, collection: Collection
) -> DataFrame:
    """Build the job run start and complete events that occurred at or after the cursor."""
    snapshots = snapshots.withColumn("tasks", task_fields("run_id"))
    runs = _get_current_runs(snapshots, collection).fillna(0, _ZERO_AS_NULL_COLUMNS)
    runs = runs.withColumns(
        {
            "is_retry": F.expr("original_attempt_run_id IS DISTINCT FROM run_id"),
            "duration": run_duration(),
            **{
                phase: F.when(~has_multiple_tasks(), F.col(phase))
                for phase in PHASE_DURATION_COLUMNS
            },
        }
    )
    events = _events(with_workspace_and_cluster(runs, resources), collection)
    return events.selectExpr(*_RUN_COLUMNS, "event_ms")


def task_run_events(
    snapshots: DataFrame, resources: DataFrame, collection: Collection
) -> DataFrame:
    """Build task run events since the cursor. A task without a cluster inherits its run's."""
    tasks = (
        with_workspace(_get_current_runs(snapshots, collection), resources)
        .selectExpr("*", "explode(tasks) AS task")
        .selectExpr(
            "workspace_id",
            "workspace_name",
            "workspace_url",
            "job_id",
            "run_id",
            "run_type",
            "run_name",
            "trigger_type",
            "coalesce(start_ms, 0) AS run_start_ms",
            "task.run_id AS task_run_id",
            "task.task_key",
            "task.description",
            "task.attempt",
            "coalesce(task.attempt > 0, false) AS is_retry",
            "task.state",
            "task.termination_code",
            "task.termination_type",
            *(f"coalesce(task.{name}, 0) AS {name}" for name in _ZERO_AS_NULL_COLUMNS),
            "coalesce(task.cluster_id, cluster_id) AS cluster_id",
            "nvl2(task.cluster_id, task.spark_context_id, spark_context_id) AS spark_context_id",
        )
        .withColumn("duration", F.expr(" + ".join(PHASE_DURATION_COLUMNS)))
    )
    return _events(
        with_cluster(_filter_unreported(tasks, collection), resources), collection
    )


def run_state_counts(
    snapshots: DataFrame, resources: DataFrame, collection: Collection
) -> DataFrame:
    """Count runs and tasks in each active state for every workspace."""
    snapshots = collection.visible(snapshots)
    entity_states = (
        _get_current_runs(snapshots, collection)
        .selectExpr(
            "workspace_id",
            "posexplode(array_prepend(coalesce(tasks.state, array()), state)) AS (position, state)",
        )
        .selectExpr(
            "workspace_id", "IF(position = 0, 'runs', 'tasks') AS entity", "state"
        )
    )
    listed_workspaces = resources.filter("kind = 'workspace'").selectExpr(
        "resource_id AS workspace_id"
    )
    workspaces = snapshots.select("workspace_id").union(listed_workspaces)
    counts = count_states(
        entity_states, workspaces, {"runs": ACTIVE_STATES, "tasks": ACTIVE_STATES}
    )
    return with_workspace(counts, resources)


def _read_feed_inputs(
    store: Store, table: EventTable, data_dir: str, collection: Collection
) -> tuple[DataFrame, DataFrame, Collection]:
    snapshots = read_recent_snapshots(
        store, table.name, data_dir, "job_runs", collection
    )
    return snapshots, read_table(store.spark, data_dir, "resource_list"), collection


def job_run_feed(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    collection: Collection = Collection(),
) -> DataFrame:
    """Append the start and complete events of job runs since the cursor; return the table."""
    store = Store(spark, store_dir)
    events = job_run_events(
        *_read_feed_inputs(store, JOB_RUN_EVENTS, data_dir, collection)
    )
    stored_events = JOB_RUN_EVENTS.record(store, events, collection)
    return stored_events.selectExpr(*_RUN_COLUMNS)


def task_run_feed(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    collection: Collection = Collection(),
) -> DataFrame:
    """Append the start and complete events of task runs since the cursor; return the table."""
    store = Store(spark, store_dir)
    events = task_run_events(
        *_read_feed_inputs(store, TASK_RUN_EVENTS, data_dir, collection)
    )
    stored_events = TASK_RUN_EVENTS.record(store, events, collection)
    return stored_events.selectExpr(*_TASK_COLUMNS)


def job_run_summary(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    collection: Collection = Collection(),
) -> DataFrame:
    """Append and return this collection's counts of active runs and tasks per workspace."""
    store = Store(spark, store_dir)
    counts = run_state_counts(
        *_read_feed_inputs(store, JOB_RUN_SUMMARIES, data_dir, collection)
    )
    return JOB_RUN_SUMMARIES.record_summary(store, counts, collection)
