"""Feeds for update and flow lifecycle events, expectation results and state counts.

These feeds shift the collection window back by its lag. The start is exclusive and the end is
inclusive, so an event on the boundary belongs to the earlier of two collections.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.operators.enrichment import with_workspace, with_workspace_and_cluster
from meterwell.operators.joins import lookup
from meterwell.operators.lifecycle import build_lifecycle_events
from meterwell.operators.state_counts import count_states
from meterwell.plans.dataflows import event_log
from meterwell.plans.dataflows.event_log import malformed_events, quarantine_entries
from meterwell.plans.dataflows.folds import (
    FLOW_KEY,
    FLOW_METRICS,
    explode_expectations,
    aggregate_flows,
    aggregate_updates,
)
from meterwell.plans.events import EventTable
from meterwell.session import run_concurrently
from meterwell.settings import Collection
from meterwell.sources.store import Store
from meterwell.sources.tables import read_tables

UPDATE_EVENTS = EventTable("update_events", ("update_id", "event"), began="creation_ms")
FLOW_EVENTS = EventTable("flow_run_events", (*FLOW_KEY, "event"), began="queue_ms")
EXPECTATION_EVENTS = EventTable(
    "expectation_events", (*FLOW_KEY, "entry_index"), began="queue_ms"
)
DATAFLOW_SUMMARIES = EventTable("dataflow_summaries", ("workspace_id", "event_ms"))
IGNORED_EVENTS = "ignored_dataflow_events"

# The states that the summary counts.
_COUNTED_STATES = {
    "pipelines": [
        "DELETED",
        "DEPLOYING",
        "FAILED",
        "IDLE",
        "RECOVERING",
        "RESETTING",
        "RUNNING",
        "STARTING",
        "STOPPING",
    ],
    "updates": [
        "CREATED",
        "INITIALIZING",
        "QUEUED",
        "RESETTING",
        "RUNNING",
        "SETTING_UP_TABLES",
        "STOPPING",
        "WAITING_FOR_RESOURCES",
    ],
    "flows": ["IDLE", "PLANNING", "QUEUED", "RUNNING", "STARTING"],
}

_UPDATE_COLUMNS = [
    "update_id",
    "event",
    "workspace_id",
    "pipeline_id",
    "pipeline_name",
    "cluster_id",
    "cluster_name",
    "status",
    "creation_ms",
    "wait_start_ms",
    "start_ms",
    "completion_ms",
    "duration",
    "wait_duration",
    "run_duration",
]
_UPDATE_OUTCOME = [
    "status",
    "wait_start_ms",
    "start_ms",
    "completion_ms",
    "duration",
    "wait_duration",
    "run_duration",
]
_FLOW_CONTEXT_COLUMNS = ["workspace_id", "pipeline_id", "pipeline_name", "flow_id"]
_FLOW_PHASES = [
    "plan_ms",
    "start_ms",
    "completion_ms",
    "queue_duration",
    "plan_duration",
    "duration",
]
_FLOW_COLUMNS = [
    *FLOW_KEY,
    "event",
    *_FLOW_CONTEXT_COLUMNS,
    "status",
    "queue_ms",
    *_FLOW_PHASES,
    *FLOW_METRICS,
]
_EXPECTATION_COLUMNS = [
    *FLOW_KEY,
    "entry_index",
    *_FLOW_CONTEXT_COLUMNS,
    "name",
    "dataset",
    "passed_records",
    "failed_records",
]


def _time_if_after_cursor(time_column: str, collection: Collection) -> Column:
    return F.expr(
        f"IF({time_column} > {collection.lagged_cursor_ms}, {time_column}, NULL)"
    )


def _filter_unreported(aggregated_df: DataFrame, collection: Collection) -> DataFrame:
    return aggregated_df.filter(
        f"completion_ms IS NULL OR completion_ms >= {collection.lagged_cursor_ms}"
    )


def _get_current_updates(log: DataFrame, collection: Collection) -> DataFrame:
    updates_df = aggregate_updates(
        event_log.filter_eligible_events(event_log.update_events(log), collection)
    )
    return _filter_unreported(updates_df, collection)


def _get_current_flows(log: DataFrame, collection: Collection) -> DataFrame:
    """Return flows where neither the flow nor its update ended before the window."""
    flows_df = aggregate_flows(
        event_log.filter_eligible_events(event_log.flow_events(log), collection)
    )
    completed_updates_df = event_log.get_previously_completed_updates(log, collection)
    return lookup(
        _filter_unreported(flows_df, collection),
        completed_updates_df,
        ["update_id"],
        "left_anti",
    )


def update_lifecycle(
    log: DataFrame, resources: DataFrame, collection: Collection
) -> DataFrame:
    """Build lifecycle events for updates created or ended in the window.

    Updates with no creation event are skipped. A live collection reads only the lookback, so it
    treats an old update with a repeated creation event as new. A replay avoids this by reading the
    full log.
    """
    scan_collection = (
        replace(collection, lookback=None) if collection.replay else collection
    )
    creation_ms = F.col("creation_ms")
    updates_df = _get_current_updates(log, scan_collection).filter(
        creation_ms.isNotNull() & collection.within_lookback(creation_ms)
    )
    return build_lifecycle_events(
        with_workspace_and_cluster(updates_df, resources),
        start_at=_time_if_after_cursor("creation_ms", collection),
        complete_at=_time_if_after_cursor("completion_ms", collection),
        outcome=_UPDATE_OUTCOME,
    )


def flow_lifecycle(
    log: DataFrame, resources: DataFrame, collection: Collection
) -> DataFrame:
    """Build events for flows queued or ended in the window, skipping those with no queue time."""
    flows_df = (
        _get_current_flows(log, collection)
        .filter("queue_ms IS NOT NULL")
        .drop("data_quality")
    )
    return build_lifecycle_events(
        with_workspace_and_cluster(flows_df, resources),
        start_at=_time_if_after_cursor("queue_ms", collection),
        complete_at=_time_if_after_cursor("completion_ms", collection),
        outcome=["status", *_FLOW_PHASES, *FLOW_METRICS],
    )


def expectation_events(
    log: DataFrame, resources: DataFrame, collection: Collection
) -> DataFrame:
    """Return the expectation results of flows that ended in the window."""
    flows_df = _get_current_flows(log, collection).filter(
        f"queue_ms IS NOT NULL AND completion_ms > {collection.lagged_cursor_ms}"
    )
    expectations_df = explode_expectations(flows_df).selectExpr(
        *_EXPECTATION_COLUMNS, "cluster_id", "queue_ms", "completion_ms AS event_ms"
    )
    return with_workspace_and_cluster(expectations_df, resources)


def dataflow_state_counts(
    log: DataFrame, resources: DataFrame, collection: Collection
) -> DataFrame:
    """Count dataflows, unfinished updates and unfinished flows by state for each workspace."""
    entity_dfs = {
        "pipelines": resources.filter("kind = 'pipeline'").withColumnRenamed(
            "state", "status"
        ),
        "updates": _get_current_updates(log, collection),
        "flows": _get_current_flows(log, collection),
    }
    dataflows_df, updates_df, flows_df = (
        df.selectExpr("workspace_id", f"'{entity}' AS entity", "status AS state")
        for entity, df in entity_dfs.items()
    )
    recent_df = event_log.prefilter_by_lookback(log, collection)
    workspaces_df = recent_df.select("workspace_id").union(
        resources.select("workspace_id")
    )
    counts_df = count_states(
        dataflows_df.union(updates_df).union(flows_df), workspaces_df, _COUNTED_STATES
    )
    return with_workspace(counts_df, resources)


def update_feed(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    collection: Collection = Collection(),
) -> DataFrame:
    """Append the start and complete events of updates and return the table.

    Malformed log entries are quarantined in a separate table.
    """
    store = Store(spark, store_dir)
    log, resources = read_tables(spark, data_dir, "flow_events", "resource_list")
    events_df = update_lifecycle(log, resources, collection)
    stored_df, _ = run_concurrently(
        spark,
        lambda: UPDATE_EVENTS.record(store, events_df, collection),
        lambda: quarantine_entries(store, data_dir, IGNORED_EVENTS, malformed_events),
    )
    return stored_df.selectExpr(*_UPDATE_COLUMNS)


def flow_feed(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    collection: Collection = Collection(),
) -> DataFrame:
    """Append the start and complete events of flows and return the table."""
    log, resources = read_tables(spark, data_dir, "flow_events", "resource_list")
    events_df = flow_lifecycle(log, resources, collection)
    stored_df = FLOW_EVENTS.record(Store(spark, store_dir), events_df, collection)
    return stored_df.selectExpr(*_FLOW_COLUMNS)


def flow_expectation_feed(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    collection: Collection = Collection(),
) -> DataFrame:
    """Append the data quality results of newly completed flows and return the table."""
    log, resources = read_tables(spark, data_dir, "flow_events", "resource_list")
    events_df = expectation_events(log, resources, collection)
    stored_df = EXPECTATION_EVENTS.record(
        Store(spark, store_dir), events_df, collection
    )
    return stored_df.selectExpr(*_EXPECTATION_COLUMNS)


def update_state_summary(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    collection: Collection = Collection(),
) -> DataFrame:
    """Append and return this collection's dataflow, update and flow counts per workspace."""
    log, resources = read_tables(spark, data_dir, "flow_events", "resource_list")
    counts_df = dataflow_state_counts(log, resources, collection)
    return DATAFLOW_SUMMARIES.record_summary(
        Store(spark, store_dir), counts_df, collection
    )
