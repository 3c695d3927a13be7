"""Aggregate the event log to one row per update and per flow.

Events are ordered by timestamp, then by ID, and every aggregate is a min or max over that order.
This avoids a per-update sort, makes duplicates harmless, allows partial aggregation before the
shuffle, and lets the same code aggregate out-of-order streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.plans.dataflows.event_log import (
    FLOW_ENDED,
    UPDATE_ENDED,
    flow_events,
    update_events,
)
from meterwell.sources.tables import read_table

FLOW_KEY = ("update_id", "flow_name")
FLOW_METRICS = ("backlog_bytes", "backlog_files", "num_output_rows", "dropped_records")
LAST_EVENT_COLUMNS = ("last_stated", "last")

_CONTEXT_COLUMNS = ("workspace_id", "pipeline_id", "pipeline_name", "cluster_id")
_UPDATE_MILESTONES = {
    "creation_ms": "kind = 'create_update'",
    "wait_start_ms": "state = 'WAITING_FOR_RESOURCES'",
    "start_ms": "state = 'INITIALIZING'",
    "completion_ms": UPDATE_ENDED,
}


def _first_event_time(condition: str, alias: str) -> Column:
    return F.expr(f"min(event_ms) FILTER (WHERE {condition}) AS {alias}")


def _first_or_last_event(
    agg_func: str, fields: tuple[str, ...], condition: str, alias: str
) -> Column:
    """Return the position and `fields` of the first (`min`) or last (`max`) matching event."""
    struct_fields = ", ".join(["struct(event_ms, event_id) AS position", *fields])
    return F.expr(
        f"{agg_func}(struct({struct_fields})) FILTER (WHERE {condition}) AS {alias}"
    )


def update_marks(events: DataFrame) -> DataFrame:
    """Aggregate `update_events` into each update's earliest milestone times and latest events."""
    return events.groupBy("update_id").agg(
        *(
            _first_event_time(condition, name)
            for name, condition in _UPDATE_MILESTONES.items()
        ),
        _first_or_last_event("max", ("state",), "state != ''", "last_stated"),
        _first_or_last_event("max", _CONTEXT_COLUMNS, "true", "last"),
    )


def merge_update_aggregates(partial_aggregates_df: DataFrame) -> DataFrame:
    """Merge partial `update_marks` aggregates into one row per update."""
    return partial_aggregates_df.groupBy("update_id").agg(
        *(F.min(name).alias(name) for name in _UPDATE_MILESTONES),
        *(F.max(name).alias(name) for name in LAST_EVENT_COLUMNS),
    )


def with_update_details(aggregated_df: DataFrame) -> DataFrame:
    """Add status, context and durations. With no start time, the wait lasts until completion."""
    return aggregated_df.selectExpr(
        "update_id",
        *(f"last.{name}" for name in _CONTEXT_COLUMNS),
        "last_stated.state AS status",
        *_UPDATE_MILESTONES,
        "completion_ms - creation_ms AS duration",
        "nvl2(completion_ms, nvl(start_ms, completion_ms) - wait_start_ms, NULL) AS wait_duration",
        "completion_ms - start_ms AS run_duration",
        *LAST_EVENT_COLUMNS,
    )


def aggregate_updates(events: DataFrame) -> DataFrame:
    """Aggregate `update_events` into each update's latest status, milestones and durations."""
    return with_update_details(update_marks(events)).drop(*LAST_EVENT_COLUMNS)


def aggregate_flows(events: DataFrame) -> DataFrame:
    """Aggregate `flow_events` into each flow's latest status, milestones, durations and metrics.

    A phase ends when the next observed phase begins. Each metric and the data quality report take
    their first non-null value, provided it came at or before the flow's last terminal event.
    """
    metric_columns = (*FLOW_METRICS, "data_quality")
    return (
        events.groupBy(*FLOW_KEY)
        .agg(
            _first_event_time("status = 'QUEUED'", "queue_ms"),
            _first_event_time("status = 'PLANNING'", "plan_ms"),
            _first_event_time("status = 'STARTING'", "start_ms"),
            _first_event_time(FLOW_ENDED, "completion_ms"),
            _first_or_last_event("max", (), FLOW_ENDED, "last_end"),
            _first_or_last_event("max", ("status",), "status != ''", "last_stated"),
            _first_or_last_event("max", (*_CONTEXT_COLUMNS, "flow_id"), "true", "last"),
            *(
                _first_or_last_event("min", (name,), f"{name} IS NOT NULL", name)
                for name in metric_columns
            ),
        )
        .selectExpr(
            *FLOW_KEY,
            *(f"last.{name}" for name in (*_CONTEXT_COLUMNS, "flow_id")),
            "last_stated.status",
            "queue_ms",
            "plan_ms",
            "start_ms",
            "completion_ms",
            "coalesce(plan_ms, start_ms, completion_ms) - queue_ms AS queue_duration",
            "coalesce(start_ms, completion_ms) - plan_ms AS plan_duration",
            "completion_ms - start_ms AS duration",
            *(
                f"IF({name}.position <= last_end.position, {name}.{name}, NULL) AS {name}"
                for name in metric_columns
            ),
        )
    )


def filter_completed_updates(updates_df: DataFrame) -> DataFrame:
    return updates_df.filter("creation_ms IS NOT NULL AND completion_ms IS NOT NULL")


def filter_completed_flows(flows_df: DataFrame) -> DataFrame:
    return flows_df.filter("queue_ms IS NOT NULL AND completion_ms IS NOT NULL")


def explode_expectations(flows_df: DataFrame) -> DataFrame:
    """Explode aggregated flows to one row per data quality expectation. Null counts become 0."""
    return (
        flows_df.selectExpr(
            "*", "posexplode(data_quality.expectations) AS (entry_index, entry)"
        )
        .selectExpr("* EXCEPT (data_quality, entry)", "entry.*")
        .withColumns(
            {name: F.zeroifnull(name) for name in ("passed_records", "failed_records")}
        )
    )


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_updates(update_events(read_table(spark, data_dir, "flow_events")))


def read_completed_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_completed_flows(
        aggregate_flows(flow_events(read_table(spark, data_dir, "flow_events")))
    )
