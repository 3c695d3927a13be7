"""Streaming jobs over the dataflow event log.

The update and flow streams reuse the batch feeds' logic as streaming aggregations. Spark's state
store holds one small row per update or flow, and each micro-batch upserts only the changed rows.
No watermark is set, so arbitrarily late events still correct their rows.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.functions.times import timedelta_to_ms, utc_date, utc_timestamp
from meterwell.operators.snapshots import deduplicate_by_key
from meterwell.plans.dataflows import event_log, folds
from meterwell.plans.dataflows.folds import (
    FLOW_KEY,
    filter_completed_flows,
    aggregate_flows,
    aggregate_updates,
)
from meterwell.session import run_concurrently
from meterwell.streaming.runner import FIRST_SEEN_COLUMN, TriggerConfig, StreamingJob

LIVE_LOGS = "live_dataflow_logs"
LIVE_UNTIMED_ENTRIES = "live_untimed_dataflow_log_entries"


def stream_update_feed(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the status, milestones and durations of every created update."""
    stream = StreamingJob("update_feed", spark, data_dir, store_dir, pace)
    updates = (
        aggregate_updates(event_log.update_events(stream.read("flow_events")))
        .filter("creation_ms IS NOT NULL")
        .drop("pipeline_name", "cluster_id")
    )
    return stream.upsert(updates, "live_updates", ["update_id"], "update")


def stream_settled_updates(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    idle_timeout: timedelta = timedelta(days=1),
) -> DataFrame:
    """Maintain one row per created update and flag those that went idle without completing.

    Each micro-batch is aggregated per update and merged into the stored row, so arbitrarily late
    events still correct it. An update `is_pending` until the log's event time is `idle_timeout`
    past its last event. After that it `is_stalled` if it has no completion time.
    """
    stream = StreamingJob("settled_updates", spark, data_dir, store_dir, pace)
    events = event_log.update_events(stream.read("flow_events"))
    template_df = folds.with_update_details(folds.update_marks(events))
    table = stream.table_by_arrival(
        "settled_updates", template_df.schema, ["update_id"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        aggregates = folds.merge_update_aggregates(
            batch_df.union(table.matching(batch_df).select(*batch_df.columns))
        )
        merged_df = folds.with_update_details(aggregates).join(
            batch_df.select(*table.keys), "update_id"
        )
        table.upsert(batch_id, merged_df)

    stream.run_by_key(events, ["update_id"], process_batch, folds.update_marks)
    updates = table.read()
    last_ms = F.col("last.position.event_ms")
    is_pending = last_ms > updates.select(F.max(last_ms)).scalar() - timedelta_to_ms(
        idle_timeout
    )
    return (
        updates.filter("creation_ms IS NOT NULL")
        .withColumn("is_pending", is_pending)
        .withColumn("is_stalled", F.expr("NOT is_pending AND completion_ms IS NULL"))
        .drop(*folds.LAST_EVENT_COLUMNS, FIRST_SEEN_COLUMN)
    )


def stream_flow_feed(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert each flow that was queued and has completed, updating it when late events arrive."""
    stream = StreamingJob("flow_feed", spark, data_dir, store_dir, pace)
    flows = filter_completed_flows(
        aggregate_flows(event_log.flow_events(stream.read("flow_events")))
    ).select(
        *FLOW_KEY,
        "status",
        "queue_ms",
        "completion_ms",
        "queue_duration",
        "duration",
        "backlog_bytes",
        "num_output_rows",
        "dropped_records",
    )
    return stream.upsert(flows, "live_flows", FLOW_KEY, "update")


def _to_log_rows(events: DataFrame) -> DataFrame:
    return event_log.log_records(events).select(
        "event_id",
        utc_timestamp("event_ms").alias("log_time"),
        "workspace_id",
        "event_type",
        "level",
        "message",
        "pipeline_id",
        "update_id",
        "flow_name",
        "is_error",
        utc_date("event_ms").alias("event_date"),
    )


def stream_update_logs(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Stream the event log into a deduplicated log table.

    Duplicates share an event date, so each micro-batch is checked only against the date partitions
    it touches. Entries with an unparseable timestamp are written to a separate table.
    """
    stream = StreamingJob("update_logs", spark, data_dir, store_dir, pace)
    store = stream.store
    events = stream.read("flow_events").drop("details")

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        entries = deduplicate_by_key(_to_log_rows(batch_df), ["event_id"])
        untimed_entries = event_log.untimed_entries(batch_df)
        run_concurrently(
            spark,
            lambda: store.append_new(
                LIVE_LOGS, entries, ["event_id"], day="event_date"
            ),
            lambda: store.append_new(
                LIVE_UNTIMED_ENTRIES, untimed_entries, ["event_id"]
            ),
        )

    stream.run(events, process_batch)
    return store.read(LIVE_LOGS, _to_log_rows(events).schema).drop("event_date")
