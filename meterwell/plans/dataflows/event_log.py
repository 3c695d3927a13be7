"""Parse, validate and filter the dataflow event log for the feeds, and flatten it into records."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.functions.times import (
    event_time_ms,
    datetime_to_epoch_ms,
    may_be_at_or_after,
)
from meterwell.operators.joins import lookup
from meterwell.operators.snapshots import deduplicate_by_key
from meterwell.plans.events import EventTable
from meterwell.session import run_concurrently
from meterwell.settings import Collection
from meterwell.sources.new_files import unread_rows
from meterwell.sources.schemas import EVENT_ORIGIN
from meterwell.sources.store import Store
from meterwell.sources.tables import read_table

DATAFLOW_LOGS = EventTable("dataflow_logs", ("event_id",))
UNTIMED_LOG_ENTRIES = "untimed_dataflow_log_entries"

UPDATE_ENDED = "state IN ('COMPLETED', 'CANCELED', 'FAILED')"
FLOW_ENDED = "status IN ('COMPLETED', 'STOPPED', 'SKIPPED', 'FAILED', 'EXCLUDED')"


def _select_log_entries(log: DataFrame, *fields: str) -> DataFrame:
    """Select the common columns and `fields`, adding `kind` (lowercased type) and `event_ms`."""
    selected_df = log.selectExpr(
        "event_id", "workspace_id", "event_time", "lower(event_type) AS kind", *fields
    )
    return selected_df.withColumn("event_ms", event_time_ms("event_time"))


def _origin_fields(*extra_fields: str) -> list[str]:
    common_fields = ("update_id", "pipeline_id", "pipeline_name", "cluster_id")
    return [f"origin.{name}" for name in (*common_fields, *extra_fields)]


def update_events(log: DataFrame) -> DataFrame:
    """Return entries that create an update (`kind` is `create_update`) or report its `state`."""
    return (
        _select_log_entries(
            log,
            *_origin_fields(),
            "details IS NOT NULL AS has_details",
            "details.update_progress AS progress",
        )
        .filter(
            "kind = 'create_update' AND has_details"
            " OR kind = 'update_progress' AND progress IS NOT NULL"
        )
        .filter("update_id IS NOT NULL AND event_ms IS NOT NULL")
        .withColumn(
            "state", F.expr("IF(kind = 'update_progress', progress.state, NULL)")
        )
    )


def flow_events(log: DataFrame) -> DataFrame:
    """Return flow progress entries with their uppercased `status` and any metrics."""
    return _select_log_entries(
        log.filter("details.flow_progress IS NOT NULL"),
        *_origin_fields("flow_name", "flow_id"),
        "upper(details.flow_progress.status) AS status",
        "details.flow_progress.metrics.*",
        "details.flow_progress.data_quality",
        "details.flow_progress.data_quality.dropped_records",
    ).filter(
        "kind = 'flow_progress' AND update_id IS NOT NULL AND flow_name IS NOT NULL"
        " AND event_ms IS NOT NULL"
    )


def prefilter_by_lookback(log: DataFrame, collection: Collection) -> DataFrame:
    """Apply a coarse lookback filter to the raw timestamp, so file statistics can skip data."""
    if collection.horizon is None:
        return log
    return log.filter(may_be_at_or_after("event_time", collection.horizon))


def filter_eligible_events(events_df: DataFrame, collection: Collection) -> DataFrame:
    """Keep events in the lookback up to the lagged collection time, to allow for late arrivals."""
    events_df = prefilter_by_lookback(events_df, collection)
    if collection.horizon:
        events_df = events_df.filter(
            F.col("event_ms") >= datetime_to_epoch_ms(collection.horizon)
        )
    return events_df.filter(F.col("event_ms") <= collection.lagged_now_ms)


def get_previously_completed_updates(
    log: DataFrame, collection: Collection
) -> DataFrame:
    """Return the IDs of updates whose completion was reported by an earlier collection."""
    return (
        filter_eligible_events(update_events(log), collection)
        .filter(f"{UPDATE_ENDED} AND event_ms < {collection.lagged_cursor_ms}")
        .select("update_id")
        .distinct()
    )


def _with_rejection_reason(log: DataFrame) -> DataFrame:
    """Label each entry with its first failed validation check as `reason`, or null if valid."""
    reason_expr = """CASE
        WHEN kind IS NULL OR kind NOT IN ('create_update', 'update_progress', 'flow_progress')
            THEN 'other_type'
        WHEN lacks_origin THEN 'no_origin'
        WHEN lacks_details THEN 'no_details'
        WHEN event_ms IS NULL THEN 'bad_time'
    END"""
    return _select_log_entries(
        log,
        "origin.update_id",
        "origin IS NULL AS lacks_origin",
        "details IS NULL AS lacks_details",
    ).withColumn("reason", F.expr(reason_expr))


def malformed_events(log: DataFrame) -> DataFrame:
    """Return update and flow entries missing an origin, details or valid time, with the reason."""
    malformed_df = _with_rejection_reason(log).filter("reason != 'other_type'")
    return deduplicate_by_key(malformed_df, ["event_id"]).select(
        "event_id", "workspace_id", "update_id", "kind", "event_time", "reason"
    )


def event_admission_audit(
    spark: SparkSession, data_dir: str, collection: Collection = Collection()
) -> DataFrame:
    """Count the log entries that the feeds accept or reject, by workspace and reason.

    `events` counts distinct entries, while `deliveries` includes duplicates.
    """
    log = read_table(spark, data_dir, "flow_events")
    too_new_reason = F.when(F.col("event_ms") > collection.lagged_now_ms, "too_new")
    counts_df = (
        _with_rejection_reason(log)
        .groupBy(
            "workspace_id",
            "update_id",
            F.coalesce("reason", too_new_reason).alias("fault"),
        )
        .agg(
            F.count_distinct("event_id").alias("events"),
            F.count("*").alias("deliveries"),
        )
    )
    completed_updates_df = get_previously_completed_updates(log, collection).withColumn(
        "ended", F.lit("old_update")
    )
    return (
        lookup(counts_df, completed_updates_df, ["update_id"])
        .groupBy(
            "workspace_id", F.expr("coalesce(fault, ended, 'admitted') AS verdict")
        )
        .agg(F.sum("events").alias("events"), F.sum("deliveries").alias("deliveries"))
    )


def log_records(log: DataFrame) -> DataFrame:
    """Flatten entries of any type that have a parseable timestamp. Duplicates are not removed."""
    return (
        log.withColumn("event_ms", event_time_ms("event_time"))
        .filter("event_ms IS NOT NULL")
        .selectExpr(
            "event_id",
            "event_ms",
            "workspace_id",
            "event_type",
            "level",
            "maturity_level",
            "message",
            "error IS NOT NULL AS is_error",
            "nvl2(error, coalesce(error.fatal, false), NULL) AS error_fatal",
            "coalesce(error.exceptions, array()) AS exceptions",
            *(f"origin.{name}" for name in EVENT_ORIGIN),
        )
    )


def with_numbered_exceptions(records_df: DataFrame, max_exceptions: int) -> DataFrame:
    """Add `exception_1_class_name`, `exception_1_message`, etc. for tools without array support."""
    return records_df.withColumns(
        {
            f"exception_{index + 1}_{field}": F.get("exceptions", index)[field]
            for index in range(max_exceptions)
            for field in ("class_name", "message")
        }
    )


def untimed_entries(log: DataFrame) -> DataFrame:
    """Return deduplicated entries with no parseable timestamp, which `log_records` drops."""
    invalid_time_df = log.filter(event_time_ms("event_time").isNull())
    return deduplicate_by_key(
        invalid_time_df.select(
            "event_id", "workspace_id", "event_type", "event_time", "message"
        ),
        ["event_id"],
    )


def quarantine_entries(
    store: Store,
    data_dir: str,
    table: str,
    select_invalid: Callable[[DataFrame], DataFrame],
) -> None:
    """Quarantine invalid entries in `table`, tracking progress by file as they may lack a time."""
    with unread_rows(store, table, data_dir, "flow_events") as log:
        store.append_new(table, select_invalid(log), ["event_id"])


def update_log_feed(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    collection: Collection = Collection(),
) -> DataFrame:
    """Append entries at or after the cursor to the dataflow log table and return the table."""
    store = Store(spark, store_dir)
    log = read_table(spark, data_dir, "flow_events")
    recent_df = log.filter(may_be_at_or_after("event_time", collection.cursor))
    records_df = log_records(recent_df).filter(
        F.col("event_ms") >= collection.cursor_ms
    )
    if collection.replay:
        records_df = records_df.filter(F.col("event_ms") <= collection.now_ms)
    stored_df, _ = run_concurrently(
        spark,
        lambda: DATAFLOW_LOGS.record(
            store, deduplicate_by_key(records_df, ["event_id"]), collection
        ),
        lambda: quarantine_entries(
            store, data_dir, UNTIMED_LOG_ENTRIES, untimed_entries
        ),
    )
    return stored_df.selectExpr(*records_df.columns)
