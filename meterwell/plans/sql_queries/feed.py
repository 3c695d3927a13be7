"""Build one flat event per completed SQL query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.operators.enrichment import enrich_events, with_warehouse, with_workspace
from meterwell.operators.snapshots import get_latest_snapshots
from meterwell.plans.events import EventTable
from meterwell.settings import Collection
from meterwell.sources.new_files import read_recent_snapshots
from meterwell.sources.schemas import QUERY_METRICS
from meterwell.sources.store import Store
from meterwell.sources.tables import read_table

QUERY_EVENTS = EventTable("query_events", ("query_id",), began="query_start_time_ms")

# Query text in events is truncated to this many characters.
MAX_EVENT_TEXT_LENGTH = 4096
QUERY_ENDED = (
    "status IN ('FINISHED', 'FAILED', 'CANCELED') AND query_end_time_ms IS NOT NULL"
)

_COLUMNS = [
    "query_id",
    "workspace_id",
    "workspace_name",
    "workspace_url",
    "warehouse_id",
    "warehouse_name",
    "warehouse_creator",
    "statement_type",
    "status",
    "query_text",
    "plans_state",
    "is_error",
    "error_message",
    "user_id",
    "user_name",
    "executed_as_user_id",
    "executed_as_user_name",
    "query_start_time_ms",
    "execution_end_time_ms",
    "query_end_time_ms",
    "duration",
    "is_final",
    *QUERY_METRICS,
]
_IDENTITY_COLUMNS = {
    "warehouse_creator",
    "user_id",
    "user_name",
    "executed_as_user_id",
    "executed_as_user_name",
}


def to_query_events(snapshots: DataFrame) -> DataFrame:
    """Truncate `query_text`, add `is_error`, and keep `error_message` only for failed queries."""
    return snapshots.withColumns(
        {
            "query_text": F.substring("query_text", 1, MAX_EVENT_TEXT_LENGTH),
            "is_error": F.expr("status = 'FAILED'"),
            "error_message": F.expr("IF(status = 'FAILED', error_message, NULL)"),
        }
    )


def ended_queries(snapshots: DataFrame) -> DataFrame:
    """Return queries whose latest snapshot shows them completed, formatted by `to_query_events`."""
    return get_latest_snapshots(to_query_events(snapshots), ["query_id"]).filter(
        QUERY_ENDED
    )


def read_ended_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return ended_queries(read_table(spark, data_dir, "query_history"))


def query_events(
    snapshots: DataFrame, resources: DataFrame, collection: Collection
) -> DataFrame:
    """Return enriched events for queries that ended in `[lagged_cursor_ms, lagged_now_ms)`."""
    queries = (
        ended_queries(collection.polled_by_now(snapshots))
        .filter(collection.within_lookback(F.col("query_start_time_ms")))
        .filter(f"query_end_time_ms >= {collection.lagged_cursor_ms}")
        .filter(f"query_end_time_ms < {collection.lagged_now_ms}")
        .select("*", "metrics.*")
    )

    def add_metadata(df: DataFrame) -> DataFrame:
        return with_warehouse(
            with_workspace(df, resources), resources, collection.identity
        )

    return enrich_events(
        queries, resources, ["warehouse_id", "workspace_id"], add_metadata
    ).selectExpr(
        *(
            name
            for name in _COLUMNS
            if collection.identity or name not in _IDENTITY_COLUMNS
        ),
        "query_end_time_ms AS event_ms",
    )


def query_feed(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    collection: Collection = Collection(identity=True),
) -> DataFrame:
    """Append an event, with all metrics, for each query that ended since the cursor.

    Returns the event table. User and creator columns are omitted unless `collection.identity`
    is set.
    """
    store = Store(spark, store_dir)
    snapshots = read_recent_snapshots(
        store, QUERY_EVENTS.name, data_dir, "query_history", collection
    )
    events = query_events(
        snapshots, read_table(spark, data_dir, "resource_list"), collection
    )
    stored_events = QUERY_EVENTS.record(store, events, collection)
    return stored_events.selectExpr(*events.drop("event_ms").columns)
