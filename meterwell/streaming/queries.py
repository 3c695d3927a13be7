"""Streaming jobs for SQL queries. Each query is counted once, using its earliest ended snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.functions.times import epoch_ms, utc_timestamp
from meterwell.operators.enrichment import with_warehouse
from meterwell.operators.snapshots import first_per_key
from meterwell.plans.sql_queries.feed import QUERY_ENDED, to_query_events
from meterwell.plans.sql_queries.reports import (
    MINUTE_METRICS,
    end_minute,
    compute_minute_rates,
)
from meterwell.session import checkpoint_dataframe
from meterwell.sources.tables import read_table
from meterwell.streaming.runner import FIRST_SEEN_COLUMN, TriggerConfig, StreamingJob

_EVENT_COLUMNS = [
    "query_id",
    "workspace_id",
    "warehouse_id",
    "warehouse_name",
    "statement_type",
    "status",
    "query_text",
    "is_error",
    "error_message",
    "query_start_time_ms",
    "query_end_time_ms",
    "duration",
]
_WAREHOUSE_MINUTE_KEY = ["warehouse_id", "minute_ms"]


def _get_earliest_snapshots(snapshots: DataFrame) -> DataFrame:
    return first_per_key(snapshots, ["query_id"], ["polled_at"])


def stream_query_feed(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Record each ended query exactly once, even with late or duplicate snapshots.

    State is kept for every query, with no watermark, so late data is never dropped.
    """
    stream = StreamingJob("query_feed", spark, data_dir, store_dir, trigger)
    resources = read_table(spark, data_dir, "resource_list")
    ended_queries = to_query_events(stream.read("query_history").filter(QUERY_ENDED))
    events = with_warehouse(ended_queries, resources).select(
        *_EVENT_COLUMNS, "polled_at"
    )
    table = stream.table_by_arrival("live_query_events", events.schema, ["query_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert_best(batch_id, batch_df, least=["polled_at"])

    stream.run_by_key(events, ["query_id"], process_batch, _get_earliest_snapshots)
    return table.read().drop("polled_at", FIRST_SEEN_COLUMN)


def stream_query_rates(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally update each warehouse's per-minute throughput, error rate and latency.

    A ledger table stores each query's contribution to the totals. When an earlier snapshot arrives
    late, the previous contribution is retracted from its minute and the new one is added.
    """
    stream = StreamingJob("query_rates", spark, data_dir, store_dir, trigger)
    query_metrics = (
        stream.read("query_history")
        .filter(QUERY_ENDED)
        .select(
            "query_id",
            "polled_at",
            "warehouse_id",
            epoch_ms(end_minute()).alias("minute_ms"),
            *(
                F.expr(metric_expr).alias(name)
                for name, metric_expr in MINUTE_METRICS.items()
            ),
        )
    )
    ledger_table = stream.table_by_arrival(
        "live_query_ledger", query_metrics.schema, ["query_id"]
    )
    totals_table = stream.table(
        "live_query_minutes",
        _to_signed_metrics(query_metrics, 1).schema,
        _WAREHOUSE_MINUTE_KEY,
        "minute_ms",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ledger_table.upsert_best(batch_id, batch_df, least=["polled_at"])
        additions = ledger_table.changes(batch_id)
        retractions = ledger_table.matching(additions, before=batch_id)
        deltas = checkpoint_dataframe(
            _to_signed_metrics(additions, 1).union(_to_signed_metrics(retractions, -1))
        )
        minute_totals = (
            deltas.union(totals_table.matching(deltas))
            .groupBy(*_WAREHOUSE_MINUTE_KEY)
            .agg(*(F.sum(name).alias(name) for name in MINUTE_METRICS))
        )
        totals_table.upsert(batch_id, minute_totals, remove=F.col("queries") == 0)

    stream.run_by_key(
        query_metrics, ["query_id"], process_batch, _get_earliest_snapshots
    )
    minute_totals = totals_table.read().withColumn(
        "minute_start", utc_timestamp("minute_ms")
    )
    return compute_minute_rates(minute_totals, "warehouse_id")


def _to_signed_metrics(query_metrics: DataFrame, sign: int) -> DataFrame:
    return query_metrics.selectExpr(
        *_WAREHOUSE_MINUTE_KEY,
        *(f"{sign} * {name} AS {name}" for name in MINUTE_METRICS),
    )
