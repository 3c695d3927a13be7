"""Windowed streaming aggregation that bounds its state by excluding late data.

The other streams count every row, so they must keep state for every key. This one uses a watermark
to evict old state and writes the excluded rows to a separate table.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.functions.times import (
    epoch_ms,
    format_interval,
    timedelta_to_ms,
    utc_timestamp,
)
from meterwell.plans.sql_queries.feed import QUERY_ENDED
from meterwell.session import checkpoint_dataframe
from meterwell.streaming.runner import TriggerConfig, StreamingJob

UNCOUNTED_QUERIES = "uncounted_warehouse_queries"

_SNAPSHOT_COLUMNS = [
    "query_id",
    "polled_at",
    "warehouse_id",
    "query_end_time_ms",
    "status",
    "duration",
]
# Deduplicate within this many salt buckets first to avoid skew: otherwise, all rows of a heavily
# duplicated query would be shuffled to one task.
_DEDUP_BUCKETS = 64


def _load(
    ended_queries: DataFrame, bucket: timedelta, allowed_lateness: timedelta
) -> DataFrame:
    return (
        ended_queries.withColumn("event_time", F.timestamp_millis("query_end_time_ms"))
        .withWatermark("event_time", format_interval(allowed_lateness))
        .withColumn("share", F.spark_partition_id() % _DEDUP_BUCKETS)
        .dropDuplicatesWithinWatermark(["query_id", "share"])
        .dropDuplicatesWithinWatermark(["query_id"])
        .groupBy("warehouse_id", F.window("event_time", format_interval(bucket)))
        .agg(
            F.count("*").alias("queries"),
            F.expr("count_if(status = 'FAILED') AS failures"),
            F.expr("coalesce(sum(duration), 0) / 1000 AS total_seconds"),
        )
        .select(
            "warehouse_id",
            utc_timestamp(F.unix_millis("window.start")).alias("bucket_start"),
            "queries",
            "failures",
            "total_seconds",
        )
    )


def stream_warehouse_load(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
    bucket: timedelta = timedelta(hours=1),
    allowed_lateness: timedelta = timedelta(days=30),
    clock_skew: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Incrementally update query count, failures and query time per warehouse and time bucket.

    Each query is counted using its first ended snapshot to arrive. Two kinds of snapshot are
    written to `uncounted_warehouse_queries` instead, with a `reason`:

    - The end time is more than `clock_skew` after the poll time, which would advance the watermark
      past valid rows.
    - The end time is more than `allowed_lateness` behind the latest end time.
    """
    stream = StreamingJob("warehouse_load", spark, data_dir, store_dir, trigger)
    ended_queries = (
        stream.read("query_history").filter(QUERY_ENDED).select(*_SNAPSHOT_COLUMNS)
    )
    end_ms = F.col("query_end_time_ms")
    is_future_dated = end_ms > epoch_ms("polled_at") + timedelta_to_ms(clock_skew)
    warehouse_load = _load(
        ended_queries.filter(~is_future_dated), bucket, allowed_lateness
    )
    table = stream.table(
        "live_warehouse_load", warehouse_load.schema, ["warehouse_id", "bucket_start"]
    )

    def process_batch(combined_df: DataFrame, batch_id: int) -> None:
        combined_df = checkpoint_dataframe(combined_df)
        is_late = end_ms <= stream.too_late_ms(batch_id)
        reason = (
            F.when(is_future_dated, "ends_after_its_poll")
            .when(is_late, "too_late")
            .alias("reason")
        )
        uncounted = combined_df.select(*_SNAPSHOT_COLUMNS, reason).filter(
            "reason IS NOT NULL"
        )
        stream.store.replace(f"{UNCOUNTED_QUERIES}/batch={batch_id}", uncounted)
        table.upsert(batch_id, combined_df.filter("queries IS NOT NULL"))

    stream.run(
        warehouse_load.unionByName(ended_queries, allowMissingColumns=True),
        process_batch,
        "update",
    )
    return table.read()
