"""Stream lifecycle events from job run snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.operators.lifecycle import build_lifecycle_events
from meterwell.plans.job_runs.runs import RUN_KEY, run_duration
from meterwell.streaming.runner import TriggerConfig, StreamingJob

_EVENT_KEY = [*RUN_KEY, "event", "event_ms"]


def stream_job_run_feed(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Record each run start and completion exactly once, from the earliest poll that reported it.

    The event time is part of the key, so a repaired run produces a second completion event.
    """
    stream = StreamingJob("job_run_feed", spark, data_dir, store_dir, pace)
    events = build_lifecycle_events(
        stream.read("job_runs").withColumn("duration", run_duration()),
        start_at=F.expr("IF(start_ms > 0, start_ms, NULL)"),
        complete_at=F.expr("IF(state = 'TERMINATED' AND end_ms > 0, end_ms, NULL)"),
        outcome=["termination_code", "duration"],
    ).select(
        *_EVENT_KEY, "job_id", "run_name", "termination_code", "duration", "polled_at"
    )
    table = stream.table("live_job_run_events", events.schema, _EVENT_KEY, "event_ms")
    stream.run(
        events,
        lambda batch_df, batch_id: table.upsert_best(
            batch_id, batch_df, least=["polled_at"]
        ),
    )
    return table.read().drop("polled_at")
