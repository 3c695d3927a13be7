"""Streaming jobs for Spark job and stage snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.functions.job_groups import LAUNCHER_IDS, extract_launcher_ids
from meterwell.operators.joins import lookup
from meterwell.operators.snapshots import get_latest_snapshots
from meterwell.plans.spark_apps.work import (
    HAS_LAUNCHER,
    STAGE_KEY,
    STAGE_ATTEMPT_KEY,
    explode_job_stages,
)
from meterwell.streaming.runner import FIRST_SEEN_COLUMN, TriggerConfig, StreamingJob

_STAGE_JOB_LINK_COLUMNS = [*STAGE_KEY, "polled_at", "spark_job_id", *LAUNCHER_IDS]
_STAGE_ATTEMPT_COLUMNS = [*STAGE_ATTEMPT_KEY, "polled_at", "status"]
_STAGE_FIRST_SEEN_COLUMNS = [*STAGE_KEY, FIRST_SEEN_COLUMN]


def stream_stage_groups(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally update the status and launcher IDs of every stage attempt.

    A job may arrive at any time before or after its stages, but a stream-stream join would only
    match them within a watermark. Instead, stage-to-job links are stored in a table, and each
    micro-batch upserts the attempts that have a new snapshot or a changed link.
    """
    stream = StreamingJob("stage_groups", spark, data_dir, store_dir, trigger)
    jobs = (
        stream.read("spark_jobs")
        .withColumns(extract_launcher_ids("job_group"))
        .filter(HAS_LAUNCHER)
    )
    candidate_links = explode_job_stages(jobs).select(*_STAGE_JOB_LINK_COLUMNS)
    attempts = (
        stream.read("spark_stages")
        .withColumn("status", F.lower("status"))
        .select(*_STAGE_ATTEMPT_COLUMNS)
    )
    combined_df = attempts.unionByName(candidate_links, allowMissingColumns=True)

    links_table = stream.table_by_arrival(
        "live_stage_links", candidate_links.schema, STAGE_KEY
    )
    stages_table = stream.table_by_arrival(
        "live_stages", combined_df.schema, STAGE_ATTEMPT_KEY
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_links = batch_df.filter("spark_job_id IS NOT NULL").select(
            *_STAGE_JOB_LINK_COLUMNS, FIRST_SEEN_COLUMN
        )
        links_table.upsert_best(
            batch_id, incoming_links, least=["spark_job_id"], greatest=["polled_at"]
        )

        incoming_attempts = batch_df.filter("spark_job_id IS NULL").select(
            *_STAGE_ATTEMPT_COLUMNS, FIRST_SEEN_COLUMN
        )
        affected_keys = incoming_attempts.select(*_STAGE_FIRST_SEEN_COLUMNS).union(
            links_table.changes(batch_id).select(*_STAGE_FIRST_SEEN_COLUMNS)
        )
        stored_attempts = stages_table.matching(
            affected_keys, _STAGE_FIRST_SEEN_COLUMNS
        ).select(*incoming_attempts.columns)
        latest_attempts = get_latest_snapshots(
            incoming_attempts.union(stored_attempts), STAGE_ATTEMPT_KEY
        )
        launchers = links_table.matching(affected_keys).drop("polled_at")
        stages_table.upsert(
            batch_id, lookup(latest_attempts, launchers, _STAGE_FIRST_SEEN_COLUMNS)
        )

    stream.run_by_key(combined_df, STAGE_KEY, process_batch)
    return stages_table.read().drop("polled_at", FIRST_SEEN_COLUMN)
