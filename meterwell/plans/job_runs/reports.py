"""Job run reports: open runs, slowest runs, daily durations and hourly state counts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwell.functions.links import run_link, short_workspace_name
from meterwell.functions.times import (
    DAY_MS,
    HOUR_MS,
    epoch_ms,
    floor_to,
    datetime_to_epoch_ms,
    start_of_day,
    timedelta_to_ms,
    format_timestamp,
    utc_date,
    utc_timestamp,
)
from meterwell.operators.enrichment import with_workspace
from meterwell.operators.ranking import top
from meterwell.operators.snapshots import get_latest_snapshots
from meterwell.plans.job_runs.runs import (
    ACTIVE_STATES,
    PHASE_DURATION_COLUMNS,
    RUN_KEY,
    read_latest_runs,
    run_duration,
    task_duration,
    task_fields,
)
from meterwell.settings import DEFAULT_AS_OF
from meterwell.sources.tables import read_table, read_tables


def open_job_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return started runs with no TERMINATED snapshot, which excludes runs under repair."""
    snapshots, resources = read_tables(spark, data_dir, "job_runs", "resource_list")
    detail_columns = ["job_id", "run_name", "state", "start_ms"]
    runs = (
        snapshots.groupBy(*RUN_KEY)
        .agg(
            F.expr("any(start_ms > 0) AND NOT any(state <=> 'TERMINATED') AS is_open"),
            F.max_by(F.struct(*detail_columns), "polled_at").alias("newest"),
        )
        .filter("is_open")
        .select(*RUN_KEY, "newest.*")
    )
    return with_workspace(runs, resources).select(
        *RUN_KEY,
        *detail_columns,
        format_timestamp("start_ms").alias("started"),
        short_workspace_name().alias("workspace"),
        run_link().alias("run_link"),
    )


def completions(runs: DataFrame) -> DataFrame:
    """Return one row of timings per terminated run (`entity` is `run`) and task (`task`)."""
    run = F.struct(
        F.lit("run").alias("entity"),
        F.lit(None).cast("string").alias("task_key"),
        "state",
        "end_ms",
        "queue_duration",
        run_duration().alias("duration"),
    )
    common_fields = ("task_key", "state", "end_ms", "queue_duration")
    tasks = F.transform(
        task_fields(*common_fields, *PHASE_DURATION_COLUMNS),
        lambda task: F.struct(
            F.lit("task").alias("entity"),
            *(task[name].alias(name) for name in common_fields),
            task_duration(task).alias("duration"),
        ),
    )
    entries = F.inline(F.concat(F.array(run), F.coalesce(tasks, F.array())))
    return (
        runs.select("run_name", entries)
        .filter("state = 'TERMINATED' AND end_ms > 0")
        .fillna(0, ["queue_duration"])
    )


def run_duration_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily mean duration and queue time of ended runs and tasks by run name and task key."""
    return (
        completions(read_latest_runs(spark, data_dir))
        .groupBy("entity", "run_name", "task_key", utc_date("end_ms").alias("end_date"))
        .agg(
            F.count("*").alias("completions"),
            F.expr("avg(duration) / 1000 AS mean_seconds"),
            F.expr("avg(queue_duration) / 1000 AS mean_queue_seconds"),
        )
    )


def slowest_job_runs(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Return the top `limit` terminated runs by duration, with a link to each run."""
    terminated_runs = read_latest_runs(spark, data_dir).filter("state = 'TERMINATED'")
    slowest_runs = top(
        terminated_runs.withColumn("duration", run_duration()),
        [F.desc("duration"), *RUN_KEY],
        limit,
    )
    return with_workspace(
        slowest_runs, read_table(spark, data_dir, "resource_list")
    ).select(
        "place",
        "workspace_id",
        short_workspace_name().alias("workspace"),
        "job_id",
        "run_id",
        "run_name",
        "attempt",
        "start_ms",
        "end_ms",
        "run_type",
        "trigger_type",
        "termination_code",
        "termination_type",
        "duration",
        run_link().alias("run_link"),
    )


def job_run_state_series(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    days: int = 14,
    lookback: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Count runs by workspace and active state at each hour boundary in the `days` up to `as_of`.

    A snapshot is valid from the first hour boundary at or after its poll time until the next
    snapshot takes effect or the run's start leaves the lookback window. Each snapshot is exploded
    into the few hours it covers, which avoids a range join between hours and runs.
    """
    range_end_ms = datetime_to_epoch_ms(start_of_day(as_of))
    range_start_ms = range_end_ms - days * DAY_MS

    hour_floor = floor_to(epoch_ms("polled_at"), HOUR_MS)
    hour_ceil = hour_floor + F.when(
        F.col("polled_at") > utc_timestamp(hour_floor), HOUR_MS
    ).otherwise(0)
    snapshots = (
        read_table(spark, data_dir, "job_runs")
        .filter(F.col("polled_at") <= utc_timestamp(F.lit(range_end_ms)))
        .withColumn("from_ms", F.greatest(hour_ceil, F.lit(range_start_ms)))
    )
    next_from_ms = F.lead("from_ms").over(
        Window.partitionBy(*RUN_KEY).orderBy("from_ms")
    )
    until_ms = F.least(
        next_from_ms - 1,
        F.col("start_ms") + timedelta_to_ms(lookback),
        F.lit(range_end_ms),
    )
    return (
        get_latest_snapshots(snapshots, [*RUN_KEY, "from_ms"])
        .withColumn("until_ms", until_ms)
        .filter(F.col("state").isin(*ACTIVE_STATES))
        .filter("start_ms IS NOT NULL AND from_ms <= until_ms")
        .selectExpr("*", f"explode(sequence(from_ms, until_ms, {HOUR_MS})) AS hour_ms")
        .groupBy("workspace_id", "hour_ms", "state")
        .agg(F.count("*").alias("runs"))
        .select(
            "workspace_id", utc_timestamp("hour_ms").alias("as_of"), "state", "runs"
        )
    )
