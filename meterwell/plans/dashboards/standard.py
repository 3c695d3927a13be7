"""Built-in dashboards. Each panel is a regular report that can be copied and customized.

All dashboards take the same parameters. They read the tables available in `store_dir` and derive
the rest, cover the `days` days before `as_of`, and include user identities only if `identity` is
set. The two cost dashboards always use a date range. The others cover the full history by default.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterwell.functions.times import start_of_day
from meterwell.operators.report import (
    Listing,
    Report,
    count,
    latest,
    max_measure,
    mean,
    per_second,
    percentage,
    percentile,
    total,
    unique,
)
from meterwell.plans.dashboards.event_sources import EventSources
from meterwell.plans.dashboards.panels import Panel, run_panels, within
from meterwell.settings import DEFAULT_AS_OF, Days

MINUTE, HOUR, DAY, WEEK = (
    timedelta(**{unit: 1}) for unit in ("minutes", "hours", "days", "weeks")
)

_IS_COMPLETE_EVENT = "event = 'complete'"
_DURATION_MEASURES = {"mean_seconds": mean("duration / 1000")}


def _build_report_panel(source: str, measures, *facets: str, **options) -> Panel:
    return Panel(source, Report(measures, facets=facets, **options))


def _build_listing_panel(source: str, *columns: str, **options) -> Panel:
    return Panel(source, Listing(columns, **options))


def consumption_panels(as_of: date = DEFAULT_AS_OF, days: int = 31) -> dict[str, Panel]:
    until = start_of_day(as_of)
    period_panel = partial(
        _build_report_panel,
        "daily_usage_by_compute",
        since=until - days * DAY,
        until=until,
    )
    breakdowns = {
        "sku": ("sku_name", "true"),
        "cluster": ("cluster_name", "NOT startswith(cluster_name, 'job')"),
        "job_cluster": ("cluster_name", "startswith(cluster_name, 'job')"),
        "warehouse": ("warehouse_name", "warehouse_name IS NOT NULL"),
    }
    usage_measures = {"list_cost": total("list_cost"), "quantity": total("quantity")}
    return {
        "total": period_panel(usage_measures, compare_with=61 * DAY),
        "by_sku": period_panel(usage_measures, "sku_name"),
        "daily": period_panel(usage_measures, bucket=DAY, fill_gaps=True),
        **{
            f"daily_by_{name}": period_panel(
                usage_measures, facet, where=condition, bucket=DAY
            )
            for name, (facet, condition) in breakdowns.items()
        },
    }


def job_cost_panels(as_of: date = DEFAULT_AS_OF, days: int = 31) -> dict[str, Panel]:
    until = start_of_day(as_of)
    period_panel = partial(_build_report_panel, since=until - days * DAY, until=until)
    weekly_panel = partial(
        _build_report_panel, since=until - WEEK, until=until, compare_with=WEEK
    )
    job_columns = ("workspace_id", "workspace_name", "job_id", "job_name")
    cost = {"list_cost": total("list_cost")}
    last_seen = {"last_seen_ms": max_measure("last_seen_ms")}
    return {
        "total": period_panel("daily_job_spend", cost, compare_with=61 * DAY),
        "weekly_by_workspace": weekly_panel(
            "daily_job_spend",
            cost,
            "workspace_name",
            since=until - 13 * WEEK,
            compare_with=26 * WEEK,
            bucket=WEEK,
        ),
        "top_spenders": period_panel(
            "daily_job_spend",
            cost,
            "job_name",
            "workspace_name",
            "run_as",
            where="workspace_id IS NOT NULL AND job_id IS NOT NULL",
            top=20,
        ),
        "this_week": weekly_panel(
            "daily_job_costs", cost, "job_name", "workspace_name", bucket=DAY, top=20
        ),
        "weekly_growth": weekly_panel(
            "daily_job_costs",
            cost,
            *job_columns,
            top=100,
            derived={"growth": "list_cost - earlier_list_cost"},
        ),
        "costliest_jobs": period_panel(
            "daily_job_costs",
            {**cost, "runs": latest("runs"), **last_seen},
            *job_columns,
            top=100,
        ),
        "costliest_runs": period_panel(
            "daily_run_costs", {**cost, **last_seen}, *job_columns, "run_id", top=100
        ),
        "most_failures": period_panel(
            "daily_failures",
            {"failures": total("failures"), "runs": total("runs"), **cost, **last_seen},
            *job_columns,
            top=100,
        ),
        "most_repairs": period_panel(
            "repairs",
            {
                "repairs": total("repairs"),
                "repair_seconds": total("repair_time_seconds"),
                **cost,
            },
            *job_columns,
            "run_id",
            top=100,
        ),
        "outliers": period_panel(
            "daily_run_costs",
            {
                "runs": count(),
                "total_cost": total("list_cost"),
                "mean_cost": mean("list_cost"),
                "max_cost": max_measure("list_cost"),
                "p90_cost": percentile("list_cost", 0.9),
            },
            *job_columns,
            top=100,
            derived={"deviation": "max_cost - p90_cost"},
        ),
    }


def query_panels() -> dict[str, Panel]:
    report_panel = partial(_build_report_panel, "query_events")
    listing_panel = partial(_build_listing_panel, "query_events")
    preview_expr = "left(query_text, 100) AS query"
    load_measures = {"executions": count(), "total_seconds": total("duration / 1000")}
    selectivity_expr = "try_divide(100 * rows_produced_count, rows_read_count)"
    return {
        "headline": report_panel(
            {
                "finished": count("status = 'FINISHED'"),
                "failed": count("is_error"),
                "spilling": count("spill_to_disk_bytes > 0"),
                "shuffling": count("network_sent_bytes > 0"),
                "pruning": count("pruned_bytes > 0 OR pruned_files_count > 0"),
                "overload_queued": count("overloading_queue_start_timestamp > 0"),
            }
        ),
        "by_minute": report_panel(
            {
                "finished_per_second": per_second("status = 'FINISHED'"),
                "error_percent": percentage("is_error"),
                **_DURATION_MEASURES,
            },
            bucket=MINUTE,
        ),
        "latency_by_text": report_panel(
            _DURATION_MEASURES, "query_text", bucket=HOUR, top=10
        ),
        "unfinished_by_text": report_panel(
            {"unfinished_percent": percentage("status != 'FINISHED'")},
            "query_text",
            bucket=MINUTE,
            top=10,
        ),
        "failures_by_text": report_panel(
            {"failures": count()}, "query_text", where="is_error"
        ),
        "spill_by_text": report_panel(
            {"mean_bytes": mean("spill_to_disk_bytes")},
            "query_text",
            where="spill_to_disk_bytes > 0",
        ),
        "load_by_warehouse": report_panel(load_measures, "warehouse_name", bucket=HOUR),
        "load_by_user": report_panel(load_measures, "user_name", bucket=HOUR),
        "history": listing_panel(
            "status",
            preview_expr,
            "query_start_time_ms",
            "duration",
            "user_name",
            "query_link",
        ),
        "failures": listing_panel(
            preview_expr, "error_message", "query_link", where="is_error"
        ),
        "least_returned": listing_panel(
            "rows_produced_count",
            "rows_read_count",
            f"{selectivity_expr} AS percent",
            preview_expr,
            "query_link",
            where=f"{selectivity_expr} IS NOT NULL",
            rank_by=f"-{selectivity_expr}",
        ),
        **{
            title: listing_panel(
                metric,
                "query_text",
                "query_link",
                where=f"{metric} > 0",
                rank_by=metric,
            )
            for title, metric in (
                ("most_spill", "spill_to_disk_bytes"),
                ("most_shuffle", "network_sent_bytes"),
            )
        },
    }


def job_run_panels() -> dict[str, Panel]:
    daily_panel = partial(_build_report_panel, where=_IS_COMPLETE_EVENT, bucket=DAY)
    active_measures = {name: latest(name) for name in ("running_runs", "blocked_tasks")}
    return {
        "active": _build_report_panel(
            "job_run_summaries", active_measures, "workspace"
        ),
        "open_runs": _build_listing_panel(
            "open_job_runs",
            "workspace",
            "run_id",
            "run_name",
            "start_ms",
            "run_link",
            limit=None,
        ),
        "run_duration": daily_panel("job_run_events", _DURATION_MEASURES, "run_name"),
        "task_duration": daily_panel(
            "task_run_events", _DURATION_MEASURES, "run_name", "task_key"
        ),
        "task_queue_time": daily_panel(
            "task_run_events",
            {"mean_seconds": mean("queue_duration / 1000")},
            "task_key",
        ),
        "slowest_runs": _build_listing_panel(
            "job_run_events",
            "workspace",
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
            "run_link",
            where=_IS_COMPLETE_EVENT,
            rank_by="duration",
        ),
        "spark_jobs": _build_listing_panel(
            "spark_job_events",
            "workspace",
            "cluster_name",
            "app_name",
            "description",
            "spark_job_id",
            "duration",
            "job_id",
            "task_run_id",
            "task_link",
            where=f"{_IS_COMPLETE_EVENT} AND task_run_id IS NOT NULL",
            limit=None,
        ),
    }


def dataflow_panels() -> dict[str, Panel]:
    completed_panel = partial(_build_report_panel, where=_IS_COMPLETE_EVENT)
    update_columns = ("workspace", "cluster_name", "pipeline_name", "short_update")
    outcome_columns = ("completion_ms", "status", "duration", "update_link")
    flow_columns = ("workspace", "pipeline_name", "flow_name")
    state_columns = (
        "running_pipelines",
        "waiting_for_resources_updates",
        "queued_flows",
    )
    return {
        "active": _build_report_panel(
            "dataflow_summaries",
            {name: latest(name) for name in state_columns},
            "workspace",
        ),
        "open_updates": _build_listing_panel(
            "open_updates", *update_columns, "creation_ms", "update_link", limit=None
        ),
        "updates": _build_listing_panel(
            "update_events",
            *update_columns,
            "creation_ms",
            *outcome_columns,
            where=_IS_COMPLETE_EVENT,
        ),
        "update_duration": completed_panel(
            "update_events", _DURATION_MEASURES, *flow_columns[:2], bucket=DAY
        ),
        "flows": _build_listing_panel(
            "flow_run_events",
            *update_columns,
            "flow_name",
            "queue_ms",
            *outcome_columns,
            where=_IS_COMPLETE_EVENT,
        ),
        "flow_queue_time": completed_panel(
            "flow_run_events",
            {"mean_seconds": mean("queue_duration / 1000")},
            *flow_columns,
            bucket=DAY,
        ),
        "flow_volume": completed_panel(
            "flow_run_events",
            {
                "mean_rows": mean("num_output_rows"),
                "mean_backlog_bytes": mean("backlog_bytes"),
            },
            *flow_columns,
        ),
        "failed_expectations": _build_listing_panel(
            "expectation_events",
            *update_columns,
            "flow_name",
            "name",
            "dataset",
            "failed_records",
            where="failed_records > 0",
            limit=None,
        ),
    }


def spark_panels() -> dict[str, Panel]:
    job_panel, stage_panel, task_panel = (
        partial(_build_report_panel, f"spark_{entity}_events", where=_IS_COMPLETE_EVENT)
        for entity in ("job", "stage", "task")
    )
    slowest_panel = partial(
        _build_listing_panel, where=_IS_COMPLETE_EVENT, rank_by="duration"
    )
    outcome_columns = ("completion_ms", "status", "duration")
    memory_measures = {"mean_bytes": mean("memory_used")}
    job_count_columns = [
        "num_completed_stages",
        "num_skipped_stages",
        "num_failed_stages",
        "num_failed_tasks",
    ]
    stage_count_columns = ["num_complete_tasks", "num_killed_tasks", "num_failed_tasks"]
    rdd_columns = ("app_name", "rdd_id", "rdd_name")
    return {
        "jobs_by_status": job_panel({"jobs": count()}, "app_name", "status"),
        "open_jobs": _build_report_panel(
            "open_spark_jobs",
            {"jobs": count()},
            "app_name",
            "spark_job_id",
            "description",
            "submission_ms",
        ),
        "job_counts": job_panel(
            {name: latest(name) for name in job_count_columns},
            "app_name",
            "spark_job_id",
            "submission_ms",
        ),
        "job_duration": job_panel(_DURATION_MEASURES, "app_name", bucket=DAY),
        "slowest_jobs": slowest_panel(
            "spark_job_events",
            "app_name",
            "spark_job_id",
            "description",
            "submission_ms",
            *outcome_columns,
        ),
        "stages_by_status": stage_panel({"stages": count()}, "app_name", "status"),
        "stage_counts": stage_panel(
            {name: latest(name) for name in stage_count_columns},
            "app_name",
            "stage_id",
            "attempt_id",
            "submission_ms",
        ),
        "stage_time": stage_panel(
            {
                **_DURATION_MEASURES,
                "mean_executor_run_seconds": mean("executor_run_time / 1000"),
                "mean_gc_seconds": mean("jvm_gc_time / 1000"),
            },
            "app_name",
            "description",
        ),
        "slowest_stages": slowest_panel(
            "spark_stage_events",
            "app_name",
            "description",
            "stage_id",
            "attempt_id",
            "first_task_launched_ms",
            *outcome_columns,
        ),
        "tasks_by_status": task_panel(
            {"tasks": count()}, "app_name", "stage_id", "status"
        ),
        "task_duration": task_panel(
            _DURATION_MEASURES, "app_name", "stage_description"
        ),
        "slowest_tasks": slowest_panel(
            "spark_task_events",
            "app_name",
            "stage_description",
            "stage_id",
            "stage_attempt_id",
            "task_id",
            "launch_ms",
            *outcome_columns,
        ),
        "executor_memory": _build_report_panel(
            "executor_samples", memory_measures, "app_name", "executor_id", bucket=HOUR
        ),
        "active_executors": _build_report_panel(
            "executor_samples",
            {"executors": unique("executor_id")},
            "app_name",
            where="is_active",
        ),
        "cached_partitions": _build_report_panel(
            "rdd_partition_samples",
            {"partitions": unique("struct(rdd_id, rdd_name, block_name)")},
            "app_name",
        ),
        "rdd_memory": _build_report_panel(
            "rdd_samples", memory_measures, *rdd_columns, bucket=HOUR
        ),
        "block_memory": _build_report_panel(
            "rdd_partition_samples",
            memory_measures,
            *rdd_columns,
            "block_name",
            bucket=HOUR,
        ),
    }


def cluster_health_panels() -> dict[str, Panel]:
    log_panel = partial(_build_listing_panel, limit=1000)
    host_columns = ("workspace", "cluster_name", "hostname")
    return {
        "cpu": _build_report_panel(
            "host_samples",
            {"mean_percent": mean("cpu_percent")},
            "node_role",
            "cluster_name",
            "hostname",
            bucket=HOUR,
        ),
        "log4j": log_panel(
            "log_records",
            *host_columns,
            "level",
            "message",
            where="log_type = 'driver-log4j'",
        ),
        "listener_events": log_panel(
            "listener_events",
            *host_columns[:2],
            "spark_context_id",
            "event_name",
            "app_name",
            "spark_job_id",
            "stage_id",
            "task_id",
        ),
        "executor_output": log_panel(
            "log_records",
            *host_columns,
            "app_id",
            "message",
            where="log_type = 'executor-stdout'",
        ),
    }


def consumption_dashboard(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    days: int = 31,
    identity: bool = False,
) -> DataFrame:
    """Report the period's usage and cost in total, by day, and by SKU, cluster and warehouse."""
    panels = consumption_panels(as_of, days)
    return run_panels(panels, EventSources(spark, data_dir, store_dir, identity))


def job_cost_dashboard(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    days: int = 31,
    identity: bool = False,
) -> DataFrame:
    """Report job spend, its trend, and the top jobs by cost, failures and repairs."""
    panels = job_cost_panels(as_of, days)
    return run_panels(panels, EventSources(spark, data_dir, store_dir, identity))


def query_dashboard(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date | None = None,
    days: int | None = None,
    identity: bool = False,
) -> DataFrame:
    """Report SQL query health, throughput and load, plus recent and worst-performing queries."""
    panels = within(query_panels(), Days.period(as_of, days))
    return run_panels(panels, EventSources(spark, data_dir, store_dir, identity))


def job_run_dashboard(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date | None = None,
    days: int | None = None,
    identity: bool = False,
) -> DataFrame:
    """Report active, open and slow job runs, with daily durations and queue times."""
    panels = within(job_run_panels(), Days.period(as_of, days))
    return run_panels(panels, EventSources(spark, data_dir, store_dir, identity))


def dataflow_dashboard(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date | None = None,
    days: int | None = None,
    identity: bool = False,
) -> DataFrame:
    """Report active and recent updates and flows, durations, volumes and failed expectations."""
    panels = within(dataflow_panels(), Days.period(as_of, days))
    return run_panels(panels, EventSources(spark, data_dir, store_dir, identity))


def spark_dashboard(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date | None = None,
    days: int | None = None,
    identity: bool = False,
) -> DataFrame:
    """Report Spark job, stage and task outcomes and durations, plus executor and cache memory."""
    panels = within(spark_panels(), Days.period(as_of, days))
    return run_panels(panels, EventSources(spark, data_dir, store_dir, identity))


def cluster_health_dashboard(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date | None = None,
    days: int | None = None,
    identity: bool = False,
) -> DataFrame:
    """Report cluster node CPU load and the latest log4j, event log and executor output."""
    panels = within(cluster_health_panels(), Days.period(as_of, days))
    return run_panels(panels, EventSources(spark, data_dir, store_dir, identity))
