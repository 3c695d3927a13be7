"""The four job cost reports, stored in a shared table partitioned by `query_id`."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.functions.money import COST_TYPE, total_cost
from meterwell.functions.times import epoch_ms
from meterwell.operators.enrichment import with_workspace
from meterwell.operators.sizes import hint_merge_unless_small
from meterwell.plans.billing.attribution import (
    FAILED,
    RUN_KEYS,
    UNSUCCESSFUL,
    cost_of_results,
)
from meterwell.plans.billing.job_definitions import with_job_name
from meterwell.plans.billing.pricing import read_job_costs
from meterwell.plans.billing.usage import build_out_of_scope_filter
from meterwell.session import checkpoint_dataframe, once
from meterwell.settings import BillingScope, Days
from meterwell.sources.schemas import to_ddl
from meterwell.sources.store import Store
from meterwell.sources.tables import read_table, read_tables

JOB_COSTS = "job_costs"
JOB_DAY_KEYS = ("job_id", "usage_date", "workspace_id")

# Schema of the job cost table, excluding `query_id`. Columns a report does not use are null.
JOB_COST_COLUMNS = {
    "query_title": "string",
    "workspace_id": "string",
    "workspace_name": "string",
    "workspace_url": "string",
    "usage_date": "date",
    "job_id": "string",
    "run_id": "string",
    "job_name": "string",
    "run_as": "string",
    "runs": "bigint",
    "failures": "bigint",
    "repairs": "bigint",
    "list_cost": COST_TYPE,
    "last_seen_ms": "bigint",
    "repair_time_seconds": "bigint",
    "last_day": "date",
}

# Predicates for the run results that the failure and repair reports attribute cost to.
_CHARGED_RESULTS = {"failed": FAILED, "unsuccessful": UNSUCCESSFUL}


@dataclass(frozen=True)
class CostReport:
    """A report stored in the job cost table, which is partitioned by report and day."""

    query_id: str
    title: str

    @property
    def table(self) -> str:
        return f"{JOB_COSTS}/query_id={self.query_id}"

    def read(self, store: Store) -> DataFrame:
        return store.read(self.table, to_ddl(JOB_COST_COLUMNS))

    def publish(
        self,
        rows: DataFrame,
        data_dir: str,
        store_dir: str | None,
        identity: bool,
        replace_where: Column,
        filter_retained: Callable[[DataFrame], DataFrame] | None,
    ) -> DataFrame:
        """Add job and workspace names, write the rows, and return the report-specific columns.

        `replace_where` selects the partitions to overwrite and `filter_retained` selects the
        existing rows to preserve. See `Store.replace_days`.
        """
        spark = rows.sparkSession
        versions, resources = read_tables(
            spark, data_dir, "job_versions", "resource_list"
        )
        column_types = {
            name: data_type
            for name, data_type in JOB_COST_COLUMNS.items()
            if identity or name != "run_as"
        }
        report_rows = with_job_name(rows, versions)
        events = with_workspace(report_rows, resources).withColumn(
            "query_title", F.lit(self.title)
        )
        existing_columns = set(events.columns)
        events = events.selectExpr(
            *(
                (
                    name
                    if name in existing_columns
                    else f"CAST(NULL AS {data_type}) AS {name}"
                )
                for name, data_type in column_types.items()
            )
        )
        store = Store(spark, store_dir)
        stored_rows = store.replace_days(
            self.table, events, "usage_date", replace_where, filter_retained
        )
        report_columns = set(report_rows.columns)
        return stored_rows.selectExpr(
            *(name for name in column_types if name in report_columns)
        )


PER_RUN = CostReport(
    "jobs_cost_list_cost_per_job_run", "Daily list cost of each job run"
)
PER_JOB = CostReport("jobs_cost_list_cost_per_job", "Daily list cost of each job")
FAILURES = CostReport(
    "jobs_cost_frequent_failures", "Daily failures of each job and their cost"
)
REPAIRS = CostReport(
    "jobs_cost_most_retries", "Repaired runs and the cost of their retries"
)


def _spend_aggregates() -> list[Column]:
    return [
        F.min("run_as").alias("run_as"),
        total_cost("list_cost").alias("list_cost"),
        epoch_ms(F.max("usage_end_time")).alias("last_seen_ms"),
    ]


def daily_run_costs(job_costs: DataFrame) -> DataFrame:
    """Aggregate priced job usage into cost, user and latest usage end time per run and day."""
    return (
        job_costs.filter("run_id IS NOT NULL")
        .groupBy("run_id", *JOB_DAY_KEYS)
        .agg(*_spend_aggregates())
    )


def daily_job_costs(job_costs: DataFrame) -> DataFrame:
    """Aggregate spend and run count per job and day. Cost includes usage with no `run_id`."""
    return job_costs.groupBy(*JOB_DAY_KEYS).agg(
        F.count_distinct("run_id").alias("runs"), *_spend_aggregates()
    )


def _aggregate_charges(
    charges: DataFrame, kind: str, keys: tuple[str, ...]
) -> DataFrame:
    return (
        charges.filter(F.col("kind") == kind)
        .groupBy(*keys)
        .agg(
            F.min("run_as").alias("run_as"), total_cost("list_cost").alias("list_cost")
        )
    )


def daily_failures(timeline: DataFrame, charges: DataFrame) -> DataFrame:
    """Return the result count, failure count and failure cost for each job and day with results."""
    result_counts = (
        timeline.filter("result_state IS NOT NULL")
        .withColumn("usage_date", F.to_date("period_end_time"))
        .groupBy(*JOB_DAY_KEYS)
        .agg(
            F.count("*").alias("runs"),
            F.count_if(F.expr(FAILED)).alias("failures"),
            epoch_ms(F.max("period_end_time")).alias("last_seen_ms"),
        )
    )
    costs = hint_merge_unless_small(_aggregate_charges(charges, "failed", JOB_DAY_KEYS))
    return result_counts.join(costs, list(JOB_DAY_KEYS), "left")


def repaired_runs(timeline: DataFrame) -> DataFrame:
    """Return the repair count, time to success and date range of runs with multiple results."""
    time_to_success = (
        "max(period_end_time) FILTER (WHERE result_state = 'SUCCEEDED')"
        " - min(period_end_time) FILTER (WHERE result_state IS NOT NULL)"
    )
    return (
        timeline.groupBy(*RUN_KEYS)
        .agg(
            F.expr("count(result_state) - 1 AS repairs"),
            F.expr(
                f"bigint(floor(CAST({time_to_success} AS decimal(18,6)))) AS repair_time_seconds"
            ),
            F.to_date(F.min("period_start_time")).alias("first_day"),
            F.to_date(F.max("period_end_time")).alias("last_day"),
        )
        .filter("repairs > 0")
    )


def _read_charges(
    spark: SparkSession, data_dir: str, scope: BillingScope, identity: bool, *kinds: str
) -> DataFrame:
    usage, prices, timeline = read_tables(
        spark, data_dir, "billing_usage", "list_prices", "job_run_timeline"
    )
    usage = usage.filter(scope.days.include("usage_date") & scope.includes_workspace())
    result_conditions = {kind: _CHARGED_RESULTS[kind] for kind in kinds}
    return cost_of_results(
        usage,
        prices,
        _filter_slices_near_scope(timeline, scope),
        result_conditions,
        identity,
    )


def _filter_slices_near_scope(timeline: DataFrame, scope: BillingScope) -> DataFrame:
    """Return the timeline slices within one day of `scope`.

    The margin is needed because a record's usage date may differ from the date of its start time.
    """
    slices = timeline.filter(scope.includes_workspace())
    if scope.days.first:
        lower_bound = scope.days.first - timedelta(days=1)
        slices = slices.filter(f"period_end_time >= TIMESTAMP_NTZ '{lower_bound}'")
    if scope.days.last:
        upper_bound = scope.days.last + timedelta(days=2)
        slices = slices.filter(f"period_start_time < TIMESTAMP_NTZ '{upper_bound}'")
    return slices


def _find_repairs_in_scope(timeline: DataFrame, scope: BillingScope) -> DataFrame:
    return repaired_runs(timeline.filter(scope.includes_workspace())).filter(
        Days(first=scope.days.first).include("last_day")
        & Days(last=scope.days.last).include("first_day")
    )


def _expand_scope_for_repairs(timeline: DataFrame, scope: BillingScope) -> BillingScope:
    """Expand `scope` to cover the full duration of the repaired runs that overlap it."""
    if scope.days == Days():
        return scope
    date_bounds = _find_repairs_in_scope(timeline, scope).agg(
        F.min("first_day") - 1, F.max("last_day") + 1
    )
    first_day, last_day = date_bounds.first()
    date_ranges = [scope.days, Days(first_day, last_day)] if first_day else [scope.days]
    return BillingScope(Days.spanning(date_ranges), scope.workspaces)


def read_daily_failures(
    spark: SparkSession,
    data_dir: str,
    scope: BillingScope,
    identity: bool,
    charges: DataFrame | None = None,
) -> DataFrame:
    timeline = _filter_slices_near_scope(
        read_table(spark, data_dir, "job_run_timeline"), scope
    )
    if charges is None:
        charges = _read_charges(spark, data_dir, scope, identity, "failed")
    return daily_failures(timeline, charges).filter(scope.days.include("usage_date"))


def read_repair_costs(
    spark: SparkSession,
    data_dir: str,
    scope: BillingScope,
    identity: bool,
    charges: DataFrame | None = None,
) -> DataFrame:
    """Return the repaired runs that overlap `scope`, with repair costs over their full duration."""
    timeline = read_table(spark, data_dir, "job_run_timeline")
    if charges is None:
        expanded_scope = _expand_scope_for_repairs(timeline, scope)
        charges = _read_charges(
            spark, data_dir, expanded_scope, identity, "unsuccessful"
        )
    costs = hint_merge_unless_small(
        _aggregate_charges(charges, "unsuccessful", RUN_KEYS)
    )
    return _find_repairs_in_scope(timeline, scope).join(costs, list(RUN_KEYS), "left")


def cost_per_job_run(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    scope: BillingScope = BillingScope(),
    identity: bool = True,
) -> DataFrame:
    """Write the daily list cost of every job run, at the prices valid when it ran."""
    costs = read_job_costs(spark, data_dir, scope.days).filter(
        scope.includes_workspace()
    )
    return _publish_days(
        PER_RUN, daily_run_costs(costs), data_dir, store_dir, scope, identity
    )


def cost_per_job(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    scope: BillingScope = BillingScope(),
    identity: bool = True,
) -> DataFrame:
    """Write the daily list cost and run count of every job, at the prices valid when it ran."""
    costs = read_job_costs(spark, data_dir, scope.days).filter(
        scope.includes_workspace()
    )
    return _publish_days(
        PER_JOB, daily_job_costs(costs), data_dir, store_dir, scope, identity
    )


def job_failure_cost(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    scope: BillingScope = BillingScope(),
    identity: bool = False,
    charges: DataFrame | None = None,
) -> DataFrame:
    """Write the daily failure count and failure cost of every job."""
    failures = read_daily_failures(spark, data_dir, scope, identity, charges)
    return _publish_days(FAILURES, failures, data_dir, store_dir, scope, identity)


def run_repair_cost(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    scope: BillingScope = BillingScope(),
    identity: bool = False,
    charges: DataFrame | None = None,
) -> DataFrame:
    """Write each repaired run's repair count, time to success and cost of unsuccessful executions.

    A run can span multiple days, so its `usage_date` is null. Its row is overwritten whenever
    `scope` overlaps the run.
    """
    repairs = read_repair_costs(spark, data_dir, scope, identity, charges)

    def filter_unaffected_runs(stored_rows: DataFrame) -> DataFrame:
        return stored_rows.join(
            hint_merge_unless_small(repairs), list(RUN_KEYS), "left_anti"
        )

    filter_retained = (
        build_out_of_scope_filter(scope)
        if scope.days == Days()
        else filter_unaffected_runs
    )
    stored_rows = REPAIRS.publish(
        repairs, data_dir, store_dir, identity, F.lit(True), filter_retained
    )
    return stored_rows.drop("last_day")


def build_failure_and_repair_steps(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    scope: BillingScope,
    identity: bool,
) -> dict[str, Callable[[], DataFrame]]:
    """Return the failure and repair steps, keyed by `query_id`, sharing one cost attribution."""

    @once
    def get_charges() -> DataFrame:
        expanded_scope = _expand_scope_for_repairs(
            read_table(spark, data_dir, "job_run_timeline"), scope
        )
        return checkpoint_dataframe(
            _read_charges(spark, data_dir, expanded_scope, identity, *_CHARGED_RESULTS)
        )

    def write_report(report_fn: Callable[..., DataFrame]) -> DataFrame:
        return report_fn(spark, data_dir, store_dir, scope, identity, get_charges())

    return {
        FAILURES.query_id: partial(write_report, job_failure_cost),
        REPAIRS.query_id: partial(write_report, run_repair_cost),
    }


def _publish_days(
    report: CostReport,
    rows: DataFrame,
    data_dir: str,
    store_dir: str | None,
    scope: BillingScope,
    identity: bool,
) -> DataFrame:
    date_filter = scope.days.include("usage_date")
    return report.publish(
        rows,
        data_dir,
        store_dir,
        identity,
        date_filter,
        build_out_of_scope_filter(scope),
    )
