"""Summarize job spend, failures and repairs from the events stored by the daily billing run."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.plans.billing.daily_run import daily_billing_run
from meterwell.plans.billing.job_costs import (
    FAILURES,
    JOB_COST_COLUMNS,
    JOB_COSTS,
    PER_JOB,
    PER_RUN,
    REPAIRS,
    CostReport,
)
from meterwell.plans.billing.job_definitions import JOB_KEYS
from meterwell.settings import DEFAULT_AS_OF, Days
from meterwell.sources.schemas import to_ddl
from meterwell.sources.store import Store


def _matches_report_partitions(report: CostReport, days: Days) -> Column:
    return (F.col("query_id") == report.query_id) & days.include("usage_date")


def job_cost_summary(
    store: Store,
    as_of: date,
    days: int = 31,
    days_back: int = 61,
    identity: bool = False,
) -> DataFrame:
    """Return one row per job with billed usage or a run result in the `days` days before `as_of`.

    `earlier_cost` covers the same period shifted back by `days_back` days. Repaired runs have no
    `usage_date`, so they are included regardless of the period. Costs are null and counts are 0
    when no rows match. Names come from the job's latest event. If `identity` is true, `run_as`
    holds the job's alphabetically first user.
    """
    current_period, earlier_period = (
        Days.before(as_of - timedelta(offset), days) for offset in (0, days_back)
    )
    in_job_report, in_run_report, in_failure_report = (
        _matches_report_partitions(report, current_period)
        for report in (PER_JOB, PER_RUN, FAILURES)
    )
    in_earlier_job_report = _matches_report_partitions(PER_JOB, earlier_period)
    in_repair_report = _matches_report_partitions(REPAIRS, Days())

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)))

    metrics = {
        **(
            {
                "run_as": F.min(
                    F.when(in_job_report | in_failure_report, F.col("run_as"))
                )
            }
            if identity
            else {}
        ),
        "list_cost": sum_if("list_cost", in_job_report),
        "earlier_cost": sum_if("list_cost", in_earlier_job_report),
        "billed_runs": F.count_distinct(F.when(in_run_report, F.col("run_id"))),
        "results": F.zeroifnull(sum_if("runs", in_failure_report)),
        "failures": F.zeroifnull(sum_if("failures", in_failure_report)),
        "failure_cost": sum_if("list_cost", in_failure_report),
        "repaired_runs": F.count_if(in_repair_report),
        "repairs": F.zeroifnull(sum_if("repairs", in_repair_report)),
        "repair_time_seconds": sum_if("repair_time_seconds", in_repair_report),
        "repair_cost": sum_if("list_cost", in_repair_report),
    }
    return (
        store.read(JOB_COSTS, to_ddl({**JOB_COST_COLUMNS, "query_id": "string"}))
        .filter(
            in_job_report
            | in_run_report
            | in_failure_report
            | in_earlier_job_report
            | in_repair_report
        )
        .groupBy(*JOB_KEYS)
        .agg(
            F.some(in_job_report | in_failure_report).alias("is_active"),
            F.max(F.struct("usage_date", "workspace_name", "job_name")).alias("latest"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .filter("is_active")
        .select(
            "workspace_id",
            "latest.workspace_name",
            "job_id",
            "latest.job_name",
            *metrics,
        )
    )


def stored_job_cost_report(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    days: int = 31,
    days_back: int = 61,
    identity: bool = False,
) -> DataFrame:
    """Report each job's spend, failures and repairs for a period from the stored job cost events.

    The source tables are read only if the job cost table does not exist yet, in which case the
    daily billing run populates it first. See `job_cost_summary` for the metric definitions.
    """
    store = Store(spark, store_dir)
    if not store.exists(JOB_COSTS):
        daily_billing_run(spark, data_dir, store.root, identity=identity)
    return job_cost_summary(store, as_of, days, days_back, identity)
