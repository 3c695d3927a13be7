"""Restartable daily billing pipeline for prices, usage and job cost reports."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.functions.money import COST_TYPE
from meterwell.plans.billing import job_costs
from meterwell.plans.billing.pricing import price_lookup_refresh
from meterwell.plans.billing.rollups import write_rollups
from meterwell.plans.billing.usage import USAGE_QUERY, usage_export
from meterwell.plans.steps import run_steps
from meterwell.settings import BillingScope, require, require_known
from meterwell.sources.store import Store

OPTIONAL_REPORTS = {
    job_costs.PER_RUN.query_id: job_costs.cost_per_job_run,
    job_costs.PER_JOB.query_id: job_costs.cost_per_job,
    job_costs.FAILURES.query_id: job_costs.job_failure_cost,
    job_costs.REPAIRS.query_id: job_costs.run_repair_cost,
}


def daily_billing_run(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    scope: BillingScope = BillingScope(),
    reports: Collection[str] = tuple(OPTIONAL_REPORTS),
    identity: bool = False,
) -> DataFrame:
    """Refresh the price lookup, export and roll up usage, and write the enabled cost reports.

    Each step overwrites only the days and workspaces in `scope`, so the same call works for
    nightly runs, backfills and restarts. A failed step is recorded in the run log and does not
    block the others; `StepsFailed` is raised after all steps finish.

    Returns the row count and total cost of the stored tables, per `query_id` and day.
    """
    require(isinstance(scope, BillingScope), "scope must be a BillingScope")
    require(isinstance(identity, bool), "identity must be true or false")
    require_known("reports", reports, OPTIONAL_REPORTS)

    store = Store(spark, store_dir)
    scoped_jobs = {USAGE_QUERY["query_id"]: usage_export}
    scoped_jobs |= {query_id: OPTIONAL_REPORTS[query_id] for query_id in reports}
    steps = {
        "list_prices": partial(price_lookup_refresh, spark, data_dir, store.root),
        **{
            query_id: partial(job, spark, data_dir, store.root, scope, identity)
            for query_id, job in scoped_jobs.items()
        },
    }
    shared_cost_steps = job_costs.build_failure_and_repair_steps(
        spark, data_dir, store.root, scope, identity
    )
    if shared_cost_steps.keys() <= steps.keys():
        steps |= shared_cost_steps
    rollup_step = partial(write_rollups, store, data_dir, scope, identity)
    tables = run_steps(store, "daily_billing_run", {**steps, "rollups": rollup_step})

    stored_rows = reduce(
        DataFrame.unionByName,
        (_select_report_contents(name, tables[name]) for name in steps),
    )
    return stored_rows.groupBy("query_id", "usage_date").agg(
        F.count("*").alias("row_count"), F.sum("list_cost").alias("list_cost")
    )


def _select_report_contents(query_id: str, df: DataFrame) -> DataFrame:
    return df.selectExpr(
        f"'{query_id}' AS query_id",
        *(
            name if name in df.columns else f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in (("usage_date", "date"), ("list_cost", COST_TYPE))
        ),
    )
