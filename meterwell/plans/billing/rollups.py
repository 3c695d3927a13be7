"""Daily rollups of priced usage, stored by the billing run so dashboards can skip the price join.

Unlike the usage events, the rollups include usage with a null `workspace_id`.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from meterwell.functions.money import total_cost
from meterwell.operators.enrichment import with_cluster, with_warehouse, with_workspace
from meterwell.plans.billing.job_definitions import JOB_KEYS, with_job_name
from meterwell.plans.billing.pricing import read_priced_usage, usage_totals
from meterwell.plans.billing.usage import build_out_of_scope_filter
from meterwell.session import run_concurrently
from meterwell.settings import BillingScope
from meterwell.sources.store import Store
from meterwell.sources.tables import read_tables


def daily_usage_by_compute(priced_usage: DataFrame, resources: DataFrame) -> DataFrame:
    """Aggregate record count, quantity and cost per day, workspace, SKU, cluster and warehouse."""
    compute_keys = ("usage_metadata.cluster_id", "usage_metadata.warehouse_id")
    totals = priced_usage.groupBy(
        "usage_date", "workspace_id", "sku_name", *compute_keys
    ).agg(*usage_totals())
    return with_warehouse(with_cluster(totals, resources), resources)


def daily_job_spend(
    priced_usage: DataFrame, versions: DataFrame, resources: DataFrame, identity: bool
) -> DataFrame:
    """Aggregate job SKU cost by day, job and each record's run-as user. `job_id` may be null."""
    run_as_expr = "identity_metadata.run_as" if identity else "string(NULL) AS run_as"
    totals = (
        priced_usage.filter("contains(sku_name, 'JOBS') AND list_cost IS NOT NULL")
        .selectExpr(
            "usage_date",
            "workspace_id",
            "usage_metadata.job_id",
            run_as_expr,
            "list_cost",
        )
        .groupBy("usage_date", *JOB_KEYS, "run_as")
        .agg(total_cost("list_cost").alias("list_cost"))
    )
    return with_workspace(with_job_name(totals, versions), resources)


def write_rollups(
    store: Store, data_dir: str, scope: BillingScope, identity: bool
) -> None:
    """Overwrite both rollup tables for the days and workspaces in `scope`."""
    versions, resources = read_tables(
        store.spark, data_dir, "job_versions", "resource_list"
    )
    date_filter = scope.days.include("usage_date")
    priced_usage = read_priced_usage(store.spark, data_dir).filter(date_filter)
    if scope.workspaces:
        priced_usage = priced_usage.filter(scope.includes_workspace())
    tables = {
        "daily_usage_by_compute": daily_usage_by_compute(priced_usage, resources),
        "daily_job_spend": daily_job_spend(priced_usage, versions, resources, identity),
    }
    run_concurrently(
        store.spark,
        *(
            partial(
                store.replace_days,
                name,
                df,
                "usage_date",
                date_filter,
                build_out_of_scope_filter(scope),
            )
            for name, df in tables.items()
        ),
    )
