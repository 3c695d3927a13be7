"""Billable usage as flat events, and as daily totals that late records keep correcting."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.functions.money import total_quantity
from meterwell.functions.tags import merge_tags
from meterwell.functions.times import epoch_ms
from meterwell.operators.enrichment import (
    enrich_events,
    with_cluster,
    with_warehouse,
    with_workspace,
)
from meterwell.plans.billing.job_definitions import JOB_KEYS, with_job_name_and_tags
from meterwell.session import checkpoint_dataframe
from meterwell.settings import BillingScope, Days
from meterwell.sources.keyed_table import KeyedTable
from meterwell.sources.schemas import PRODUCT_FEATURES
from meterwell.sources.store import Store
from meterwell.sources.tables import read_table, read_tables

USAGE_EVENTS = "usage_events"
USAGE_QUERY = {"query_id": "billing_usage", "query_title": "Billable usage"}
DAILY_USAGE = "daily_usage"

_USAGE_EVENT_COLUMNS = [
    "record_id",
    "account_id",
    "workspace_id",
    "workspace_name",
    "workspace_url",
    "sku_name",
    "cloud",
    "usage_start_ms",
    "usage_end_ms",
    "usage_date",
    "usage_unit",
    "usage_quantity",
    "record_type",
    "ingestion_date",
    "billing_origin_product",
    "usage_type",
    "cluster_id",
    "cluster_name",
    "cluster_source",
    "cluster_instance_pool_id",
    "warehouse_id",
    "warehouse_name",
    "instance_pool_id",
    "node_type",
    "job_id",
    "job_run_id",
    "serverless_job_name",
    "notebook_id",
    "notebook_path",
    "dlt_pipeline_id",
    "dlt_update_id",
    "dlt_maintenance_id",
    "run_name",
    "endpoint_name",
    "endpoint_id",
    "central_clean_room_id",
    *PRODUCT_FEATURES,
    "job_name",
    "tags",
]
_IDENTITY_COLUMNS = [
    "run_as",
    "cluster_creator",
    "cluster_single_user_name",
    "warehouse_creator",
]
_DAILY_USAGE_KEY = ["workspace_id", "usage_date", "sku_name", "usage_unit"]
_USAGE_AGGREGATIONS = {
    "records": F.sum,
    "quantity": total_quantity,
    "corrections": F.sum,
    "late_quantity": total_quantity,
}

# Load ID = ordinal of the last ingestion date * _LOADS_PER_DAY + number of prior merges of that date.
_LOADS_PER_DAY = 1_000_000


def usage_events(
    usage: DataFrame,
    job_versions: DataFrame,
    resources: DataFrame,
    identity: bool = False,
) -> DataFrame:
    """Flatten usage records and enrich them with job names, job tags and resource names."""
    flattened = (
        usage.selectExpr(
            "*", "usage_metadata.*", "product_features.*", "identity_metadata.run_as"
        )
        .withColumnRenamed("job_name", "serverless_job_name")
        .withColumns(
            {
                "usage_start_ms": epoch_ms("usage_start_time"),
                "usage_end_ms": epoch_ms("usage_end_time"),
                "cluster_id": F.expr("nullif(cluster_id, '')"),
                "warehouse_id": F.expr("nullif(warehouse_id, '')"),
            }
        )
    )

    def enrich(df: DataFrame) -> DataFrame:
        df = with_workspace(with_job_name_and_tags(df, job_versions), resources)
        return with_warehouse(
            with_cluster(df, resources, identity), resources, identity
        )

    events = enrich_events(
        flattened, resources, ["cluster_id", "warehouse_id", *JOB_KEYS], enrich
    )
    return events.withColumn(
        "tags", merge_tags(F.map_entries("custom_tags"), F.col("job_tags"))
    )


def build_out_of_scope_filter(
    scope: BillingScope,
) -> Callable[[DataFrame], DataFrame] | None:
    """Return a filter for the rows outside `scope` that a partition overwrite must preserve.

    Return None if the scope covers all workspaces.
    """
    if scope.workspaces is None:
        return None
    return lambda stored: stored.filter(~scope.includes_workspace().eqNullSafe(True))


def usage_export(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    scope: BillingScope = BillingScope(),
    identity: bool = False,
) -> DataFrame:
    """Export billable usage to the usage event table. Re-exporting a day overwrites it."""
    usage, job_versions, resources = read_tables(
        spark, data_dir, "billing_usage", "job_versions", "resource_list"
    )
    date_filter = scope.days.include("usage_date")
    events = usage_events(
        usage.filter(date_filter & scope.includes_workspace()),
        job_versions,
        resources,
        identity,
    ).selectExpr(*_USAGE_EVENT_COLUMNS, *(_IDENTITY_COLUMNS if identity else []))
    events = events.withColumns(
        {name: F.lit(value) for name, value in USAGE_QUERY.items()}
    )
    stored = Store(spark, store_dir).replace_days(
        USAGE_EVENTS,
        events,
        "usage_date",
        date_filter,
        build_out_of_scope_filter(scope),
        scope.days.is_one_day,
    )
    return stored.drop(*USAGE_QUERY)


def _select_usage_amounts(usage: DataFrame) -> DataFrame:
    """Project usage records onto the key and measure columns of the daily totals."""
    return usage.selectExpr(
        *_DAILY_USAGE_KEY,
        "1L AS records",
        "usage_quantity AS quantity",
        "IF(record_type IN ('RETRACTION', 'RESTATEMENT'), 1L, 0L) AS corrections",
        "IF(datediff(ingestion_date, usage_date) > 1, usage_quantity, 0) AS late_quantity",
        "ingestion_date AS last_ingestion_date",
    )


def _aggregate_totals(amounts: DataFrame, open_day: date) -> DataFrame:
    """Aggregate totals per key. `open_share` holds the portion ingested on `open_day`."""

    def conditional_sums(condition: Column) -> list[Column]:
        return [
            agg(F.when(condition, F.col(name))).alias(name)
            for name, agg in _USAGE_AGGREGATIONS.items()
        ]

    return amounts.groupBy(*_DAILY_USAGE_KEY).agg(
        *conditional_sums(F.lit(True)),
        F.max("last_ingestion_date").alias("last_ingestion_date"),
        F.struct(*conditional_sums(F.col("last_ingestion_date") == open_day)).alias(
            "open_share"
        ),
    )


def _subtract_open_day(totals: DataFrame, open_day: date) -> DataFrame:
    """Subtract the last merged ingestion day's contribution from the stored totals."""
    is_open_day = f"last_ingestion_date = DATE '{open_day}'"
    return totals.selectExpr(
        *_DAILY_USAGE_KEY,
        *(
            f"IF({is_open_day}, {name} - open_share.{name}, {name}) AS {name}"
            for name in _USAGE_AGGREGATIONS
        ),
        f"IF({is_open_day}, NULL, last_ingestion_date) AS last_ingestion_date",
    )


def daily_usage_table(store: Store, usage: DataFrame) -> KeyedTable:
    schema = _aggregate_totals(_select_usage_amounts(usage), date.max).schema
    return KeyedTable(
        store, DAILY_USAGE, schema, _DAILY_USAGE_KEY, time_key="usage_date"
    )


def merge_usage(totals_table: KeyedTable, usage: DataFrame, end_date: date) -> None:
    """Upsert the totals with records ingested since the previous load, through `end_date` inclusive.

    A load's last ingestion day may be incomplete, so the next load rereads it and replaces its
    contribution. Each record is counted exactly once, regardless of load boundaries or reruns.
    """
    load_id = end_date.toordinal() * _LOADS_PER_DAY
    open_day = None
    if (last_load_id := totals_table.last_load()) is not None:
        load_id = max(load_id, last_load_id + 1)
        open_day = date.fromordinal(last_load_id // _LOADS_PER_DAY)
        if end_date < open_day:
            return
    amounts = _select_usage_amounts(
        usage.filter(Days(open_day, end_date).include("ingestion_date"))
    )
    if open_day:
        affected_keys = checkpoint_dataframe(
            amounts.select(*_DAILY_USAGE_KEY).distinct()
        )
        amounts = amounts.union(
            _subtract_open_day(totals_table.matching(affected_keys), open_day)
        )
    totals_table.upsert(load_id, _aggregate_totals(amounts, end_date))


def late_usage_merge(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    load_ends: Sequence[date | None] = (date(2025, 2, 28), date(2025, 3, 31), None),
) -> DataFrame:
    """Merge newly ingested usage into the stored daily totals, correcting earlier days.

    Each entry in `load_ends` is the last ingestion date of one load. None means the latest date
    in the table, which may be incomplete. `late_quantity` is the usage ingested more than a day
    after its usage date, which a next-morning collection would have missed.
    """
    usage = read_table(spark, data_dir, "billing_usage")
    totals_table = daily_usage_table(Store(spark, store_dir), usage)
    latest_date = usage.agg(F.max("ingestion_date")).first()[0]
    if latest_date is not None:
        for end_date in sorted(
            {min(end or latest_date, latest_date) for end in load_ends}
        ):
            merge_usage(totals_table, usage, end_date)
    return totals_table.read().drop("open_share")
