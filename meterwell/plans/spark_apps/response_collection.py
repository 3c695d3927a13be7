"""Ingest polled API responses from a landing directory into the sample tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.operators.enrichment import with_cluster
from meterwell.plans.spark_apps.samples import (
    SAMPLE_TABLES,
    UNREADABLE_RESPONSES,
    append_samples,
)
from meterwell.plans.steps import run_steps
from meterwell.session import cached
from meterwell.settings import Collection
from meterwell.sources import folders
from meterwell.sources.new_files import unread_files
from meterwell.sources.response_files import QUARANTINED_LINES, read_polled_lines
from meterwell.sources.store import Store

_IS_VALID_POLL = "response_id IS NOT NULL AND polled_at IS NOT NULL"
_SAMPLE_SCHEMA = "response_id long, polled_at timestamp_ntz, app_id string, cluster_id string, memory_used long"


def collect_response_files(
    spark: SparkSession,
    landing_dir: str,
    resources: DataFrame,
    store_dir: str,
    collection: Collection = Collection(),
) -> None:
    """Append samples from new files under `<landing_dir>/endpoint=<endpoint>`.

    Unparseable responses are quarantined with their raw line, as are lines missing `response_id`
    or `polled_at`. Ingestion is idempotent: duplicates, arrival order, interruptions and reruns do
    not affect the result. Only the time and tags of `collection` are used.
    """
    store = Store(spark, store_dir)

    def ingest_endpoint(endpoint: str, folder: str) -> None:
        with (
            unread_files(store, f"{endpoint}_files", folder) as is_unread,
            cached(read_polled_lines(spark, folder, is_unread)) as lines,
        ):
            valid_polls = lines.filter(_IS_VALID_POLL).withColumn(
                "endpoint", F.lit(endpoint)
            )
            append_samples(store, valid_polls, endpoint, resources, collection)
            invalid_lines = (
                lines.filter(f"NOT ({_IS_VALID_POLL})")
                .select("response_id", "line")
                .distinct()
            )
            store.append_new(
                f"{QUARANTINED_LINES}/endpoint={endpoint}",
                invalid_lines,
                invalid_lines.columns,
            )

    endpoint_dirs = {
        endpoint: f"{landing_dir}/endpoint={endpoint}" for endpoint in SAMPLE_TABLES
    }
    steps = {
        endpoint: partial(ingest_endpoint, endpoint, folder)
        for endpoint, folder in endpoint_dirs.items()
        if folders.exists(spark, folder)
    }
    run_steps(store, "response_files", steps)


def count_samples_per_response(store: Store, resources: DataFrame) -> DataFrame:
    """Count stored rows per response and sample kind, including `quarantined`."""
    tables = {
        kind: table.name
        for tables_by_kind in SAMPLE_TABLES.values()
        for kind, table in tables_by_kind.items()
    }
    response_columns = ["polled_at", "app_id", "cluster_id"]
    sample_dfs = (
        store.read(name, _SAMPLE_SCHEMA).selectExpr(
            "response_id", f"'{kind}' AS kind", *response_columns, "memory_used"
        )
        for kind, name in {**tables, "quarantined": UNREADABLE_RESPONSES}.items()
    )
    totals = (
        reduce(DataFrame.union, sample_dfs)
        .groupBy("response_id", "kind", *response_columns)
        .agg(F.count("*").alias("row_count"), F.sum("memory_used").alias("memory_used"))
    )
    return with_cluster(totals, resources).select(
        "response_id",
        "kind",
        *response_columns,
        "cluster_name",
        "row_count",
        "memory_used",
    )
