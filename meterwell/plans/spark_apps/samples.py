"""Parse executor, cached RDD and host samples from raw responses. Missing counts default to 0."""

from __future__ import annotations

import re
from collections.abc import Iterable
from contextlib import nullcontext
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.functions.times import epoch_ms, spark_time_ms
from meterwell.operators.enrichment import with_workspace_and_cluster
from meterwell.operators.joins import null_safe_anti_join
from meterwell.plans.events import EventTable
from meterwell.session import checkpoint_dataframe, run_concurrently
from meterwell.settings import Collection
from meterwell.sources import schemas
from meterwell.sources.new_files import unread_rows
from meterwell.sources.responses import (
    explode_entries,
    parse_responses,
    filter_unreadable,
)
from meterwell.sources.store import Store, prune_to_matching_days
from meterwell.sources.tables import read_table

EXECUTOR_SAMPLES = EventTable("executor_samples", ("response_id", "entry_index"))
_RDD_SAMPLE_KEY = ("response_id", "rdd_index", "entry_index")
RDD_SAMPLES = {
    "rdd": EventTable("rdd_samples", _RDD_SAMPLE_KEY[:2]),
    "distribution": EventTable("rdd_distribution_samples", _RDD_SAMPLE_KEY),
    "partition": EventTable("rdd_partition_samples", _RDD_SAMPLE_KEY),
}
# Tables by endpoint and sample kind. An endpoint's first table has one row per response entry.
SAMPLE_TABLES = {
    "executors": {"executor": EXECUTOR_SAMPLES},
    "rdds": RDD_SAMPLES,
    "hosts": {"host": EventTable("host_samples", ("response_id", "entry_index"))},
}
UNREADABLE_RESPONSES = "unreadable_responses"

HOST_FIELDS = (
    "entry.hostname",
    "entry.sampleMs AS sample_ms",
    "entry.cpuPercent AS cpu_percent",
    "decode(entry.isDriverNode, 'true', 'driver', 'false', 'worker') AS node_role",
)
IS_HOST_SAMPLE = "sample_ms IS NOT NULL AND node_role IS NOT NULL"


def _to_snake_case(key: str) -> str:
    """Convert camelCase to snake_case, e.g. `totalGCTime` to `total_gc_time`."""
    return re.sub(r"(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])", "_", key).lower()


def _numbers(struct_path: str, keys: Iterable[str], prefix: str = "") -> dict[str, str]:
    return {
        prefix + _to_snake_case(key): f"coalesce({struct_path}.{key}, 0)"
        for key in keys
    }


def _alias_fields(fields: dict[str, str]) -> list[str]:
    return [f"{expr} AS {name}" for name, expr in fields.items()]


_EXECUTOR_FLAGS = {
    _to_snake_case(key): f"coalesce(entry.{key}, false)"
    for key in schemas.EXECUTOR_FLAGS
}
_EXECUTOR_NUMBERS = {
    **_numbers("entry", schemas.EXECUTOR_NUMBERS),
    **_numbers("entry.memoryMetrics", schemas.EXECUTOR_MEMORY),
    **_numbers("entry.peakMemoryMetrics", schemas.EXECUTOR_PEAKS, prefix="peak_"),
}
_EXECUTOR_COLUMNS = [
    "response_id",
    "entry_index",
    "polled_at",
    "app_id",
    "app_name",
    "workspace_id",
    "workspace_name",
    "cluster_id",
    "cluster_name",
    "executor_id",
    *_EXECUTOR_FLAGS,
    "add_ms",
    *_EXECUTOR_NUMBERS,
]
_RDD_COLUMNS = [
    "response_id",
    "rdd_index",
    "sample",
    "entry_index",
    "polled_at",
    "app_id",
    "app_name",
    "rdd_id",
    "rdd_name",
    "memory_used",
    "disk_used",
    "num_partitions",
    "num_cached_partitions",
    "storage_level",
    "memory_remaining",
    "on_heap_memory_used",
    "off_heap_memory_used",
    "block_name",
    "executor_ids",
]


def _explode_enriched_entries(parsed: DataFrame, resources: DataFrame) -> DataFrame:
    enriched = with_workspace_and_cluster(parsed.drop("endpoint"), resources)
    return explode_entries(enriched.withColumn("event_ms", epoch_ms("polled_at")))


def executor_samples(parsed: DataFrame, resources: DataFrame) -> DataFrame:
    """Flatten responses to one row per executor and poll. Counters remain cumulative."""
    return (
        _explode_enriched_entries(parsed, resources)
        .withColumn("add_ms", spark_time_ms("entry.addTime"))
        .selectExpr(
            "* EXCEPT (entry)",
            "entry.id AS executor_id",
            *_alias_fields({**_EXECUTOR_FLAGS, **_EXECUTOR_NUMBERS}),
        )
    )


def rdd_samples(parsed: DataFrame, resources: DataFrame) -> dict[str, DataFrame]:
    """Return RDD, per-executor distribution and partition samples, keyed by sample kind."""
    rdds = _explode_enriched_entries(parsed, resources).selectExpr(
        "* EXCEPT (entry_index, entry)",
        "entry_index AS rdd_index",
        "coalesce(entry.id, 0) AS rdd_id",
        "entry.name AS rdd_name",
        "entry AS rdd",
    )
    entry_exprs = {
        "rdd": "rdd AS entry",
        "distribution": "posexplode(rdd.dataDistribution) AS (entry_index, entry)",
        "partition": "posexplode(rdd.partitions) AS (entry_index, entry)",
    }
    fields = {
        "rdd": {
            **_numbers("entry", ["numPartitions", "numCachedPartitions"]),
            "storage_level": "entry.storageLevel",
        },
        "distribution": _numbers(
            "entry", ["memoryRemaining", "onHeapMemoryUsed", "offHeapMemoryUsed"]
        ),
        "partition": {
            "block_name": "entry.blockName",
            "storage_level": "entry.storageLevel",
            "executor_ids": "concat_ws(',', entry.executors)",
        },
    }
    return {
        kind: rdds.selectExpr("*", entry_expr).selectExpr(
            "* EXCEPT (rdd, entry)",
            f"'{kind}' AS sample",
            *_alias_fields(
                {**_numbers("entry", ["memoryUsed", "diskUsed"]), **fields[kind]}
            ),
        )
        for kind, entry_expr in entry_exprs.items()
    }


def _extract_samples(
    parsed: DataFrame, endpoint: str, resources: DataFrame
) -> dict[str, DataFrame]:
    if endpoint == "rdds":
        return rdd_samples(parsed, resources)
    if endpoint == "executors":
        return {"executor": executor_samples(parsed, resources)}
    hosts = _explode_enriched_entries(parsed, resources).selectExpr(
        "* EXCEPT (entry)", *HOST_FIELDS
    )
    return {"host": hosts.filter(IS_HOST_SAMPLE)}


def append_samples(
    store: Store,
    responses: DataFrame,
    endpoint: str,
    resources: DataFrame,
    collection: Collection,
) -> list[DataFrame]:
    """Append an endpoint's samples, quarantine unparseable responses and return the sample tables.

    Each response is parsed once for all tables, or skipped if it is already in the endpoint's first
    table. That table is written last, so a response found there has also been written to the others.
    """
    tables = SAMPLE_TABLES[endpoint]
    first_kind, *other_kinds = tables
    responses = responses.filter(F.col("endpoint") == endpoint)
    if store.exists(tables[first_kind].name):
        stored_samples = store.read(
            tables[first_kind].name, "response_id long, event_date date"
        )
        poll_dates = responses.selectExpr("date(polled_at) AS event_date")
        processed_responses = prune_to_matching_days(
            stored_samples, poll_dates, "event_date"
        )
        responses = null_safe_anti_join(responses, processed_responses, ["response_id"])

    parsed = checkpoint_dataframe(parse_responses(responses, endpoint))
    writers = {
        kind: partial(tables[kind].record, store, samples, collection)
        for kind, samples in _extract_samples(parsed, endpoint, resources).items()
    }
    quarantine_table = f"{UNREADABLE_RESPONSES}/endpoint={endpoint}"
    _, *other_tables = run_concurrently(
        store.spark,
        partial(
            store.append_new,
            quarantine_table,
            filter_unreadable(parsed).drop("endpoint"),
            ["response_id"],
        ),
        *(writers[kind] for kind in other_kinds),
    )
    return [writers[first_kind](), *other_tables]


def _collect_samples(
    store: Store, data_dir: str, endpoint: str, collection: Collection
) -> list[DataFrame]:
    """Ingest all polls within the lookback period from unread files, with no event window.

    A replay filters out some rows, so it does not mark files as read.
    """
    resources = read_table(store.spark, data_dir, "resource_list")
    if collection.replay:
        source = nullcontext(read_table(store.spark, data_dir, "api_responses"))
    else:
        source = unread_rows(store, f"{endpoint}_responses", data_dir, "api_responses")
    with source as responses:
        return append_samples(
            store, collection.visible(responses), endpoint, resources, collection
        )


def executor_sample_feed(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    collection: Collection = Collection(),
) -> DataFrame:
    """Append new executor samples, quarantine unparseable responses and return the sample table."""
    (stored_samples,) = _collect_samples(
        Store(spark, store_dir), data_dir, "executors", collection
    )
    return stored_samples.selectExpr(*_EXECUTOR_COLUMNS)


def rdd_sample_feed(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    collection: Collection = Collection(),
) -> DataFrame:
    """Append new RDD samples to the table for each kind and quarantine unparseable responses.

    Returns the union of the three tables, with nulls in columns that do not apply to a kind.
    """
    tables = _collect_samples(Store(spark, store_dir), data_dir, "rdds", collection)
    all_samples = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables
    )
    return all_samples.selectExpr(*_RDD_COLUMNS)
