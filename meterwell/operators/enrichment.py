"""Enrich events with workspace, cluster and warehouse attributes. Unmatched ids produce nulls."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from meterwell.operators.joins import lookup, lookup_by_distinct_keys
from meterwell.operators.sizes import is_broadcastable


def with_workspace(events: DataFrame, resources: DataFrame) -> DataFrame:
    """Add `workspace_name` and `workspace_url`."""
    return _join_resource_fields(events, resources, "workspace", ["name", "url"])


def with_cluster(
    events: DataFrame, resources: DataFrame, identity: bool = False
) -> DataFrame:
    """Add the cluster's name, source and pool and, with `identity`, its creator and single user."""
    identity_fields = ["creator", "single_user_name"] if identity else []
    return _join_resource_fields(
        events,
        resources,
        "cluster",
        ["name", "source", "instance_pool_id", *identity_fields],
    )


def with_warehouse(
    events: DataFrame, resources: DataFrame, identity: bool = False
) -> DataFrame:
    """Add `warehouse_name` and, with `identity`, `warehouse_creator`."""
    identity_fields = ["creator"] if identity else []
    return _join_resource_fields(
        events, resources, "warehouse", ["name", *identity_fields]
    )


def with_workspace_and_cluster(events: DataFrame, resources: DataFrame) -> DataFrame:
    def enrich(df: DataFrame) -> DataFrame:
        return with_cluster(with_workspace(df, resources), resources)

    return enrich_events(events, resources, ["cluster_id", "workspace_id"], enrich)


def enrich_events(
    events: DataFrame,
    resources: DataFrame,
    keys: Sequence[str],
    enrich_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `enrich_fn`, which runs several lookups on `keys`, shuffling `events` at most once."""
    if is_broadcastable(
        resources.select("resource_id", "name", "source", "instance_pool_id")
    ):
        return enrich_fn(events)
    return lookup_by_distinct_keys(events, keys, enrich_fn)


def _join_resource_fields(
    events: DataFrame, resources: DataFrame, resource_type: str, fields: Sequence[str]
) -> DataFrame:
    dimension = resources.selectExpr(
        f"resource_id AS {resource_type}_id",
        *(f"{field} AS {resource_type}_{field}" for field in fields),
    )
    return lookup(events, dimension, [f"{resource_type}_id"])
