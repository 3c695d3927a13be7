"""Append-only event tables written by the feeds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwell.functions.tags import tag_map
from meterwell.functions.times import utc_date, utc_literal
from meterwell.operators.joins import build_pushdown_filter
from meterwell.settings import Collection, get_active_tags
from meterwell.sources.store import Store


def with_collection_metadata(events_df: DataFrame, collection: Collection) -> DataFrame:
    """Add the metadata columns common to stored events: `tags`, `collected_at` and `event_date`."""
    return events_df.withColumns(
        {
            "tags": tag_map(get_active_tags(collection.tags)),
            "collected_at": utc_literal(collection.now),
            "event_date": utc_date("event_ms"),
        }
    )


@dataclass(frozen=True)
class EventTable:
    """A table for one event type, partitioned by UTC event date.

    Writes are idempotent on `key`. The first collected version of an event is kept, even when
    collections are rerun or overlap.

    Attributes:
        began: The entity's start time column, for events whose timestamp may change between
            collections. Deduplication scans for existing keys from the day before that time onward.
    """

    name: str
    key: tuple[str, ...]
    began: str | None = None

    def record(
        self, store: Store, events_df: DataFrame, collection: Collection
    ) -> DataFrame:
        """Append new events with their tags and collection time, and return the table."""
        scan_filter = self._since_beginnings if self.began else None
        incoming_df = with_collection_metadata(events_df, collection)
        return store.append_new(
            self.name, incoming_df, self.key, "event_date", scan_filter
        )

    def _since_beginnings(
        self, stored_df: DataFrame, incoming_df: DataFrame
    ) -> DataFrame:
        """Prune partitions by entity start time, or search them all by leading key if it's null."""
        start_date, has_null_start = incoming_df.agg(
            F.min(utc_date(F.least(self.began, "event_ms"))) - 1,
            F.some(F.isnull(self.began)),
        ).first()
        is_recent = F.col("event_date") >= F.lit(start_date)
        if not has_null_start:
            return stored_df.filter(is_recent)
        key_filter = build_pushdown_filter(
            incoming_df.filter(F.isnull(self.began)), self.key[0]
        )
        return stored_df.filter(is_recent).union(
            stored_df.filter(~is_recent & key_filter)
        )

    def record_summary(
        self, store: Store, counts_df: DataFrame, collection: Collection
    ) -> DataFrame:
        """Record per-workspace counts as of the collection time, and return the stored counts."""
        now_ms = F.lit(collection.now_ms).cast("bigint")
        stored_df = self.record(
            store, counts_df.withColumn("event_ms", now_ms), collection
        )
        is_current_collection = (F.col("event_date") == utc_date(now_ms)) & (
            F.col("event_ms") == now_ms
        )
        unenriched_df = counts_df.drop("workspace_name", "workspace_url")
        return stored_df.filter(is_current_collection).selectExpr(
            *unenriched_df.columns
        )
