"""Incrementally load each enabled feed into the event tables, starting from its stored cursor."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.functions.times import datetime_to_epoch_ms
from meterwell.plans.dataflows import event_log
from meterwell.plans.dataflows import feeds as dataflows
from meterwell.plans.events import EventTable
from meterwell.plans.job_runs import feeds as job_runs
from meterwell.plans.spark_apps import feeds as spark_apps
from meterwell.plans.spark_apps import samples
from meterwell.plans.sql_queries import feed as sql_queries
from meterwell.plans.steps import run_steps
from meterwell.settings import Collection, FeedTiming, require, require_known
from meterwell.sources import folders
from meterwell.sources.store import Store

CURSORS = "cursors"


@dataclass(frozen=True)
class Feed:
    """A function that appends one collection's events, and its target tables."""

    collect: Callable[[SparkSession, str, str, Collection], DataFrame]
    tables: Sequence[EventTable]


FEEDS = {
    "job_run_feed": Feed(job_runs.job_run_feed, [job_runs.JOB_RUN_EVENTS]),
    "task_run_feed": Feed(job_runs.task_run_feed, [job_runs.TASK_RUN_EVENTS]),
    "job_run_summary": Feed(job_runs.job_run_summary, [job_runs.JOB_RUN_SUMMARIES]),
    "update_feed": Feed(dataflows.update_feed, [dataflows.UPDATE_EVENTS]),
    "flow_feed": Feed(dataflows.flow_feed, [dataflows.FLOW_EVENTS]),
    "flow_expectation_feed": Feed(
        dataflows.flow_expectation_feed, [dataflows.EXPECTATION_EVENTS]
    ),
    "update_state_summary": Feed(
        dataflows.update_state_summary, [dataflows.DATAFLOW_SUMMARIES]
    ),
    "update_log_feed": Feed(event_log.update_log_feed, [event_log.DATAFLOW_LOGS]),
    "query_feed": Feed(sql_queries.query_feed, [sql_queries.QUERY_EVENTS]),
    "spark_job_feed": Feed(spark_apps.spark_job_feed, [spark_apps.SPARK_JOB_EVENTS]),
    "spark_stage_feed": Feed(spark_apps.spark_stage_feed, [spark_apps.STAGE_EVENTS]),
    "spark_task_feed": Feed(spark_apps.spark_task_feed, [spark_apps.TASK_EVENTS]),
    "executor_sample_feed": Feed(
        samples.executor_sample_feed, [samples.EXECUTOR_SAMPLES]
    ),
    "rdd_sample_feed": Feed(
        samples.rdd_sample_feed, list(samples.RDD_SAMPLES.values())
    ),
}

# Default collection times and feed timings for `collector_catch_up`.
CATCH_UP_TIMES = (
    datetime(2025, 3, 25),
    datetime(2025, 3, 31, 8),
    datetime(2025, 4, 3, 11),
    datetime(2025, 4, 3, 17),
    datetime(2025, 4, 7),
)
CATCH_UP_TIMINGS = {
    "job_run_feed": FeedTiming(lookback=timedelta(days=1), lag=timedelta(0)),
    "update_feed": FeedTiming(lookback=timedelta(days=1), lag=timedelta(seconds=5)),
    "query_feed": FeedTiming(lookback=timedelta(minutes=10), lag=timedelta(seconds=5)),
}
_ENTITY_ID_SCHEMAS = {
    "job_run_feed": "run_id long",
    "update_feed": "update_id string",
    "query_feed": "query_id string",
}


def read_cursor(store: Store, feed: str) -> datetime | None:
    """Return the time up to which a feed has been collected, or None if it has never run."""
    cursor_text = folders.read_state_file(store.spark, store.path(f"{CURSORS}/{feed}"))
    return datetime.fromisoformat(cursor_text) if cursor_text else None


def store_cursor(store: Store, feed: str, cursor: datetime) -> None:
    folders.write_state_file(
        store.spark, store.path(f"{CURSORS}/{feed}"), cursor.isoformat()
    )


def collect(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    collection: Collection,
    feeds: Iterable[str] = tuple(FEEDS),
    overlap: timedelta = timedelta(0),
    timings: Mapping[str, FeedTiming] | None = None,
) -> None:
    """Collect each feed's events from its stored cursor up to `collection.now`.

    A feed with no stored cursor starts at `collection.cursor`. A cursor advances only after the
    feed's events are written, and event tables deduplicate on write, so an interrupted cycle is
    safe to rerun. A failing feed keeps its cursor and does not block the others;
    `StepsFailed` is raised after they finish.

    A late-arriving event would be missed if the cursor had already passed its event time. Each feed
    therefore starts `overlap` before its stored cursor, which should cover the ingestion delay.
    `timings` overrides the collection's lookback and lag per feed.
    """
    feeds = list(dict.fromkeys(feeds))
    require(bool(feeds), "enable at least one feed")
    require(overlap >= timedelta(0), "overlap must not be negative")
    require_known("feeds", [*feeds, *(timings or {})], FEEDS)
    overrides = {
        feed: replace(collection, **vars(timing))
        for feed, timing in (timings or {}).items()
    }
    store = Store(spark, store_dir)

    def run_feed(feed: str, window: Collection) -> None:
        FEEDS[feed].collect(spark, data_dir, store.root, window)
        store_cursor(store, feed, window.now)

    steps = {}
    for feed in feeds:
        feed_collection = overrides.get(feed, collection)
        cursor = read_cursor(store, feed)
        if cursor is None:
            store_cursor(store, feed, collection.cursor)
            steps[feed] = partial(run_feed, feed, feed_collection)
        elif datetime_to_epoch_ms(cursor) != collection.now_ms:
            require(
                datetime_to_epoch_ms(cursor) < collection.now_ms,
                f"the cursor of {feed} lies after now",
            )
            steps[feed] = partial(
                run_feed, feed, replace(feed_collection, cursor=cursor - overlap)
            )
    run_steps(store, "collector", steps)


def summarize_collected_events(
    store: Store, feeds: Iterable[str] = tuple(FEEDS)
) -> DataFrame:
    """Return the row count, distinct tags and latest collection time per feed and event type."""
    schema = "event string, tags map<string,string>, collected_at timestamp_ntz"
    event_dfs = (
        store.read(table.name, schema).selectExpr(
            f"'{feed}' AS feed", "event", "map_entries(tags) AS tags", "collected_at"
        )
        for feed in dict.fromkeys(feeds)
        for table in FEEDS[feed].tables
    )
    tags_expr = (
        "transform(flatten(collect_set(tags)), tag -> concat(tag.key, '=', tag.value))"
    )
    return (
        reduce(DataFrame.unionByName, event_dfs)
        .groupBy("feed", "event", "tags")
        .agg(
            F.count("*").alias("row_count"), F.max("collected_at").alias("collected_at")
        )
        .groupBy("feed", "event")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.expr(f"sort_array(array_distinct({tags_expr})) AS tags"),
            F.max("collected_at").alias("collected_at"),
        )
    )


def collector_cycle(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    collection: Collection = Collection(
        tags={"env": "prod", "team": "data", "clusterid": "old"}
    ),
    feeds: Sequence[str] = tuple(FEEDS),
) -> DataFrame:
    """Run one collection with `collect` and return a summary of the event tables."""
    store = Store(spark, store_dir)
    collect(spark, data_dir, store.root, collection, feeds)
    return summarize_collected_events(store, feeds)


def collector_catch_up(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    first_cursor: datetime = datetime(2025, 3, 24),
    times: Sequence[datetime] = CATCH_UP_TIMES,
    timings: Mapping[str, FeedTiming] = CATCH_UP_TIMINGS,
) -> DataFrame:
    """Backfill by replaying collections at arbitrarily spaced past times.

    Each collection runs the feeds in `timings` and reads only the data polled by its time. A feed
    skips times that its cursor has already reached, so an interrupted replay can be resumed.
    Return one row per stored job run, update or query event.
    """
    store = Store(spark, store_dir)
    for now in sorted(times):
        collection = Collection(first_cursor, now, replay=True)
        cursors = {feed: read_cursor(store, feed) for feed in timings}
        due_feeds = [
            feed
            for feed, ts in cursors.items()
            if not ts or datetime_to_epoch_ms(ts) < collection.now_ms
        ]
        if due_feeds:
            collect(spark, data_dir, store.root, collection, due_feeds, timings=timings)
    return reduce(
        DataFrame.union,
        (_read_entity_events(store, feed) for feed in _ENTITY_ID_SCHEMAS),
    )


def _read_entity_events(store: Store, feed: str) -> DataFrame:
    events = store.read(
        FEEDS[feed].tables[0].name,
        f"{_ENTITY_ID_SCHEMAS[feed]}, workspace_id string, event string, event_ms long, duration long,"
        " collected_at timestamp_ntz",
    )
    return events.selectExpr(
        f"'{feed}' AS feed",
        "workspace_id",
        f"string({events.columns[0]}) AS entity_id",
        "nvl(event, 'complete') AS event",
        "event_ms",
        "duration",
        "collected_at",
    )
