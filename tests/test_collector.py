from datetime import timedelta
from pathlib import Path

import pytest

from meterwell.plans import collector
from meterwell.plans.collector import (
    FEEDS,
    collect,
    collector_cycle,
    store_cursor,
    read_cursor,
)
from meterwell.plans.steps import StepsFailed
from meterwell.settings import DEFAULT_CURSOR, Collection, InvalidSettings, FeedTiming
from meterwell.sources.store import Store
from tests.rows import (
    at,
    flow_event,
    job_run,
    query,
    spark_job,
    stage,
    update_event,
    values,
)

TWO_FEEDS = ["job_run_feed", "query_feed"]


def test_cycle_is_idempotent_even_after_cursor_reset(spark, odd_dir, store_dir):
    def get_row_counts() -> dict[str, int]:
        files = Path(store_dir).rglob("*.parquet")
        tables = {path.relative_to(store_dir).parts[0] for path in files}
        reader = spark.read.option("recursiveFileLookup", True)
        return {
            name: reader.parquet(store.path(name)).count()
            for name in tables - {"run_log"}
        }

    store = Store(spark, store_dir)
    first_summary = values(collector_cycle(spark, odd_dir, store_dir))
    counts = get_row_counts()
    assert values(collector_cycle(spark, odd_dir, store_dir)) == first_summary
    for feed in FEEDS:
        store_cursor(store, feed, DEFAULT_CURSOR)
    assert values(collector_cycle(spark, odd_dir, store_dir)) == first_summary
    assert get_row_counts() == counts


def test_cycle_resumes_from_cursor_and_adds_collection_metadata(spark, land, store_dir):
    data_dir = land(
        job_runs=[
            job_run(1, 10),
            job_run(1, 10, 70, polled=120),
            job_run(1, 10, 170, polled=180),
        ]
    )
    for minute in (1, 2, 3):
        tags = {"cycle": str(minute), "clustername": "retired"}
        collection = Collection(at(0), at(60 * minute), tags=tags, replay=True)
        collect(
            spark, data_dir, store_dir, collection, ["job_run_feed", "job_run_summary"]
        )

    store = Store(spark, store_dir)
    assert values(store.read("job_run_events"), "collected_at", "event", "tags") == [
        (at(60), "start", {"cycle": "1"}),
        (at(120), "complete", {"cycle": "2"}),
        (at(180), "complete", {"cycle": "3"}),
    ]
    summaries = values(store.read("job_run_summaries"), "collected_at", "running_runs")
    assert summaries == [(at(60), 1), (at(120), 0), (at(180), 0)]


def test_failure_before_cursor_commit_causes_no_data_loss_or_duplicates(
    spark, land, store_dir, monkeypatch
):
    def fail_cursor_write(*_):
        raise OSError("stopped")

    data_dir = land(query_history=[query("first", 1, 2)])
    store_cursor(Store(spark, store_dir), "query_feed", at(0))
    with monkeypatch.context() as patch, pytest.raises(StepsFailed):
        patch.setattr(collector, "store_cursor", fail_cursor_write)
        collect(spark, data_dir, store_dir, Collection(at(0), at(60)), ["query_feed"])

    land(query_history=[query("second", 1, 70)])
    collect(spark, data_dir, store_dir, Collection(at(0), at(120)), ["query_feed"])
    events_df = Store(spark, store_dir).read("query_events")
    assert values(events_df, "query_id") == [("first",), ("second",)]


def test_overlap_collects_late_arriving_rows(spark, land, store_dir):
    data_dir = land(query_history=[query("prompt", 1, 20)])
    collect(spark, data_dir, store_dir, Collection(at(0), at(60)), ["query_feed"])
    land(query_history=[query("slow to land", 1, 30)])
    next_cycle = Collection(at(0), at(120))
    collect(
        spark,
        data_dir,
        store_dir,
        next_cycle,
        ["query_feed"],
        overlap=timedelta(minutes=1),
    )
    events_df = Store(spark, store_dir).read("query_events")
    assert values(events_df, "query_id") == [("prompt",), ("slow to land",)]


def test_outage_longer_than_lookback_causes_no_data_loss(spark, land, store_dir):
    data_dir = land(
        job_runs=[job_run(1, 10)], query_history=[query("in the gap", 1, 2)]
    )
    after_outage = Collection(at(0), at(3 * 86_400), lookback=timedelta(days=1))
    summary_df = collector_cycle(spark, data_dir, store_dir, after_outage, TWO_FEEDS)
    assert values(summary_df, "feed", "row_count") == [
        ("job_run_feed", 1),
        ("query_feed", 1),
    ]


def test_lookback_and_lag_are_configurable_per_feed(spark, land, store_dir):
    queries = [
        query("old", -900, 1),
        query("recent", -500, 2),
        query("within the lag", 0, 50),
    ]
    queries.append(query("start unknown", 0, 3, query_start_time_ms=None))
    data_dir = land(job_runs=[job_run(1, -900, 50)], query_history=queries)
    timings = {"query_feed": FeedTiming(timedelta(minutes=10), timedelta(seconds=30))}
    for _ in range(2):
        collected_df = collector.collector_catch_up(
            spark,
            data_dir,
            store_dir,
            at(0),
            [at(40), at(60)],
            collector.CATCH_UP_TIMINGS | timings,
        )
        assert values(collected_df, "entity_id", "collected_at") == [("1", at(60))]
    collect(
        spark,
        data_dir,
        f"{store_dir}-live",
        Collection(at(0), at(60)),
        TWO_FEEDS,
        timings=timings,
    )
    events_df = Store(spark, f"{store_dir}-live").read("query_events")
    assert values(events_df, "query_id") == [("recent",), ("start unknown",)]


def test_event_is_deduplicated_when_its_timestamp_changes(spark, land, store_dir):
    week = 7 * 86_400
    feeds = [
        "spark_stage_feed",
        "query_feed",
        "update_feed",
        "flow_feed",
        "flow_expectation_feed",
    ]
    quality = {"data_quality": {"expectations": [{"name": "filled"}]}}
    data_dir = land(
        spark_jobs=[spark_job(1, 1, 2, stage_ids=[7])],
        spark_stages=[stage(7, None, status="SKIPPED")],
        query_history=[query("q", 1, 2)],
        flow_events=[
            *(update_event(1), flow_event(1, "QUEUED", **quality)),
            *(update_event(week - 9, "FAILED"), flow_event(week - 9, "FAILED")),
        ],
    )
    first_summary = values(
        collector_cycle(spark, data_dir, store_dir, Collection(at(0), at(week)), feeds)
    )
    land(
        spark_jobs=[spark_job(2, week, week + 9, stage_ids=[7])],
        query_history=[query("q", 1, week + 9, polled=week + 60)],
        flow_events=[update_event(5, "CANCELED"), flow_event(4, "STOPPED")],
    )
    collect(
        spark,
        data_dir,
        store_dir,
        Collection(at(0), at(week + 60)),
        feeds,
        timedelta(weeks=1),
    )
    assert (
        values(collector.summarize_collected_events(Store(spark, store_dir), feeds))
        == first_summary
    )
    assert [row_count for _, _, row_count, *_ in first_summary] == [1] * 7


def test_failed_feed_keeps_its_cursor_and_catches_up_later(spark, land, store_dir):
    data_dir = land(job_runs=[job_run(1, 10)], query_history=[query("q", 1, 2)])
    # The corrupt file is synthetic test data.
    corrupt_file = Path(data_dir, "query_history.parquet", "torn.parquet")
    corrupt_file.write_text("not parquet")
    with pytest.raises(StepsFailed, match="query_feed"):
        collect(spark, data_dir, store_dir, Collection(at(0), at(60)), TWO_FEEDS)
    store = Store(spark, store_dir)
    assert [read_cursor(store, feed) for feed in TWO_FEEDS] == [at(60), at(0)]

    corrupt_file.unlink()
    summary_df = collector_cycle(
        spark, data_dir, store_dir, Collection(at(120), at(120)), TWO_FEEDS
    )
    assert values(summary_df, "feed", "row_count") == [
        ("job_run_feed", 1),
        ("query_feed", 1),
    ]


def test_invalid_collector_settings_are_rejected(spark, odd_dir, store_dir):
    store_cursor(Store(spark, store_dir), "query_feed", at(90))
    invalid_calls = [
        lambda: Collection(at(60), at(0)),
        lambda: Collection(now="today"),
        lambda: Collection(lag=timedelta(seconds=-1)),
        lambda: Collection(lookback=timedelta(seconds=5)),
        lambda: Collection(tags={"n": 1}),
        lambda: collect(spark, odd_dir, store_dir, Collection(), ["no_such_feed"]),
        lambda: collect(spark, odd_dir, store_dir, Collection(), []),
        lambda: collect(
            spark, odd_dir, store_dir, Collection(at(0), at(60)), TWO_FEEDS
        ),
    ]
    for invalid_call in invalid_calls:
        with pytest.raises(InvalidSettings):
            invalid_call()
    assert not list(Path(store_dir).rglob("*.parquet"))
