"""Incremental polls and batches scale with the new data, not with the stored history."""

from datetime import timedelta
from pathlib import Path

import pytest

from meterwell.catalog import all_queries
from meterwell.plans.collector import collect
from meterwell.settings import Collection
from meterwell.sources.new_files import unread_rows
from meterwell.sources.store import Store
from tests.comparing import records_read
from tests.rows import (
    at,
    job_run,
    log4j,
    log_line,
    query,
    response,
    spark_job,
    stage,
    update_event,
    values,
)

HISTORY_ROW_COUNT = 20_000
DAY = 86_400


def _rows(ids: range, seconds: int = 0) -> dict[str, list[dict]]:
    job_group = "a_b_job-1-run-2-action-3"
    return {
        "query_history": [
            query(f"q{n}", seconds, seconds + 1, polled=seconds) for n in ids
        ],
        "job_runs": [job_run(n, seconds, polled=seconds) for n in ids],
        "spark_jobs": [
            spark_job(n, seconds, polled=seconds, stage_ids=[n], job_group=job_group)
            for n in ids
        ],
        "spark_stages": [stage(n, seconds, polled=seconds) for n in ids],
        "flow_events": [update_event(seconds, None, f"u{n}") for n in ids],
        "log_lines": [
            log_line(n, log4j(0, "x"), hostname=str(n % 2 and n)) for n in ids
        ],
        "api_responses": [
            response(("executors", "rdds")[n % 2], [{}], polled=seconds) for n in ids
        ],
    }


@pytest.mark.parametrize(
    "name",
    [
        "stream_query_feed",
        "stream_query_rates",
        "stream_stage_groups",
        "stream_settled_updates",
        "stream_driver_log_records",
    ],
)
def test_micro_batch_does_not_scan_history(spark, land, store_dir, tmp_path, name):
    def run_stream(ids: range, seconds: int):
        return all_queries()[name](spark, land(**_rows(ids, seconds)), store_dir)

    history_ids = range(0, 2 * HISTORY_ROW_COUNT, 2)
    run_stream(history_ids, 0)
    run_stream(range(history_ids.stop, history_ids.stop + 600, 100), DAY)
    new_ids = range(history_ids.stop + 500, history_ids.stop + 510)
    assert (
        0
        < records_read(spark, tmp_path, lambda: run_stream(new_ids, DAY))
        < HISTORY_ROW_COUNT / 10
    )


def test_poll_does_not_scan_history(spark, land, store_dir, tmp_path):
    def poll(ids: range, seconds: int) -> None:
        collection = Collection(at(-60), at(seconds + 60), lookback=timedelta(days=1))
        collect(spark, land(**_rows(ids, seconds)), store_dir, collection)

    poll(range(HISTORY_ROW_COUNT), 0)
    poll(range(0), 9 * DAY)
    assert (
        0
        < records_read(spark, tmp_path, lambda: poll(range(-10, 0), 10 * DAY))
        < HISTORY_ROW_COUNT / 10
    )
    store = Store(spark, store_dir)
    for table in ("job_run", "update", "query", "spark_job", "spark_stage"):
        assert store.read(f"{table}_events").count() == HISTORY_ROW_COUNT + 10
    assert store.read("rdd_samples").count() == HISTORY_ROW_COUNT / 2 + 5


def test_files_are_marked_read_only_after_success(spark, land, store_dir):
    def read_new_ids(fail: bool = False) -> list[tuple]:
        with unread_rows(
            Store(spark, store_dir), "me", data_dir, "query_history"
        ) as df:
            assert not fail
            return values(df, "query_id")

    data_dir = land(query_history=[query("a", 0, 1)])
    assert (read_new_ids(), read_new_ids()) == ([("a",)], [])
    land(query_history=[query("b", 0, 1)])
    with pytest.raises(AssertionError):
        read_new_ids(fail=True)
    assert read_new_ids() == [("b",)]
