import random
import shutil
import threading
from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from meterwell import expected_sql
from meterwell.catalog import all_queries
from meterwell.settings import InvalidSettings
from meterwell.sources.store import Store
from meterwell.streaming.costs import stream_daily_cost
from meterwell.streaming.dataflows import stream_settled_updates, stream_update_feed
from meterwell.streaming.job_runs import stream_job_run_feed
from meterwell.streaming.logs import stream_driver_log_records
from meterwell.streaming.queries import stream_query_rates
from meterwell.streaming.runner import TriggerConfig, StreamingJob
from meterwell.streaming.windowed import UNCOUNTED_QUERIES, stream_warehouse_load
from tests import odd_rows
from tests.comparing import assert_matches_sql
from tests.rows import at, job_run, log4j, log_line, query, update_event, usage, values

EXACT_STREAMS = [
    name
    for name in filter(expected_sql.has_statement, all_queries())
    if name.startswith("stream_")
]
HOUR = timedelta(hours=1)


@pytest.mark.parametrize("name", EXACT_STREAMS)
def test_stream_is_exactly_once_after_failure_between_write_and_commit(
    spark, land, store_dir, monkeypatch, name
):
    tables = odd_rows.generate_tables(seed=11)
    for table in tables.values():
        random.Random(3).shuffle(table)
    static_tables = {
        table: tables.pop(table) for table in ("list_prices", "resource_list")
    }
    data_dir = land(
        **static_tables, **{table: rows[0::3] for table, rows in tables.items()}
    )
    land(**{table: rows[1::3] for table, rows in tables.items()})

    original_run = StreamingJob.run

    def run_with_failure(job, stream_df, process_batch, *args):
        def process_batch_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == 1:
                raise OSError("stopped")

        original_run(job, stream_df, process_batch_then_fail, *args)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(StreamingJob, "run", run_with_failure)
        all_queries()[name](spark, data_dir, store_dir)

    land(**{table: rows[2::3] for table, rows in tables.items()})
    resumed_df = all_queries()[name](spark, data_dir, store_dir)
    assert_matches_sql(resumed_df, data_dir, expected_sql.statement(name))


def test_restart_with_missing_checkpoint_is_rejected(spark, land, store_dir):
    data_dir = land(job_runs=[job_run(1, 5)])
    stream_job_run_feed(spark, data_dir, store_dir)
    shutil.rmtree(Path(store_dir, "streams"))
    with pytest.raises(InvalidSettings, match="checkpoint"):
        stream_job_run_feed(spark, data_dir, store_dir)


def test_single_file_is_streamed_in_multiple_batches(spark, sample_dir, store_dir):
    stream_job_run_feed(spark, sample_dir, store_dir)
    assert (
        len(list(Path(store_dir, "live_job_run_events").glob("changes_*")))
        == TriggerConfig().batches
    )


def test_rows_appended_to_single_file_are_streamed_once(
    spark, land, tmp_path, store_dir
):
    def ingest_and_get_counts(*records: dict) -> list[tuple]:
        data_dir = land(billing_usage=list(records))
        for table in ("billing_usage.parquet", "list_prices.parquet"):
            pq.write_table(pq.read_table(Path(data_dir, table)), tmp_path / table)
        return values(stream_daily_cost(spark, str(tmp_path), store_dir), "records")

    tagged_usage = usage(0, custom_tags={"team": "a"})
    assert ingest_and_get_counts(tagged_usage, usage(1)) == [(2,)]
    assert (
        ingest_and_get_counts(tagged_usage, usage(2))
        == ingest_and_get_counts()
        == [(4,)]
    )


def test_backlog_is_processed_in_bounded_batches(spark, land, store_dir):
    for run_id in range(4):
        data_dir = land(job_runs=[job_run(run_id, 5)])
    stream_job_run_feed(
        spark, data_dir, store_dir, TriggerConfig(batches=1, files_per_batch=2)
    )
    assert len(list(Path(store_dir, "live_job_run_events").glob("changes_*"))) == 2


def test_out_of_order_poll_moves_query_to_another_minute_bucket(spark, land, store_dir):
    land(query_history=[query("q", 0, 70, polled=200, status="FAILED")])
    data_dir = land(query_history=[query("q", 0, 10, polled=100)])
    rates_df = stream_query_rates(spark, data_dir, store_dir)
    assert values(rates_df, "minute_start", "queries", "error_percent") == [
        (at(0), 1, 0.0)
    ]


def test_late_header_lines_merge_and_split_log_records(spark, land, store_dir):
    def ingest_and_get_records(lines: dict[int, str]) -> list[tuple]:
        data_dir = land(log_lines=[log_line(*line) for line in lines.items()])
        return values(
            stream_driver_log_records(spark, data_dir, store_dir), "line_no", "message"
        )

    assert ingest_and_get_records(
        {2: "b", 3: log4j(0, "C"), 5: "e", 9: log4j(0, "I")}
    ) == [
        (2, "b"),
        (3, "C\ne"),
        (9, "I"),
    ]
    split_records = ingest_and_get_records({10: "j", 4: log4j(0, "D")})
    assert split_records == [(2, "b"), (3, "C"), (4, "D\ne"), (9, "I\nj")]
    assert ingest_and_get_records({1: log4j(0, "A")})[:2] == [(1, "A\nb"), (3, "C")]


def test_state_partition_sizing_preserves_session_config(
    spark, land, store_dir, configure
):
    configure({"spark.sql.shuffle.partitions": "4000"})
    stream_update_feed(spark, land(flow_events=[update_event(1)]), store_dir)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4000"
    state_dir = Path(store_dir, "streams", "update_feed", "checkpoint", "state", "0")
    assert len(list(state_dir.glob("[0-9]*"))) == spark.sparkContext.defaultParallelism


def test_watermarked_stream_deduplicates_and_quarantines_late_or_invalid_rows(
    spark, land, store_dir
):
    def ingest_and_get_load(*snapshots: dict) -> list[tuple]:
        data_dir = land(query_history=list(snapshots))
        load_df = stream_warehouse_load(
            spark, data_dir, store_dir, allowed_lateness=HOUR
        )
        return values(load_df, "bucket_start", "queries", "total_seconds")

    make_query = partial(query, polled=40_000)
    recent_query = make_query("recent", 36_000, 36_002)
    future_query = make_query("next year", 0, 400 * 86_400)
    initial_load = ingest_and_get_load(
        make_query("early", 0, 1), recent_query, future_query
    )
    assert initial_load == [(at(0), 1, 1.0), (at(36_000), 1, 2.0)]
    late_queries = [
        make_query("too late", 32_400, 32_402),
        make_query("just in time", 32_402, 32_403),
    ]
    assert ingest_and_get_load(
        recent_query, *late_queries, make_query("in time", 35_000, 36_001)
    ) == [
        (at(0), 1, 1.0),
        (at(32_400), 1, 1.0),
        (at(36_000), 2, 1003.0),
    ]
    assert values(
        Store(spark, store_dir).read(UNCOUNTED_QUERIES), "query_id", "reason"
    ) == [
        ("next year", "ends_after_its_poll"),
        ("too late", "too_late"),
    ]


def test_pending_updates_are_finalized_and_accept_late_corrections(
    spark, land, store_dir
):
    def ingest_and_get_updates(*events: dict) -> list[tuple]:
        data_dir = land(flow_events=list(events))
        updates_df = stream_settled_updates(
            spark, data_dir, store_dir, TriggerConfig(), HOUR
        )
        return values(updates_df, "update_id", "duration", "is_pending", "is_stalled")

    initial_events = [
        update_event(9, "COMPLETED", "done"),
        update_event(0, None, "slow"),
    ]
    assert ingest_and_get_updates(*initial_events) == [("slow", None, True, False)]
    assert ingest_and_get_updates(
        update_event(1, None, "done"), update_event(9000, None, "young")
    ) == [
        ("done", 8000, False, False),
        ("slow", None, False, True),
        ("young", None, True, False),
    ]
    assert ingest_and_get_updates(update_event(93_600, "COMPLETED", "slow"))[1:] == [
        ("slow", 93_600_000, True, False),
        ("young", None, False, True),
    ]


def test_running_stream_processes_files_as_they_arrive(spark, land, store_dir):
    data_dir = land(job_runs=[job_run(1, 5)])
    trigger = TriggerConfig(every=timedelta(milliseconds=100))
    stream_thread = threading.Thread(
        target=stream_job_run_feed, args=(spark, data_dir, store_dir, trigger)
    )
    stream_thread.start()
    while stream_thread.is_alive() and not spark.streams.active:
        stream_thread.join(0.1)
    (active_query,) = spark.streams.active
    try:
        active_query.processAllAvailable()
        land(job_runs=[job_run(1, 5, 9, polled=120)])
        active_query.processAllAvailable()
    finally:
        active_query.stop()
        stream_thread.join()
    assert Path(store_dir, "live_job_run_events", "changes_0").exists()
    events_df = stream_job_run_feed(spark, data_dir, store_dir)
    assert values(events_df, "event") == [("complete",), ("start",)]
