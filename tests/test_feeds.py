"""Test each feed's window boundaries with handwritten cases around a cursor at second 0."""

from datetime import timedelta

import pytest

from meterwell.operators.typed_rows import CellSpec
from meterwell.plans.dataflows import event_log
from meterwell.plans.dataflows import feeds as dataflows
from meterwell.plans.job_runs.feeds import job_run_feed, job_run_summary, task_run_feed
from meterwell.plans.logs.reports import spark_event_log_fields
from meterwell.plans.spark_apps import feeds as spark_apps
from meterwell.plans.spark_apps import samples
from meterwell.plans.spark_apps.resource_reports import (
    executor_counter_deltas,
    node_cpu_series,
)
from meterwell.plans.sql_queries.feed import QUERY_EVENTS, query_feed
from meterwell.plans.statements import results as statements
from meterwell.settings import Collection, InvalidSettings
from meterwell.sources.store import Store
from tests import rows
from tests.rows import (
    at,
    flow_event,
    job_run,
    query,
    spark_job,
    stage,
    task,
    update_event,
    values,
)

ONE_MINUTE_COLLECTION = Collection(cursor=at(0), now=at(60))
COMPLETE_AND_START = ("complete", "start")


def test_run_and_task_feeds_emit_only_events_since_cursor(spark, land):
    data_dir = land(
        job_runs=[
            job_run(1, -10, -5, tasks=[task(1, 5, 10)]),
            job_run(2, -10, tasks=[task(2, -10, 5), task(3, 5)]),
            job_run(
                3,
                0,
                tasks=[task(4, 5, 10), task(5, 10), task(10, None, state="BLOCKED")],
            ),
            job_run(4, -10, 0, tasks=[task(6, -10, -5), task(7, -5, 0), task(8, 0, 0)]),
            job_run(5, 5, polled=30),
            job_run(5, 5, 10, tasks=[task(9, 5, 10)]),
        ],
        resource_list=[rows.resource("idle", "workspace", None)],
    )
    assert values(
        job_run_feed(spark, data_dir, collection=ONE_MINUTE_COLLECTION),
        "run_id",
        "event",
    ) == [
        (3, "start"),
        (4, "complete"),
        *((5, event) for event in COMPLETE_AND_START),
    ]
    assert values(
        task_run_feed(spark, data_dir, collection=ONE_MINUTE_COLLECTION),
        "event",
        "task_run_id",
    ) == [
        *(("complete", run) for run in (2, 4, 7, 8, 9)),
        *(("start", run) for run in (3, 4, 5, 8, 9)),
    ]
    summary_df = job_run_summary(spark, data_dir, collection=ONE_MINUTE_COLLECTION)
    assert values(
        summary_df, "workspace_id", "running_runs", "running_tasks", "blocked_tasks"
    ) == [
        ("idle", 0, 0, 0),
        ("w", 2, 2, 1),
    ]


def test_feeds_exclude_entities_started_before_lookback(spark, land):
    data_dir = land(
        job_runs=[job_run(1, -601, 10), job_run(2, -600, 10)],
        query_history=[query("long", -601, 10), query("short", -600, 10)],
        flow_events=[
            event
            for update_id, start in (("long", -601), ("short", -600))
            for event in (
                update_event(start, None, update_id),
                update_event(10, "FAILED", update_id),
            )
        ],
    )
    collection = Collection(at(0), at(60), lookback=timedelta(minutes=10))
    assert values(job_run_feed(spark, data_dir, collection=collection), "run_id") == [
        (2,)
    ]
    assert values(query_feed(spark, data_dir, collection=collection), "query_id") == [
        ("short",)
    ]
    updates_df = dataflows.update_feed(spark, data_dir, collection=collection)
    assert values(updates_df, "update_id") == [("short",)]


def test_adjacent_query_windows_are_disjoint_and_omit_user_columns(
    spark, land, store_dir
):
    end_times = (-5.001, -5, 54.999, 55)
    data_dir = land(
        query_history=[query(str(end), -20, end, user_name="ann") for end in end_times]
    )
    first_df = query_feed(spark, data_dir, store_dir, ONE_MINUTE_COLLECTION)
    second_df = query_feed(spark, data_dir, collection=Collection(at(60), at(120)))
    assert values(first_df, "query_id") == [("-5",), ("54.999",)]
    assert values(second_df, "query_id") == [("55",)]
    stored_df = Store(spark, store_dir).read(QUERY_EVENTS.name)
    assert not [
        column
        for column in stored_df.columns
        if "user" in column or "creator" in column
    ]


def test_update_phase_ends_at_next_observed_phase(spark, land, store_dir):
    phases = [
        (1, None),
        (2, "WAITING_FOR_RESOURCES"),
        (5, "INITIALIZING"),
        (9, "COMPLETED"),
    ]
    data_dir = land(
        flow_events=[
            *(update_event(*phase, "full") for phase in reversed(phases)),
            *(
                update_event(*phase, "unstarted")
                for phase in (phases[0], phases[1], (9, "CANCELED"))
            ),
            update_event(9, "COMPLETED", "never created"),
            update_event("yesterday"),
            rows.log_entry(1, "create_update", {}),
            rows.log_entry(1, "flow_progress", None, {"update_id": "full"}),
        ]
    )
    events_df = dataflows.update_feed(
        spark, data_dir, store_dir, ONE_MINUTE_COLLECTION
    ).filter("event = 'complete'")
    assert values(
        events_df, "update_id", "duration", "wait_duration", "run_duration"
    ) == [
        ("full", 8000, 3000, 4000),
        ("unstarted", 8000, 7000, None),
    ]
    ignored_df = Store(spark, store_dir).read(dataflows.IGNORED_EVENTS)
    assert values(ignored_df, "reason") == [
        ("bad_time",),
        ("no_details",),
        ("no_origin",),
    ]


def test_flow_reports_first_metrics_and_ignores_those_after_completion(spark, land):
    quality = {"expectations": [{"name": "has_id", "failed_records": 2}]}
    data_dir = land(
        flow_events=[
            flow_event(1, "queued"),
            flow_event(4, "STARTING", metrics={"backlog_bytes": 0}),
            flow_event(
                6, "COMPLETED", metrics={"backlog_bytes": 9}, data_quality=quality
            ),
            flow_event(7, "", metrics={"num_output_rows": 5}),
            flow_event(1, "QUEUED", "ended earlier"),
            update_event(-6, "FAILED", "ended earlier"),
        ]
    )
    flows_df = dataflows.flow_feed(spark, data_dir, collection=ONE_MINUTE_COLLECTION)
    assert values(
        flows_df, "event", "queue_duration", "backlog_bytes", "num_output_rows"
    ) == [
        ("complete", 3000, 0, None),
        ("start", None, None, None),
    ]
    results_df = dataflows.flow_expectation_feed(
        spark, data_dir, collection=ONE_MINUTE_COLLECTION
    )
    assert values(results_df, "name", "passed_records", "failed_records") == [
        ("has_id", 0, 2)
    ]


def test_log_entries_with_invalid_timestamps_are_reported(spark, land, store_dir):
    data_dir = land(
        flow_events=[update_event(0), update_event(-1), *[update_event("noon")] * 2]
    )
    assert (
        event_log.update_log_feed(
            spark, data_dir, store_dir, ONE_MINUTE_COLLECTION
        ).count()
        == 1
    )
    invalid_df = Store(spark, store_dir).read(event_log.UNTIMED_LOG_ENTRIES)
    assert values(invalid_df, "event_time") == [("noon",)]


def test_exceptions_are_flattened_into_numbered_columns(spark, land):
    error = {"exceptions": [{"class_name": "Boom", "message": "no room"}]}
    data_dir = land(flow_events=[update_event(1) | {"error": error}])
    flattened_df = event_log.with_numbered_exceptions(
        event_log.update_log_feed(spark, data_dir), 2
    )
    columns = ("exception_1_class_name", "exception_1_message", "exception_2_message")
    assert values(flattened_df, *columns) == [("Boom", "no room", None)]


def test_spark_job_feed_emits_only_events_strictly_after_cursor(spark, land, store_dir):
    times = [
        (-9, -5),
        (0, None),
        (-5, 5),
        (5, None),
        (5, 9),
        ("bad", 9),
        (5, "bad"),
        (-5, 0),
    ]
    data_dir = land(
        spark_jobs=[spark_job(job_id, *pair) for job_id, pair in enumerate(times)]
    )
    events_df = spark_apps.spark_job_feed(
        spark, data_dir, store_dir, ONE_MINUTE_COLLECTION
    )
    assert values(events_df, "spark_job_id", "event") == [
        (2, "complete"),
        (3, "start"),
        *((4, event) for event in COMPLETE_AND_START),
    ]
    rejected_df = Store(spark, store_dir).read("rejected_spark_job_events")
    assert values(rejected_df, "spark_job_id", "field") == [
        (5, "submission_time"),
        (6, "completion_time"),
    ]


def test_stages_and_tasks_inherit_launcher_ids_within_same_application(
    spark, land, store_dir
):
    tasks = [rows.spark_task(1, -1, duration=2000), rows.spark_task(2, "bad")]
    data_dir = land(
        spark_jobs=[
            spark_job(1, 1, 9, job_group="a_b_job-7-run-8-action-9", stage_ids=[1, 2]),
            spark_job(2, 1, job_group="a_b_job-70-run-80-action-9", stage_ids=[1, 3]),
        ],
        spark_stages=[
            stage(1, -1, 5, tasks),
            stage(1, 1, app_id="other"),
            stage(2, None, status="SKIPPED"),
            stage(3, None, status="SKIPPED"),
        ],
    )
    stages_df = spark_apps.spark_stage_feed(
        spark, data_dir, collection=ONE_MINUTE_COLLECTION
    )
    assert values(stages_df, "app_id", "stage_id", "status", "job_id") == [
        ("app", 1, "complete", 7),
        ("app", 2, "skipped", 7),
        ("other", 1, None, None),
    ]
    events_df = spark_apps.spark_task_feed(
        spark, data_dir, store_dir, ONE_MINUTE_COLLECTION
    )
    assert values(events_df, "task_id", "event", "task_run_id") == [(1, "complete", 8)]
    assert values(
        Store(spark, store_dir).read("rejected_spark_task_events"), "task_id"
    ) == [(2,)]


def test_malformed_responses_are_quarantined_with_their_body(spark, land, store_dir):
    # The error page is synthetic test data.
    bodies = [[{"id": "1"}], "<html>"]
    data_dir = land(api_responses=[rows.response("executors", body) for body in bodies])
    samples_df = samples.executor_sample_feed(spark, data_dir, store_dir)
    assert values(samples_df, "executor_id", "is_active", "peak_total_gc_time") == [
        ("1", False, 0)
    ]
    quarantined_df = Store(spark, store_dir).read(samples.UNREADABLE_RESPONSES)
    assert values(quarantined_df, "body") == [("<html>",)]


def test_counter_deltas_handle_counter_reset(spark, land):
    polls = enumerate([500, 5500, 5500, 20_500, 30])
    data_dir = land(
        api_responses=[
            rows.response(
                "executors", [{"id": "1", "totalDuration": total}], polled=n * 2000
            )
            for n, total in polls
        ]
    )
    deltas = values(
        executor_counter_deltas(spark, data_dir), "polled_at", "duration_delta"
    )
    assert [delta for _, delta in deltas] == [500, 5000, 0, 15_000, 30]


def test_statement_rows_are_parsed_with_given_cell_specs(spark, land, store_dir):
    cell_specs = [
        CellSpec("n", "integer"),
        CellSpec("owner", "identity"),
        CellSpec("warehouse_id", "warehouse"),
    ]
    data_dir = land(
        api_responses=[
            rows.response("statement", [["1", "ann", "h"], ["1x", "bo", ""], ["1"]])
        ],
        resource_list=[rows.resource("h", "warehouse", "bi")],
    )
    strict_df = statements.statement_rows_typed(spark, data_dir, description=cell_specs)
    assert values(strict_df, "* EXCEPT (response_id, workspace_id)") == [
        (0, 1, "h", "bi")
    ]

    for _ in range(2):
        lenient_df = statements.statement_rows_typed(
            spark, data_dir, store_dir, cell_specs, True, True
        )
        statements.statement_row_rejects(spark, data_dir, store_dir, cell_specs)
    assert values(lenient_df, "row_index", "n", "owner") == [
        (0, 1, "ann"),
        (1, None, "bo"),
    ]
    rejected_df = Store(spark, store_dir).read(statements.REJECTED_ROWS)
    assert values(rejected_df, "reason", "raw_text") == [
        ("bad_integer", '["1x","bo",""]'),
        ("column_count", '["1"]'),
    ]


@pytest.mark.parametrize("cell", [("n", "float"), ("compute", "cluster")])
def test_invalid_cell_specs_are_rejected(cell):
    with pytest.raises(InvalidSettings):
        CellSpec(*cell)


def test_json_type_mismatch_invalidates_response_body(spark, land):
    # The bodies with type mismatches are synthetic test data.
    bodies = {
        "hosts": [[{"isDriverNode": flag, "sampleMs": 1}] for flag in (True, "false")],
        "executors": [[{"id": value}] for value in ({"a": 1}, 7, "sound", None)],
        "statement": [[None]],
    }
    data_dir = land(
        api_responses=[
            rows.response(endpoint, body)
            for endpoint in bodies
            for body in bodies[endpoint]
        ]
    )
    assert values(node_cpu_series(spark, data_dir), "node_role") == [("worker",)]
    assert values(samples.executor_sample_feed(spark, data_dir), "executor_id") == [
        (None,),
        ("sound",),
    ]
    assert values(statements.statement_row_rejects(spark, data_dir), "reason") == [
        ("bad_body",)
    ]


def test_listener_event_requires_single_json_object_but_tolerates_invalid_fields(
    spark, land
):
    # The lines with JSON injection and type mismatches are synthetic test data.
    expected = {
        '{"Event":"A"}],"x":[1': (False, None, None),
        '{"Event":"B","Stage Info":{"n":1,"n":2,"Stage ID":3}}': (True, "B", 3),
        '{"Event":"C","Stage Info":"{\\"Stage ID\\":3}"}': (True, "C", None),
        '{"Event":"D","Stage Info":{"Stage ID":"3"}}': (True, "D", None),
        '{"Event":"E","Stage Info":{"Stage ID":3.0}}': (True, "E", None),
    }
    path = "/platform/driver/eventlogs/1/eventlog"
    data_dir = land(
        log_lines=[rows.log_line(*line, file_path=path) for line in enumerate(expected)]
    )
    fields_df = spark_event_log_fields(spark, data_dir)
    assert values(fields_df, "parsed", "event_name", "stage_id") == list(
        expected.values()
    )
