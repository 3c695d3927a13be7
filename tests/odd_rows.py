"""Random source tables built from a few edge-case values, so ties, nulls and boundaries are common.

All text in them, including the deliberately malformed JSON and timestamps, is synthetic test data.
"""

from __future__ import annotations

import random
from datetime import timedelta

from meterwell.sources import schemas
from tests import rows
from tests.rows import at, ms

_NOW = 13 * 86_400
_SECONDS = [
    -86_400,
    -3600,
    -5.001,
    -5,
    -4.999,
    -0.001,
    0,
    0.001,
    7,
    55,
    61,
    700,
    3599.999,
    3600,
]
_SECONDS += [3600.5, 90_000, _NOW - 5.001, _NOW - 5, _NOW - 4.999, _NOW, _NOW + 60]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2025-02-30T10:00:00.000GMT",
    "2025-03-25T10:00:00Z",
]
_WORKSPACES = ["w", "w", "10", "9"]
_CLUSTERS = ["c", "c", "job-c", "unlisted", "", None]
_WAREHOUSES = ["h", "h", "unnamed", "unlisted", "", None]
_NAMES = ["alpha", "Alpha", "ärger", "", None]
_NUMBERS = [None, 0, 1, 5, 5, 1000, 86_400_000]
_TAGS = [
    None,
    {},
    {"team": "a"},
    {"team": None, "Team": "b"},
    {"sku_name": "x", "env": " p"},
]
_JOB_GROUPS = [
    None,
    "",
    "mine",
    "a_b_job-1-run-11-action-3",
    "\ta_b_job-02-run-012-action-3\n",
]
_JOB_GROUPS += [
    "a_b_job-99999999999999999999-run-1-action-1",
    " _b_job-1-run-11-action-3",
]
_JOB_GROUPS += ["a_b_dlt-aB-1", "ab#cd#ef", "ab#cd#zz", "a_b_c_dlt-ab"]


class _RandomDataGenerator(random.Random):
    def one(self, *options):
        return self.choice(options)

    def some(self, factory, max_size: int = 4) -> list | None:
        return (
            None
            if self.random() < 0.1
            else [factory() for _ in range(self.randint(0, max_size))]
        )

    def numbers(self, names) -> dict:
        return {name: self.choice(_NUMBERS) for name in names}

    def moment(self):
        return self.choice(_SECONDS if self.random() < 0.85 else _INVALID_TIMESTAMPS)

    def place(self) -> dict:
        return {
            "workspace_id": self.one(*_WORKSPACES, None),
            "cluster_id": self.choice(_CLUSTERS),
            "app_name": self.choice(_NAMES),
        }

    def table(self, row_factory, count: int, *key_columns: str) -> list[dict]:
        """Generate rows, deduplicate them by key, add some exact duplicates and shuffle."""
        generated = (row_factory(self) for _ in range(count))
        rows_by_key = {
            tuple(row[name] for name in key_columns): row for row in generated
        }
        table = [
            *rows_by_key.values(),
            *self.sample(list(rows_by_key.values()), len(rows_by_key) // 8),
        ]
        self.shuffle(table)
        return table


def _random_usage(draw: _RandomDataGenerator) -> dict:
    record = rows.usage(
        draw.one(-1500, -381.5, -1, -1, 0, 0, 0.5, 1, 1, 2, 150, 311, 312),
        draw.one("1", "0", "-1", "2.000001", "123456.654321"),
        job=draw.one("1", "1", "2", "10", None),
        run=draw.one("1", "2", "10", None),
        metadata={
            "cluster_id": draw.choice(_CLUSTERS),
            "warehouse_id": draw.choice(_WAREHOUSES),
            "dlt_update_id": draw.one("u1", "u2", None),
        },
        workspace_id=draw.one(*_WORKSPACES, None),
        sku_name=draw.one("JOBS", "JOBS", "JOBS", "JOBS_LIGHT", "jobs", "SQL"),
        cloud=draw.one("A", "A", "A", "B"),
        custom_tags=draw.choice(_TAGS),
        usage_unit=draw.one("unit", None),
        record_type=draw.one("ORIGINAL", "RETRACTION", "RESTATEMENT", None),
        identity_metadata=draw.one(None, {"run_as": draw.choice(_NAMES)}),
    )
    record["record_id"] = f"{draw.random():.12f}"
    record["usage_end_time"] -= timedelta(minutes=draw.one(0, 0, 0, 30, 60, -60))
    record["ingestion_date"] += timedelta(days=draw.one(0, 1, 2, 40))
    return {**record, "usage_metadata": None} if draw.random() < 0.03 else record


def _random_run_slice(draw: _RandomDataGenerator) -> dict:
    start = draw.one(-1, -0.5, 0, 0.25, 0.5, 1, 1.75, 2, 150)
    return rows.run_slice(
        start,
        start + draw.one(0, 0.25, 0.25, 0.5001, 1, 2.5, -1.5),
        draw.one(
            None, None, None, "SUCCEEDED", "FAILED", "ERROR", "TIMED_OUT", "CANCELLED"
        ),
        job=draw.one("1", "2", "10"),
        run=draw.one("1", "2", "10", "77"),
        workspace_id=draw.choice(_WORKSPACES),
    )


def _random_run_status(draw: _RandomDataGenerator) -> dict:
    states = (
        "TERMINATED " * 5
        + "terminated BLOCKED WAITING PENDING QUEUED RUNNING TERMINATING"
    )
    return {
        **draw.numbers(
            f"{phase}_duration" for phase in ("queue", "setup", "execution", "cleanup")
        ),
        **{
            column: draw.one(None, 0, *map(ms, _SECONDS))
            for column in ("start_ms", "end_ms")
        },
        "state": draw.one(None, *states.split()),
        "attempt": draw.one(None, 0, 1),
        "termination_code": draw.one(None, "SUCCESS", "CRASHED", "CANCELED"),
        "cluster_id": draw.choice(_CLUSTERS),
        "spark_context_id": draw.choice(_NAMES),
    }


def _random_job_run(draw: _RandomDataGenerator) -> dict:
    def random_task() -> dict:
        return {
            **_random_run_status(draw),
            "run_id": draw.one(11, 12, 13, None),
            "task_key": draw.one(*"abcde", None),
            "depends_on": draw.some(lambda: draw.one(*"abcdez", None), 2),
        }

    return rows.job_run(
        draw.randint(1, 40),
        polled=draw.choice(_SECONDS),
        workspace_id=draw.choice(_WORKSPACES),
        job_id=draw.one(1, 2, None),
        original_attempt_run_id=draw.one(1, 2, None),
        run_name=draw.choice(_NAMES),
        run_duration=draw.choice(_NUMBERS),
        tasks=draw.some(lambda: draw.one(None, *(random_task() for _ in range(9)))),
        **_random_run_status(draw),
    )


def _random_log_entry(draw: _RandomDataGenerator) -> dict:
    def random_expectation() -> dict:
        return {
            "name": draw.choice(_NAMES),
            **draw.numbers(["passed_records", "failed_records"]),
        }

    update_states = (
        "WAITING_FOR_RESOURCES INITIALIZING RUNNING COMPLETED FAILED CANCELED failed"
    )
    flow_states = (
        "QUEUED queued QUEUED PLANNING STARTING RUNNING IDLE COMPLETED skipped FAILED"
    )
    quality = {
        **draw.numbers(["dropped_records"]),
        "expectations": draw.some(random_expectation, 2),
    }
    details = {
        "update_progress": draw.one(
            None, *[{"state": draw.one(None, "", *update_states.split())}] * 9
        ),
        "flow_progress": {
            "status": draw.one(None, "", *flow_states.split()),
            "metrics": draw.one(
                None, draw.numbers(["backlog_bytes", "num_output_rows"])
            ),
            "data_quality": draw.one(None, quality),
        },
    }
    origin = {
        "update_id": draw.one(None, *(f"u{n}" for n in range(40))),
        "flow_name": draw.one("f", "f", "g", None),
        "pipeline_id": draw.choice(_NAMES),
        "pipeline_name": draw.choice(_NAMES),
        "flow_id": draw.choice(_NAMES),
        "cluster_id": draw.choice(_CLUSTERS),
    }
    event_types = [
        "create_update",
        "CREATE_UPDATE",
        "note",
        None,
        *["update_progress"] * 4,
    ]
    return rows.log_entry(
        draw.one(*[draw.moment()] * 9, "2025-03-25T05:30:00.000+05:30"),
        draw.one(*event_types, *["flow_progress"] * 9, "Flow_Progress"),
        draw.one(None, *[details] * 19),
        draw.one(None, *[origin] * 19),
        event_id=f"{draw.random():.12f}",
        workspace_id=draw.choice(_WORKSPACES),
        error=draw.one(
            None, {}, {"fatal": True, "exceptions": [{"class_name": "E"}, None]}
        ),
    )


def _random_query(draw: _RandomDataGenerator) -> dict:
    metrics = draw.numbers(
        name for name, dtype in schemas.QUERY_METRICS.items() if dtype == "bigint"
    )
    return rows.query(
        f"q{draw.randint(1, 200)}",
        0,
        0,
        polled=draw.choice(_SECONDS),
        workspace_id=draw.choice(_WORKSPACES),
        warehouse_id=draw.choice(_WAREHOUSES),
        status=draw.one(
            "FINISHED", "FINISHED", "FAILED", "CANCELED", "RUNNING", "finished", None
        ),
        query_start_time_ms=draw.one(None, 0, *map(ms, _SECONDS)),
        query_end_time_ms=draw.one(None, *map(ms, _SECONDS)),
        duration=draw.choice(_NUMBERS),
        query_text=draw.one(*_NAMES, "😀" * 4096 + "a", "😀" * 4096 + "b"),
        error_message=draw.choice(_NAMES),
        user_name=draw.choice(_NAMES),
        metrics=draw.one(None, metrics, metrics),
    )


def _random_spark_job(draw: _RandomDataGenerator) -> dict:
    return rows.spark_job(
        draw.randint(0, 40),
        draw.moment(),
        draw.one(None, draw.moment(), draw.moment()),
        draw.choice(_SECONDS),
        app_id=draw.one("app", "other"),
        status=draw.one("RUNNING", "Succeeded", "FAILED", None),
        job_group=draw.choice(_JOB_GROUPS),
        job_tags=draw.some(lambda: draw.choice(_NAMES)),
        stage_ids=draw.some(lambda: draw.one(None, *range(60)), 3),
        **draw.place(),
        **draw.numbers(schemas.SPARK_JOB_COUNTS),
    )


def _random_stage(draw: _RandomDataGenerator) -> dict:
    def random_task() -> dict:
        metrics = {
            **draw.numbers(schemas.WORK_METRICS),
            "input_metrics": {"bytes_read": 3},
        }
        return rows.spark_task(
            draw.one(None, 1, 2, 3),
            draw.moment(),
            draw.one(
                "SUCCESS", "SUCCESS", "success", "FAILED", "Killed", "RUNNING", None
            ),
            draw.one(None, draw.randint(0, 9000), draw.randint(0, 9000)),
            executor_id=draw.choice(_NAMES),
            task_metrics=draw.one(None, metrics),
        )

    return rows.stage(
        draw.randint(0, 30),
        draw.moment(),
        draw.one(None, draw.moment(), draw.moment()),
        draw.some(random_task, 6),
        draw.choice(_SECONDS),
        app_id=draw.one("app", "other"),
        attempt_id=draw.one(0, 1),
        submission_time=rows.format_timestamp(draw.moment()),
        status=draw.one("ACTIVE", "COMPLETE", "Failed", "SKIPPED", "skipped", None),
        description=draw.choice(_NAMES),
        details=draw.one(None, "é" * 5000),
        **draw.place(),
        **draw.numbers(["num_tasks", *schemas.WORK_METRICS, *schemas.STAGE_IO_METRICS]),
    )


def _random_response(draw: _RandomDataGenerator) -> dict:
    def drop_random_fields(fields: dict) -> dict:
        return {key: value for key, value in fields.items() if draw.random() < 0.85}

    def random_executor() -> dict:
        return drop_random_fields(
            {
                "id": draw.one("driver", "1", None),
                "isActive": draw.one(True, False, None),
                "addTime": rows.format_timestamp(draw.moment()),
                "peakMemoryMetrics": draw.one(
                    None, draw.numbers(schemas.EXECUTOR_PEAKS)
                ),
                "unknown": [1],
                **draw.numbers(schemas.EXECUTOR_NUMBERS),
            }
        )

    def random_block() -> dict:
        identifiers = {
            "blockName": draw.choice(_NAMES),
            "executors": draw.some(lambda: draw.one("1", "2")),
        }
        return drop_random_fields(
            {**identifiers, **draw.numbers(["memoryUsed", "diskUsed"])}
        )

    def random_rdd() -> dict:
        distribution = draw.some(
            lambda: draw.numbers(["memoryUsed", "memoryRemaining"])
        )
        storage = {
            "partitions": draw.some(random_block),
            "dataDistribution": distribution,
        }
        return drop_random_fields(
            {
                "name": draw.choice(_NAMES),
                **storage,
                **draw.numbers(["id", "memoryUsed"]),
            }
        )

    def random_host() -> dict:
        return drop_random_fields(
            {
                "hostname": draw.choice(_NAMES),
                "isDriverNode": draw.one("true", "false", "True", None),
                "sampleMs": draw.one(None, *map(ms, _SECONDS)),
                "cpuPercent": draw.one(None, 0, 12.5),
            }
        )

    def random_statement_row() -> list:
        timestamps = ["2025-03-25T10:00:00Z", "2025-03-25T10:00:00.123456789-08:00"] * 3
        tags = [
            '{"a":1,"a":"007","b":[1],"c":null}',
            '{"é \\"x\\"":true,"n":{"k":1,"k":2},"f":1e2}',
        ]
        row = [
            draw.choice(_NAMES),
            draw.choice(_NAMES),
            draw.one(
                *timestamps, "", None, "2025-02-30T10:00:00Z", "2025-03-25 10:00:00Z"
            ),
            draw.one(
                "1.5", "-2", ".5", "5.", "1E-3", "+7", "", None, " 1", "1d", "NaN"
            ),
            draw.one("7", "-7", "+007", "0", "", None, "9223372036854775808", "1.0"),
            draw.one(
                *tags * 3,
                '{"a":1,"a":[]}',
                "{}",
                "",
                None,
                "{'a':1}",
                "[1]",
                "{}{}",
                "null",
            ),
            draw.choice(_NAMES),
            draw.choice(_CLUSTERS),
            "note",
        ]
        return draw.one(*[row] * 12, row[:6], [*row, "more"], [])

    factories = {
        "executors": random_executor,
        "rdds": random_rdd,
        "hosts": random_host,
        "statement": random_statement_row,
        "other": random_host,
    }
    endpoint = draw.choice(list(factories))
    malformed_body = draw.one(
        "", "null", "<html>", '{"error":"busy"}', '[{"id', "[] []", "[]]"
    )
    return rows.response(
        endpoint,
        draw.one(malformed_body, *[draw.some(factories[endpoint], 5)] * 5),
        draw.choice(_SECONDS),
        app_id=draw.one("app", "other", None),
        **draw.place(),
    )


def _random_log_line(draw: _RandomDataGenerator) -> dict:
    paths = [rows.LOG4J_FILE] * 5 + [
        "/platform/driver/logs/stdout",
        "/platform/driver/logs/stderr",
        "/platform/driver/eventlogs/42/eventlog",
        "/platform/driver/eventlogs/4/2/eventlog",
        "/platform/init_scripts/1_2_3_set_up.sh.stderr.log",
        "/platform/init_scripts/plain.stdout.log",
        "/platform/spark/work/app-1/0/stdout",
        "/platform/spark/work/app-1/0/stderr",
    ]
    header = rows.log4j(
        draw.choice(_SECONDS),
        f"step {draw.randint(1, 9)}",
        draw.one("ERROR", "error", "INFO"),
    )
    lines = [header] * 6 + [
        None,
        "",
        "\tat example.Frame(Frame.scala:1)",
        "25/02/30 10:00:00 ERROR on no day",
        "25/03/25\t00:00:07  Error \t two\nlines",
        "25/03/25 00:00:07 ERROR",
        "2025-03-09T02:30:00.123+0100: swept",
        "Fri Mar  9 02:30:00 2025 clocks change",
        "Tue Feb 30 10:00:00 2025 on no day",
        '{"Event":"End","Job ID":3,"Stage ID":1,"Task Info":{"Task ID":9}}',
        '{"App Name":"a","Job ID":"3","Stage Info":{"Stage ID":1.5},"Task Info":[1]}',
        '{"Event":"End","Stage Info":{"Stage ID":4}} and more',
    ]
    return rows.log_line(
        draw.one(0, 16_380, 1_000_000) + draw.randint(1, 12),
        draw.choice(lines),
        cluster_id=draw.one("c", "job-c"),
        hostname=draw.one("host", "007", "a/b=c d"),
        file_path=draw.choice(paths),
        is_driver=draw.random() < 0.7,
        workspace_id=draw.one("w", None),
        collected_at=at(draw.choice(_SECONDS)),
    )


def generate_tables(seed: int) -> dict[str, list[dict]]:
    draw = _RandomDataGenerator(seed)
    return {
        "billing_usage": [_random_usage(draw) for _ in range(900)],
        "list_prices": [
            rows.price("0.15", to_hour=0.75),
            rows.price("0.200001", from_hour=0.75),
            rows.price("1", from_hour=-1, to_hour=2),
            rows.price("1", from_hour=-1, to_hour=2),
            rows.price("9", from_hour=None),
            rows.price(None),
            rows.price("0.3", to_hour=1, cloud="B"),
            rows.price("0.4", from_hour=1, cloud="B"),
            rows.price("0.7", sku_name="SQL"),
        ],
        "job_versions": [
            rows.job_version(
                version * 3,
                draw.one(0, 0, 1, 2),
                draw.choice(_NAMES),
                job_id=draw.one("1", "2"),
                workspace_id=draw.choice(_WORKSPACES),
                tags=draw.choice(_TAGS),
            )
            for version in range(-5, 30)
        ],
        "job_run_timeline": draw.table(
            _random_run_slice, 200, *schemas.TABLES["job_run_timeline"]
        ),
        "resource_list": [
            rows.resource("w", "workspace", "one.example", url="https://one.example"),
            rows.resource("10", "workspace", "dotless"),
            rows.resource("idle", "workspace", None, workspace_id="idle"),
            rows.resource("c", "cluster", "Job shared", creator="ann", source="UI"),
            rows.resource("job-c", "cluster", "job-1-run-1", instance_pool_id="pool"),
            rows.resource("h", "warehouse", "jobs warehouse", creator="bo"),
            rows.resource("unnamed", "warehouse", None),
            rows.resource("p", "pipeline", "flows", state="RUNNING"),
            rows.resource("p2", "pipeline", "flows", state="running"),
        ],
        "job_runs": draw.table(
            _random_job_run, 250, "workspace_id", "run_id", "polled_at"
        ),
        "flow_events": draw.table(_random_log_entry, 1200, "event_id"),
        "query_history": draw.table(_random_query, 400, "query_id", "polled_at"),
        "spark_jobs": draw.table(
            _random_spark_job, 160, "app_id", "spark_job_id", "polled_at"
        ),
        "spark_stages": draw.table(
            _random_stage, 250, "app_id", "stage_id", "attempt_id", "polled_at"
        ),
        "api_responses": draw.table(_random_response, 300, "response_id"),
        "log_lines": draw.table(
            _random_log_line, 900, "cluster_id", "hostname", "file_path", "line_no"
        ),
    }
