"""Build small source tables. All names, IDs and messages are synthetic test data."""

from __future__ import annotations

import itertools
import json
import os
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterwell.functions.times import datetime_to_epoch_ms
from meterwell.settings import DEFAULT_CURSOR
from meterwell.sources.schemas import TABLES, to_ddl

LOG4J_FILE = "/platform/driver/logs/log4j-active.log"

_id_counter = itertools.count(1)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each given table and create any other missing tables empty."""
    for name, fields in TABLES.items():
        table_dir = folder / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            schema = to_arrow_schema(StructType.fromDDL(to_ddl(fields)))
            part_index = len(list(table_dir.iterdir()))
            staging_file = table_dir / "_landing"
            pq.write_table(
                pa.Table.from_pylist(tables.get(name, []), schema), staging_file
            )
            # Streaming file sources process files in modification time order.
            os.utime(staging_file, (staging_file.stat().st_mtime + part_index,) * 2)
            staging_file.rename(table_dir / f"part-{part_index}.parquet")
    return str(folder)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the selected columns (all by default) as sorted tuples, with nulls first."""
    rows = df.selectExpr(*columns or ["*"]).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after the default cursor."""
    return DEFAULT_CURSOR + timedelta(seconds=seconds)


def ms(seconds: float) -> int:
    return datetime_to_epoch_ms(at(seconds))


def format_timestamp(seconds: float | str | None, zone: str = "GMT") -> str | None:
    """Format an offset from the default cursor as a timestamp string.

    Strings and None are returned unchanged to simulate invalid and missing timestamps.
    """
    if seconds is None or isinstance(seconds, str):
        return seconds
    return at(seconds).isoformat(timespec="milliseconds") + zone


def usage(hour: float, quantity="1", job="1", run="1", metadata=None, **fields) -> dict:
    start = at(hour * 3600)
    return {
        "record_id": f"record-{next(_id_counter):06}",
        "workspace_id": "w",
        "sku_name": "JOBS",
        "cloud": "A",
        "usage_start_time": start,
        "usage_end_time": start + timedelta(hours=1),
        "usage_date": start.date(),
        "ingestion_date": start.date(),
        "usage_quantity": Decimal(quantity),
        "usage_metadata": {"job_id": job, "job_run_id": run, **(metadata or {})},
        **fields,
    }


def price(amount="1", from_hour=-10_000, to_hour=None, **fields) -> dict:
    return {
        "sku_name": "JOBS",
        "cloud": "A",
        "price_start_time": None if from_hour is None else at(from_hour * 3600),
        "price_end_time": None if to_hour is None else at(to_hour * 3600),
        "pricing": {"default": amount and Decimal(amount)},
        **fields,
    }


def run_slice(
    from_hour: float, to_hour: float, result=None, job="1", run="1", **fields
) -> dict:
    return {
        "workspace_id": "w",
        "job_id": job,
        "run_id": run,
        "period_start_time": at(from_hour * 3600),
        "period_end_time": at(to_hour * 3600),
        "result_state": result,
        **fields,
    }


def job_version(version_id: int, changed: float, name: str | None, **fields) -> dict:
    job_key = {"workspace_id": "w", "job_id": "1"}
    return {
        **job_key,
        "version_id": version_id,
        "change_time": at(changed),
        "name": name,
        **fields,
    }


def resource(resource_id: str, kind: str, name: str | None, **fields) -> dict:
    return {
        "resource_id": resource_id,
        "kind": kind,
        "workspace_id": "w",
        "name": name,
        **fields,
    }


def task(
    run_id: int, start: float | None = 0, end: float | None = None, **fields
) -> dict:
    return {
        "run_id": run_id,
        "start_ms": 0 if start is None else ms(start),
        "end_ms": 0 if end is None else ms(end),
        "state": "RUNNING" if end is None else "TERMINATED",
        **fields,
    }


def job_run(
    run_id: int, start: float | None = 0, end=None, polled=60, **fields
) -> dict:
    return task(
        run_id, start, end, **{"workspace_id": "w", "polled_at": at(polled), **fields}
    )


def log_entry(seconds, event_type: str | None, details, origin=None, **fields) -> dict:
    return {
        "event_id": f"event-{next(_id_counter):06}",
        "workspace_id": "w",
        "event_type": event_type,
        "event_time": format_timestamp(seconds, "Z"),
        "origin": origin,
        "details": details,
        **fields,
    }


def update_event(seconds, state: str | None = None, update_id="u") -> dict:
    """Build an `update_progress` event, or a `create_update` event if `state` is None."""
    if state is None:
        return log_entry(seconds, "create_update", {}, {"update_id": update_id})
    details = {"update_progress": {"state": state}}
    return log_entry(seconds, "update_progress", details, {"update_id": update_id})


def flow_event(
    seconds, status: str | None, update_id="u", flow_name="f", **progress
) -> dict:
    details = {"flow_progress": {"status": status, **progress}}
    return log_entry(
        seconds,
        "flow_progress",
        details,
        {"update_id": update_id, "flow_name": flow_name},
    )


def query(query_id: str, start: float, end: float | None, polled=600, **fields) -> dict:
    return {
        "query_id": query_id,
        "workspace_id": "w",
        "warehouse_id": "h",
        "polled_at": at(polled),
        "status": "RUNNING" if end is None else "FINISHED",
        "query_start_time_ms": ms(start),
        "query_end_time_ms": None if end is None else ms(end),
        "duration": None if end is None else ms(end) - ms(start),
        **fields,
    }


def spark_job(job_id: int, submitted=1, completed=None, polled=60, **fields) -> dict:
    return {
        "app_id": "app",
        "spark_job_id": job_id,
        "polled_at": at(polled),
        "submission_time": format_timestamp(submitted),
        "completion_time": format_timestamp(completed),
        **fields,
    }


def spark_task(
    task_id: int | None, launched=1, status="SUCCESS", duration=1000, **fields
) -> dict:
    timing = {"launch_time": format_timestamp(launched), "duration": duration}
    return {"task_id": task_id, "status": status, **timing, **fields}


def stage(
    stage_id: int, launched=1, completed=None, tasks=(), polled=60, **fields
) -> dict:
    return {
        "app_id": "app",
        "stage_id": stage_id,
        "attempt_id": 0,
        "polled_at": at(polled),
        "status": "ACTIVE" if completed is None else "COMPLETE",
        "first_task_launched_time": format_timestamp(launched),
        "completion_time": format_timestamp(completed),
        "tasks": (
            None
            if tasks is None
            else {str(n): task_row for n, task_row in enumerate(tasks)}
        ),
        **fields,
    }


def response(endpoint: str, body, polled=60, **fields) -> dict:
    """Build an API response row, serializing `body` to JSON unless it is a string or None."""
    return {
        "response_id": next(_id_counter),
        "endpoint": endpoint,
        "polled_at": at(polled),
        "app_id": "app",
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
        **fields,
    }


def log_line(line_no: int, line: str | None, **fields) -> dict:
    return {
        "cluster_id": "c",
        "hostname": "host",
        "file_path": LOG4J_FILE,
        "is_driver": True,
        "collected_at": at(60),
        "line_no": line_no,
        "line": line,
        **fields,
    }


def log4j(seconds: float, message: str, level: str = "INFO") -> str:
    return f"{at(seconds):%y/%m/%d %H:%M:%S} {level} {message}"
