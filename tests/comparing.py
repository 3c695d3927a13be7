"""Compare Spark results with DuckDB results computed from the same tables."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "**" / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _events(
    spark: SparkSession, folder: Path, action: Callable[[], object]
) -> list[dict]:
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    conf = context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    return list(map(json.loads, (folder / "events").read_bytes().splitlines()))


def records_read(
    spark: SparkSession, folder: Path, action: Callable[[], object]
) -> int:
    """Count the input records read during `action`, using an event log written to `folder`."""
    events = _events(spark, folder, action)
    task_metrics = (
        event["Task Metrics"] for event in events if "Task Metrics" in event
    )
    return sum(metrics["Input Metrics"]["Records Read"] for metrics in task_metrics)


def largest_broadcast(
    spark: SparkSession, folder: Path, action: Callable[[], object]
) -> int:
    """Return the largest broadcast row count during `action`, using an event log in `folder`."""

    def iter_broadcast_accumulator_ids(node: dict) -> Iterator[int]:
        for metric in node["metrics"]:
            if (node["nodeName"], metric["name"]) == (
                "BroadcastExchange",
                "number of output rows",
            ):
                yield metric["accumulatorId"]
        for child in node["children"]:
            yield from iter_broadcast_accumulator_ids(child)

    events = _events(spark, folder, action)
    plans = (event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event)
    accumulator_ids = {
        acc_id for plan in plans for acc_id in iter_broadcast_accumulator_ids(plan)
    }
    updates = (update for event in events for update in event.get("accumUpdates", []))
    return max(
        (row_count for acc_id, row_count in updates if acc_id in accumulator_ids),
        default=0,
    )


def _row_sort_key(row: dict) -> tuple[str, str]:
    exact_values = [value for value in row.values() if not isinstance(value, float)]
    rounded_floats = [
        f"{value:.6e}" for value in row.values() if isinstance(value, float)
    ]
    return repr(exact_values), repr(rounded_floats)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right and type(left) is type(right)


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal, ignoring order and allowing a small tolerance for floats."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        pairs = {name: (actual_row[name], expected_row[name]) for name in actual_row}
        mismatches = {
            name: pair for name, pair in pairs.items() if not _values_equal(*pair)
        }
        assert not mismatches, f"(actual, expected) {mismatches} in {actual_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, data_dir: str, statement: str) -> None:
    actual = result.toArrow()
    expected = run_sql(data_dir, statement)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
