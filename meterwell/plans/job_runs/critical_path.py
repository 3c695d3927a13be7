"""Compute each run's critical path: the longest task dependency chain, a lower bound on run time."""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterable, Mapping
from graphlib import CycleError, TopologicalSorter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.plans.job_runs.runs import (
    PHASE_DURATION_COLUMNS,
    RUN_KEY,
    newest_runs,
    task_duration,
    task_fields,
)
from meterwell.sources.tables import read_table

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MEASURES = ("tasks", "total_task_ms", "critical_path_ms", "depth")


def measure_task_graph(
    entries: Iterable[Mapping],
) -> tuple[int, int, int | None, int | None]:
    """Compute `_MEASURES` for one run's task entries in O(tasks + dependencies) time."""
    durations = defaultdict(int)
    declared_deps = defaultdict(set)
    for entry in entries:
        durations[entry["task_key"]] += entry["duration"]
        declared_deps[entry["task_key"]].update(entry["depends_on"])
    deps = {
        task: [name for name in names if name in durations]
        for task, names in declared_deps.items()
    }

    path_ms, depth = {}, {}
    try:
        for task in TopologicalSorter(deps).static_order():
            path_ms[task] = durations[task] + max(
                [0, *(path_ms[dep] for dep in deps[task])]
            )
            depth[task] = 1 + max([0, *(depth[dep] for dep in deps[task])])
    except CycleError:
        return len(durations), sum(durations.values()), None, None
    return (
        len(durations),
        sum(durations.values()),
        max(path_ms.values()),
        max(depth.values()),
    )


def _compute_run_metrics(runs: pa.Array) -> pa.Array:
    metrics_type = pa.struct([(name, pa.int64()) for name in _MEASURES])
    return pa.array(
        map(measure_task_graph, runs.to_numpy(zero_copy_only=False)), metrics_type
    )


def run_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return task count, total task time, critical path duration and DAG depth per terminated run.

    Entries of a repaired task are summed into one node. Critical path and depth are null if the
    dependencies form a cycle. Each run's graph is held in one row, so traversal needs no shuffle.
    """
    tasks = task_fields("task_key", "depends_on", *PHASE_DURATION_COLUMNS)
    graph = F.transform(
        F.filter(tasks, lambda task: task["task_key"].isNotNull()),
        lambda task: F.struct(
            task["task_key"].alias("task_key"),
            F.coalesce(task["depends_on"], F.array()).alias("depends_on"),
            task_duration(task).alias("duration"),
        ),
    )
    metrics_udf = F.arrow_udf(
        _compute_run_metrics, ", ".join(f"{name} bigint" for name in _MEASURES)
    )
    return (
        newest_runs(read_table(spark, data_dir, "job_runs").withColumn("graph", graph))
        .filter("state = 'TERMINATED' AND array_size(graph) > 0")
        .select(*RUN_KEY, "job_id", metrics_udf("graph").alias("measures"))
        .select(*RUN_KEY, "job_id", "measures.*")
    )
