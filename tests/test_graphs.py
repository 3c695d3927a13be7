"""Test critical paths and job families (connected components) against brute-force results."""

from collections import Counter

import pytest

from meterwell import expected_sql
from meterwell.plans.job_runs.critical_path import run_critical_path
from meterwell.plans.job_runs.runs import PHASE_DURATION_COLUMNS
from meterwell.plans.spark_apps.families import shared_stage_job_families
from tests.comparing import run_sql
from tests.rows import job_run, spark_job, task, values

parametrize_datasets = pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])


def _brute_force_longest_paths(tasks: list[dict]) -> tuple:
    """Extend all paths one task at a time. A path longer than the task count implies a cycle."""
    weights = Counter()
    for row in tasks:
        weights[row["task_key"]] += sum(
            row[phase] or 0 for phase in PHASE_DURATION_COLUMNS
        )
    edges = {(src, row["task_key"]) for row in tasks for src in row["depends_on"] or []}
    path_weights, max_weight = dict(weights), 0
    for depth in range(1, len(weights) + 1):
        max_weight = max(max_weight, *path_weights.values())
        extended = [
            (dst, path_weights[src] + weights[dst])
            for src, dst in edges
            if src in path_weights
        ]
        path_weights = dict(sorted(extended))
        if not path_weights:
            return len(weights), weights.total(), max_weight, depth
    return len(weights), weights.total(), None, None


@parametrize_datasets
def test_critical_paths_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = []
    for run in run_sql(data_dir, expected_sql.statement("newest_runs")).to_pylist():
        tasks = [
            row for row in run["tasks"] or [] if row and row["task_key"] is not None
        ]
        if tasks and run["state"] == "TERMINATED":
            ids = (run["workspace_id"], run["run_id"], run["job_id"])
            expected.append((*ids, *_brute_force_longest_paths(tasks)))
    assert values(run_critical_path(spark, data_dir)) == sorted(expected)


def test_critical_path_handles_long_dependency_chains(spark, land):
    chain = [
        task(n, task_key=f"t{n}", depends_on=[f"t{n + 1}"], execution_duration=2)
        for n in range(5000)
    ]
    paths_df = run_critical_path(spark, land(job_runs=[job_run(1, 0, 1, tasks=chain)]))
    assert values(paths_df, "critical_path_ms", "depth") == [(10_000, 5000)]


@parametrize_datasets
def test_job_families_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    jobs = run_sql(data_dir, expected_sql.statement("newest_spark_jobs")).to_pylist()
    stages = {
        (job["app_id"], job["spark_job_id"]): {
            (job["app_id"], stage)
            for stage in job["stage_ids"] or []
            if stage is not None
        }
        for job in jobs
    }
    expected = []
    for job in stages:
        family, family_stages = {job}, set(stages[job])
        while (
            neighbors := {other for other in stages if stages[other] & family_stages}
            - family
        ):
            family |= neighbors
            family_stages = family_stages.union(*(stages[other] for other in neighbors))
        expected.append((*job, min(family)[1], len(family), len(family_stages)))
    assert values(shared_stage_job_families(spark, data_dir)) == sorted(expected)


def test_job_family_spans_thousands_of_transitively_connected_jobs(spark, land):
    data_dir = land(
        spark_jobs=[spark_job(n, stage_ids=[n, n + 1]) for n in range(3, 5003)]
    )
    families_df = (
        shared_stage_job_families(spark, data_dir).drop("spark_job_id").distinct()
    )
    assert values(families_df) == [("app", 3, 5000, 5001)]
