"""Short display names and workspace deep links. Each is null if any of its inputs is null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def short_workspace_name() -> Column:
    """Return the workspace hostname up to the first dot."""
    return F.substring_index("workspace_name", ".", 1)


def short_update_id() -> Column:
    return F.substring("update_id", 1, 6)


def run_link() -> Column:
    return F.concat(
        "workspace_url", F.lit("/jobs/"), "job_id", F.lit("/runs/"), "run_id"
    )


def task_link() -> Column:
    return F.concat(
        "workspace_url", F.lit("/jobs/"), "job_id", F.lit("/runs/"), "task_run_id"
    )


def update_link() -> Column:
    return F.concat(
        "workspace_url",
        F.lit("/pipelines/"),
        "pipeline_id",
        F.lit("/updates/"),
        "update_id",
    )


def query_link() -> Column:
    return F.concat(
        "workspace_url",
        F.lit("/sql/warehouses/"),
        "warehouse_id",
        F.lit("/monitoring?queryId="),
        "query_id",
    )
