"""Parse a Spark job group to identify the platform job or dataflow that launched the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LAUNCHER_IDS = ("job_id", "task_run_id", "pipeline_id", "flow_id", "update_id")

# The three job group formats that the platform sets.
_TASK_RUN_PATTERN = r"[^_]+_[^_]+_job-(\d+)-run-(\d+)-action-\d+"
_DATAFLOW_PATTERN = r"[^_]+_[^_]+_dlt-([0-9a-fA-F-]+)"
_FLOW_PATTERN = r"([0-9a-fA-F-]+)#([0-9a-fA-F-]+)#([0-9a-fA-F-]+)"


def _extract_group(job_group: Column | str, pattern: str, group_index: int) -> Column:
    anchored_pattern = rf"\A\p{{IsWhite_Space}}*+{pattern}\p{{IsWhite_Space}}*\z"
    return F.get(
        F.regexp_extract_all(job_group, F.lit(anchored_pattern), group_index), 0
    )


def extract_launcher_ids(job_group: Column | str) -> dict[str, Column]:
    """Extract `LAUNCHER_IDS` from a job group; all null unless it fully matches a known format."""
    job_id = _extract_group(job_group, _TASK_RUN_PATTERN, 1).try_cast("bigint")
    task_run_id = _extract_group(job_group, _TASK_RUN_PATTERN, 2).try_cast("bigint")
    return {
        "job_id": F.when(task_run_id.isNotNull(), job_id),
        "task_run_id": F.when(job_id.isNotNull(), task_run_id),
        "pipeline_id": F.coalesce(
            _extract_group(job_group, _DATAFLOW_PATTERN, 1),
            _extract_group(job_group, _FLOW_PATTERN, 1),
        ),
        "flow_id": _extract_group(job_group, _FLOW_PATTERN, 2),
        "update_id": _extract_group(job_group, _FLOW_PATTERN, 3),
    }
