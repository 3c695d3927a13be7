"""Run a job's independent steps so that one failure does not abort the others."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import functions as F

from meterwell.session import run_concurrently
from meterwell.sources.store import Store

RUN_LOG = "run_log"

_logger = logging.getLogger(__name__)


class StepsFailed(RuntimeError):
    """One or more steps failed. All other steps completed, and the job is safe to rerun."""

    def __init__(self, errors: Mapping[str, Exception]) -> None:
        super().__init__(
            "; ".join(f"{step}: {error}" for step, error in errors.items())
        )
        self.errors = dict(errors)


@dataclass(frozen=True)
class _StepOutcome:
    step: str
    started: float
    seconds: float
    result: Any
    error: Exception | None


def run_steps(
    store: Store, job: str, steps: Mapping[str, Callable[[], Any]]
) -> dict[str, Any]:
    """Run the steps concurrently, record each in the run log, and return their results."""
    outcomes = run_concurrently(
        store.spark, *(partial(_run_step, name, step) for name, step in steps.items())
    )
    if outcomes:
        _append_run_log(store, job, outcomes)
    errors = {outcome.step: outcome.error for outcome in outcomes if outcome.error}
    if errors:
        raise StepsFailed(errors) from next(iter(errors.values()))
    return {outcome.step: outcome.result for outcome in outcomes}


def _run_step(name: str, step: Callable[[], Any]) -> _StepOutcome:
    start_time = time.time()
    result = None
    error = None
    try:
        result = step()
    except Exception as exc:
        _logger.exception("step %s failed", name)
        error = exc
    return _StepOutcome(name, start_time, time.time() - start_time, result, error)


def _append_run_log(store: Store, job: str, outcomes: list[_StepOutcome]) -> None:
    entries = [
        F.struct(
            F.lit(outcome.step).alias("step"),
            F.lit(int(outcome.started * 1000)).alias("started_ms"),
            F.lit(outcome.seconds).alias("seconds"),
            F.lit("failed" if outcome.error else "succeeded").alias("status"),
            F.lit(outcome.error and str(outcome.error)).cast("string").alias("error"),
        )
        for outcome in outcomes
    ]
    log_rows = store.spark.range(0, 1, numPartitions=1).select(
        F.inline(F.array(*entries))
    )
    store.append(f"{RUN_LOG}/job={job}", log_rows)
