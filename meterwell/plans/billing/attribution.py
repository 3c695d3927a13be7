"""Attribute the cost of job runs to their result states.

Usage is billed hourly and the run timeline is split into slices. Only the last slice of an
execution has a result state. A usage record matches every slice of its run that overlaps its
clock hour.

Two rules attribute the cost of slices with a null result state:

* `cost_of_results` follows the platform's published cost reports. A record counts once per
  matching slice, and cost without a result carries forward to the next result for the same
  workspace and date, even if that result belongs to another job.
* `run_cost_by_result` counts each record once and keeps cost within its run.

Neither joins records to individual slices. Slices are first aggregated to one row per run and hour.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwell.functions.money import multiply_cost, total_cost
from meterwell.functions.times import epoch_hour
from meterwell.operators.joins import lookup_large
from meterwell.operators.ordered import with_global_position, nearest, running
from meterwell.plans.billing.pricing import get_covered_usage, filter_job_usage
from meterwell.sources.tables import read_tables

RUN_KEYS = ("workspace_id", "job_id", "run_id")
# The highest-cardinality column comes first to speed up Spark's sort.
RUN_HOUR_KEYS = ("run_id", "hour", "job_id", "workspace_id")

# SQL predicates on result state: failed runs, and runs that ended in any non-success state.
FAILED = "result_state IN ('ERROR', 'FAILED', 'TIMED_OUT')"
UNSUCCESSFUL = "result_state != 'SUCCEEDED'"


def _explode_slices_by_hour(timeline: DataFrame) -> DataFrame:
    """Explode each slice into one row per clock hour it overlaps."""
    start_hour = epoch_hour("period_start_time")
    end_hour = epoch_hour("period_end_time")
    hours = F.explode(F.when(start_hour <= end_hour, F.sequence(start_hour, end_hour)))
    return timeline.select(
        *RUN_KEYS, "period_end_time", "result_state", hours.alias("hour")
    )


def _get_hourly_records(usage: DataFrame, prices: DataFrame) -> DataFrame:
    records = get_covered_usage(filter_job_usage(usage), prices)
    return records.withColumn("hour", epoch_hour("usage_start_time"))


def _compute_hourly_shares(
    timeline: DataFrame, results: Mapping[str, str]
) -> DataFrame:
    """Compute cost multipliers per run and hour, counting a record once per matching slice.

    Slices with a null result state are backfilled from the next result. For each kind in
    `results`, `charged_<kind>` counts the slices attributed to it. `passed_on` counts the slices
    after the last result. `result_state` is the earliest result, which receives the cost carried
    forward from earlier records.
    """
    slices = _explode_slices_by_hour(timeline)
    backfill_window = (
        Window.partitionBy(*RUN_HOUR_KEYS)
        .orderBy(F.desc("period_end_time"), F.desc_nulls_last("result_state"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        slices.groupBy(*slices.columns)
        .agg(F.count("*").alias("slices"))
        .withColumns(
            {
                "result_state": F.last("result_state", ignorenulls=True).over(
                    backfill_window
                ),
                "steps_back": F.row_number().over(backfill_window),
            }
        )
        .groupBy(*RUN_HOUR_KEYS)
        .agg(
            *(
                F.expr(f"sum(IF({condition}, slices, 0)) AS charged_{kind}")
                for kind, condition in results.items()
            ),
            F.expr("sum(IF(result_state IS NULL, slices, 0)) AS passed_on"),
            F.max_by("result_state", "steps_back").alias("result_state"),
        )
    )


def cost_of_results(
    usage: DataFrame,
    prices: DataFrame,
    timeline: DataFrame,
    results: Mapping[str, str],
    identity: bool = False,
) -> DataFrame:
    """Attribute cost to each kind in `results`, such as `{"failed": FAILED}`, in a single pass.

    Returns `workspace_id`, `usage_date`, `kind`, `job_id`, `run_id`, `run_as` (null unless
    `identity` is true) and `list_cost`. Within each workspace and date, records are ordered by job,
    run, end time and record ID. Carried-forward cost with no later result that day is dropped.
    """
    partition_cols = ["workspace_id", "usage_date"]
    order_cols = ["job_id", "run_id", "usage_end_time", "record_id", "is_repeat"]
    records = lookup_large(
        _get_hourly_records(usage, prices),
        _compute_hourly_shares(timeline, results),
        RUN_HOUR_KEYS,
        "inner",
    ).selectExpr(
        *partition_cols,
        *order_cols,
        "run_as" if identity else "string(NULL) AS run_as",
        *(f"charged_{kind}" for kind in results),
        "list_cost",
        "passed_on",
        "result_state",
    )
    kind_flags = ", ".join(
        f"{condition} AS is_{kind}" for kind, condition in results.items()
    )
    attribution_target = F.expr(
        f"IF(result_state IS NULL OR is_repeat, NULL, struct(job_id, run_id, run_as, {kind_flags}))"
    )
    records = running(
        with_global_position(
            records,
            [*partition_cols, *order_cols],
            drop=["usage_end_time", "record_id"],
        ),
        {"taker": nearest(attribution_target)},
        keys=partition_cols,
        order=["position"],
        block=F.col("block"),
        backwards=True,
        inclusive=False,
    )
    stack_args = ", ".join(
        f"'{kind}', job_id, run_id, run_as, charged_{kind},"
        f" '{kind}', taker.job_id, taker.run_id, taker.run_as, IF(taker.is_{kind}, passed_on, 0)"
        for kind in results
    )
    stack_cols = "kind, job_id, run_id, run_as, times"
    charges_expr = f"stack({2 * len(results)}, {stack_args}) AS ({stack_cols})"
    return (
        records.selectExpr(*partition_cols, "list_cost", charges_expr)
        .filter("times > 0")
        .withColumn("list_cost", multiply_cost("list_cost", "times"))
        .drop("times")
    )


def run_cost_by_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cost by run and result state, without double counting or cross-run attribution.

    Each record uses the state of its earliest-ending slice. A null state is backfilled from the
    run's next record that has one. Any remaining records are grouped under a null state.
    """
    usage, prices, timeline = read_tables(
        spark, data_dir, "billing_usage", "list_prices", "job_run_timeline"
    )
    earliest_state = F.min(F.struct("period_end_time", "result_state"))["result_state"]
    hourly_states = (
        _explode_slices_by_hour(timeline)
        .groupBy(*RUN_HOUR_KEYS)
        .agg(earliest_state.alias("result_state"))
    )

    order_cols = ["usage_end_time", "record_id"]
    records = lookup_large(
        _get_hourly_records(usage, prices), hourly_states, RUN_HOUR_KEYS, "inner"
    )
    records = records.select(
        *RUN_KEYS, *order_cols, "result_state", "is_repeat", "list_cost"
    )
    partition_cols = ["run_id", "job_id", "workspace_id"]
    attributed_records = running(
        with_global_position(records, [*partition_cols, *order_cols], drop=order_cols),
        {"charged_state": nearest("result_state")},
        keys=partition_cols,
        order=["position"],
        block=F.col("block"),
        backwards=True,
    )
    return attributed_records.groupBy(
        *RUN_KEYS, F.col("charged_state").alias("result_state")
    ).agg(
        F.expr("count_if(NOT is_repeat) AS records"),
        total_cost("list_cost").alias("list_cost"),
    )
